"""Scores and segments of all customers, kept current while orders and lines arrive.

A micro-batch is reduced to what it adds to each customer.  Lines need their
order's customer: orders are stored in buckets of their id, and a batch reads
only the buckets that its lines fall in.  Lines ahead of their order wait.
Scores depend on everybody's rank, so they are computed for all customers from
their totals, but only rows that changed are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import elapsed_days
from ..operators import rfm
from ..session import checkpointed, folder_names, scratch_path
from ..sources.orders import typed_orders
from .incremental import order_and_line_stream
from .keyed import BATCH, KeyedTable

BUCKETS = 64
KEY = ["customer_id"]
SCORES = ["r_score", "f_score", "m_score", "segment"]


class SegmentStream:
    """The streaming job's tables below ``base``."""

    def __init__(self, spark: SparkSession, data_dir: str, base: str, buckets: int = BUCKETS):
        self.spark, self.data_dir, self.base, self.buckets = spark, data_dir, base, buckets
        self.orders_path = f"{base}/orders"
        self.waiting = KeyedTable(f"{base}/waiting", ["order_id"], "order_id string, price decimal(18,2)")
        self.added = KeyedTable(f"{base}/added", KEY, "customer_id string, last_purchase timestamp_ntz, orders long, spend decimal(28,2)")
        self.newest = KeyedTable(f"{base}/newest", [], "newest timestamp_ntz")
        self.scores = KeyedTable(f"{base}/scores", KEY, "customer_id string, last_purchase timestamp_ntz, frequency long, monetary double, "
                                                        "r_score int, f_score int, m_score int, segment string")
        self.changes = KeyedTable(f"{base}/changes", KEY, "customer_id string, old_segment string, new_segment string")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("order_id"), F.lit(self.buckets)).cast("int")

    def _customers_of(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """``lines`` with the customer and purchase time of their order, null before it has arrived."""
        schema = f"order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, bucket int, {BATCH} long"
        if not any("=" in name for name in folder_names(self.spark, self.orders_path)):
            return lines.join(self.spark.createDataFrame([], schema).drop("bucket", BATCH), "order_id", "left")
        near = lines.agg(F.collect_set(self._bucket())).first()[0]
        orders = self.spark.read.schema(schema).parquet(self.orders_path).where(F.col("bucket").isin(near) & (F.col(BATCH) <= batch_id))
        return lines.join(orders.drop("bucket", BATCH), "order_id", "left")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        orders = checkpointed(typed_orders(batch.where("kind = 'order'").select("o.*")).select("order_id", "customer_id", "order_purchase_timestamp"))
        orders.withColumns({"bucket": self._bucket(), BATCH: F.lit(batch_id).cast("long")}).repartition("bucket").write \
            .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", BATCH).parquet(self.orders_path)
        self.newest.write_batch(orders.select(F.max("order_purchase_timestamp").alias("newest")), batch_id)

        before = self.waiting.log(self.spark).where(F.col(BATCH) == batch_id - 1).drop(BATCH)
        lines = checkpointed(batch.where("kind = 'line'").select("l.order_id", "l.price").unionByName(before))
        lines = checkpointed(self._customers_of(lines, batch_id))
        self.waiting.write_batch(lines.where("order_purchase_timestamp is null").select("order_id", "price"), batch_id)

        bought = orders.select("customer_id", F.col("order_purchase_timestamp").alias("last_purchase"), F.lit(1).alias("orders"), F.lit(None).alias("price"))
        paid = lines.select("customer_id", F.lit(None).alias("last_purchase"), F.lit(0).alias("orders"), "price")
        self.added.write_batch(bought.unionByName(paid).where("customer_id is not null").groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"), F.sum("orders").cast("long").alias("orders"), F.sum("price").cast("decimal(28,2)").alias("spend")), batch_id)
        self._score(batch_id)

    def _recency(self, upto: int | None = None) -> Column:
        """Whole days from the last purchase to the latest one of anybody."""
        newest = self.newest.log(self.spark, upto).agg(F.max("newest")).first()[0]
        return elapsed_days(F.col("last_purchase"), F.lit(newest).cast("timestamp_ntz")).cast("long").alias("recency")

    def _score(self, batch_id: int) -> None:
        totals = self.added.log(self.spark, batch_id).groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"), F.sum("orders").alias("frequency"), F.coalesce(F.sum("spend"), F.lit(0)).cast("double").alias("monetary"))
        scored = rfm.with_rule_segment(rfm.score_values(totals.select("*", self._recency(batch_id)))).drop("recency")
        old = self.scores.current(self.spark, batch_id - 1)
        values = [c for c in old.columns if c not in KEY]
        was = old.select(F.col("customer_id").alias("id"), F.struct(*values).alias("was"))
        changed = checkpointed(scored.join(was, F.col("customer_id") == F.col("id"), "left").where(~F.struct(*values).eqNullSafe(F.col("was"))))
        self.scores.write_batch(changed.select("customer_id", *values), batch_id)
        self.changes.write_batch(changed.where("not segment <=> was.segment").select(
            "customer_id", F.col("was.segment").alias("old_segment"), F.col("segment").alias("new_segment")), batch_id)

    def start(self, max_files_per_trigger: int | None = None) -> StreamingQuery:
        """Work off all files that have arrived; repeated orders and lines are known from the query's state."""
        rows = order_and_line_stream(self.spark, self.data_dir, max_files_per_trigger) \
            .withColumns({"id": F.coalesce("o.order_id", "l.order_id"), "item": F.col("l.order_item_id")}).dropDuplicates(["kind", "id", "item"])
        writer = rows.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.base}/checkpoint")
        return writer.trigger(availableNow=True).start()

    def table(self) -> DataFrame:
        """Every customer's values, scores and segment as of now."""
        return self.scores.current(self.spark).select("customer_id", self._recency(), "frequency", "monetary", *SCORES)


def stream_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and rule segment of every customer, kept current from the order and line streams."""
    job = SegmentStream(spark, data_dir, scratch_path(spark, "segments"))
    job.start().awaitTermination()
    return job.table()
