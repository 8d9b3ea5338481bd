"""Incremental maintenance of the wide table and the per-customer purchase table.

Orders and lines arrive as two streams; one streaming query reads their union
and handles each micro-batch with ``foreachBatch``:

1. the batch's typed orders and raw lines are staged in ``batch_id=<n>``
   partitions (a replayed batch overwrites its own partition);
2. only what the batch changes is recomputed from the staged history: lines
   new to the history joined to all orders so far, earlier lines joined to the
   batch's orders, and (for the customer table) just the customers touched.

The month-by-month merge builds the same customer table from per-month
contributions; redoing a month replaces that month's contribution.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.denorm import product_english_names
from ..operators.joins import drop_key_repeats
from ..plans.base import load_wide
from ..session import checkpointed, folder_names, scratch_path
from ..sources.orders import typed_orders, unreadable_dates
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables
from .keyed import BATCH, KeyedTable
from .sources import table_stream

LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]
# Repeated lines are exact copies sharing this key.
LINE_KEY = ["order_id", "order_item_id"]
ORDER_COLUMNS = [f.name for f in SCHEMAS["shop_orders"].fields]
LATENESS_DAYS = 90
FINAL_BATCH = 2 ** 31 - 1
WIDE_STREAM_COLUMNS = ["order_id", "order_item_id", "customer_id", "seller_id", "product_id",
                       "price", "freight_value", "order_purchase_timestamp",
                       "product_category_name_english", "order_purchase_year_month"]
WIDE_STREAM_SCHEMA = ("order_id string, order_item_id int, customer_id string, seller_id string, product_id string, "
                      "price decimal(18,2), freight_value decimal(18,2), order_purchase_timestamp timestamp_ntz, "
                      "product_category_name_english string, order_purchase_year_month string")


def order_and_line_stream(spark: SparkSession, data_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Union of the order and line streams: kind, o (order struct), l (line struct)."""
    o_type = T.StructType(SCHEMAS["shop_orders"].fields)
    l_type = T.StructType(SCHEMAS["order_lines"].fields)
    orders = table_stream(spark, data_dir, "shop_orders", max_files_per_trigger).select(
        F.lit("order").alias("kind"), F.struct(*ORDER_COLUMNS).alias("o"),
        F.lit(None).cast(l_type).alias("l"))
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger).select(
        F.lit("line").alias("kind"), F.lit(None).cast(o_type).alias("o"),
        F.struct(*LINE_COLUMNS).alias("l"))
    return orders.unionByName(lines)


def _read(spark: SparkSession, path: str, upto: int | None = None,
          before: int | None = None) -> DataFrame | None:
    table = KeyedTable(path, [])
    if not table.exists(spark):
        return None
    df = spark.read.parquet(path)
    if upto is not None:
        df = df.where(F.col(BATCH) <= upto)
    if before is not None:
        df = df.where(F.col(BATCH) < before)
    return df.drop(BATCH)


def _or_empty(df: DataFrame | None, like: DataFrame) -> DataFrame:
    """``df``, or no rows with the columns of ``like`` while nothing is stored."""
    return like.limit(0) if df is None else df


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class _Staging:
    """Staged orders (typed) and lines of every micro-batch."""

    def __init__(self, base: str):
        self.orders = KeyedTable(f"{base}/orders", ["order_id"])
        self.lines = KeyedTable(f"{base}/lines", LINE_COLUMNS)
        self.quarantine = KeyedTable(f"{base}/quarantine", ["order_id", "column"])

    def stage(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        raw_orders = batch.where(F.col("kind") == "order").select("o.*")
        lines = batch.where(F.col("kind") == "line").select("l.*")
        typed = typed_orders(raw_orders)
        self.orders.write_batch(typed, batch_id)
        self.lines.write_batch(lines, batch_id)
        self.quarantine.write_batch(unreadable_dates(raw_orders), batch_id)
        return typed, lines


CUSTOMER_TOTALS = "customer_id string, last_purchase timestamp_ntz, frequency long, monetary double"

# -- per-customer purchase table ------------------------------------------------------------


def customer_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """customer_id, last_purchase, frequency, monetary from typed orders and distinct lines."""
    spend = lines.groupBy("order_id").agg(F.sum("price").alias("_spend"))
    return (orders.where(F.col("customer_id").isNotNull())
            .join(spend, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.coalesce(F.sum("_spend"), F.lit(0)).cast("double").alias("monetary")))


def start_rfm_upsert(spark: SparkSession, data_dir: str, base: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert per micro-batch the customers whose orders or lines arrived in it."""
    staging = _Staging(f"{base}/staging")
    customers = KeyedTable(f"{base}/customers", ["customer_id"], CUSTOMER_TOTALS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed, lines = staging.stage(batch, batch_id)
            orders_all = _or_empty(_read(spark, staging.orders.path, upto=batch_id), typed)
            touched = (typed.select("customer_id")
                       .unionByName(lines.select("order_id").distinct()
                                    .join(orders_all, "order_id").select("customer_id"))
                       .where(F.col("customer_id").isNotNull()).distinct())
            their_orders = orders_all.join(touched, "customer_id", "left_semi")
            lines_all = _or_empty(_read(spark, staging.lines.path, upto=batch_id), lines)
            their_lines = (drop_key_repeats(lines_all.select(*LINE_COLUMNS), LINE_KEY)
                           .join(their_orders.select("order_id"), "order_id", "left_semi"))
            customers.write_batch(customer_totals(their_orders, their_lines), batch_id)
        finally:
            batch.unpersist()

    writer = order_and_line_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
    return writer.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()


def stream_rfm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: latest purchase, distinct orders and spend, maintained by per-batch upserts."""
    base = scratch_path(spark, "rfm-upsert")
    start_rfm_upsert(spark, data_dir, base).awaitTermination()
    return KeyedTable(f"{base}/customers", ["customer_id"], CUSTOMER_TOTALS).current(spark)


# -- wide order-line table ------------------------------------------------------------------


def _wide_rows(orders: DataFrame, lines: DataFrame, english: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return (orders.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(lines, "order_id").join(english, "product_id", "left")
            .select("order_id", "order_item_id", "customer_id", "seller_id", "product_id", "price",
                    "freight_value", ts, "product_category_name_english",
                    F.date_format(ts, "yyyyMM").alias("order_purchase_year_month")))


def _empty_order_rows(orders: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return orders.select(
        "order_id", F.lit(None).cast("int").alias("order_item_id"), "customer_id",
        F.lit(None).cast("string").alias("seller_id"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("decimal(18,2)").alias("price"),
        F.lit(None).cast("decimal(18,2)").alias("freight_value"), ts,
        F.lit(None).cast("string").alias("product_category_name_english"),
        F.date_format(ts, "yyyyMM").alias("order_purchase_year_month"))


class WideStream:
    """Folders and per-batch logic of the streaming wide table.

    Orders still without lines are kept as a small snapshot per micro-batch
    (``open_orders``): each batch starts from the previous snapshot, adds its
    orders, removes orders that now have lines, and emits (as rows without line
    columns) those whose purchase time fell behind the lateness horizon.  The
    newest purchase time seen is carried the same way (``progress``), so no
    batch re-reads the whole order history for either.
    """

    def __init__(self, spark: SparkSession, data_dir: str, base: str):
        self.spark = spark
        self.data_dir = data_dir
        self.base = base
        self.staging = _Staging(f"{base}/staging")
        self.open = KeyedTable(f"{base}/open_orders", ["order_id"])
        self.progress = KeyedTable(f"{base}/progress", [])
        self.table_path = f"{base}/table"
        t = Tables(spark, data_dir)
        self.english = product_english_names(t.catalog_products, t.category_names).select(
            "product_id", "product_category_name_english")

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_purchase_year_month", BATCH).parquet(self.table_path))

    def _previous(self, table: KeyedTable, batch_id: int) -> DataFrame | None:
        """The rows of the latest batch partition before ``batch_id`` (a snapshot)."""
        if not table.exists(self.spark):
            return None
        df = self.spark.read.parquet(table.path).where(F.col(BATCH) < batch_id)
        last = df.agg(F.max(BATCH)).first()[0]
        return None if last is None else df.where(F.col(BATCH) == last).drop(BATCH)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            typed, lines = self.staging.stage(batch, batch_id)
            orders_all = _or_empty(_read(self.spark, self.staging.orders.path, upto=batch_id), typed)
            earlier = _read(self.spark, self.staging.lines.path, before=batch_id)
            earlier = (drop_key_repeats(earlier.select(*LINE_COLUMNS), LINE_KEY) if earlier is not None
                       else _empty(self.spark, SCHEMAS["order_lines"]))
            new_lines = (drop_key_repeats(lines, LINE_KEY)
                         .join(earlier.select(*LINE_KEY), LINE_KEY, "left_anti"))
            rows = (_wide_rows(orders_all, new_lines, self.english)
                    .unionByName(_wide_rows(typed, earlier, self.english)))

            previous = self._previous(self.progress, batch_id)
            newest = [typed.agg(F.max("order_purchase_timestamp")).first()[0]]
            if previous is not None:
                newest.append(previous.first()["newest"])
            newest = max((v for v in newest if v is not None), default=None)
            self.progress.write_batch(
                self.spark.createDataFrame([(newest,)], "newest timestamp_ntz"), batch_id)

            with_lines = (lines.select("order_id")
                          .unionByName(earlier.select("order_id")
                                       .join(typed.select("order_id"), "order_id", "left_semi"))
                          .distinct())
            open_before = self._previous(self.open, batch_id)
            arriving = typed.select("order_id", "customer_id", "order_purchase_timestamp")
            candidates = arriving if open_before is None else open_before.unionByName(arriving)
            still_open = candidates.join(with_lines, "order_id", "left_anti").persist()
            if newest is None:
                empty = still_open.limit(0)
            else:
                cutoff = F.lit(newest) - F.expr(f"INTERVAL {LATENESS_DAYS} DAYS")
                empty = still_open.where(F.col("order_purchase_timestamp") < cutoff)
            self.open.write_batch(still_open.join(empty.select("order_id"), "order_id", "left_anti"),
                                  batch_id)
            self._write(rows.unionByName(_empty_order_rows(empty)), batch_id)
            still_open.unpersist()
        finally:
            batch.unpersist()

    def finish(self) -> None:
        """End of input so far: emit the orders still without lines; lines that come later withdraw them."""
        remaining = self._previous(self.open, FINAL_BATCH)
        if remaining is None:
            return
        remaining = remaining.persist()
        self._write(_empty_order_rows(remaining), FINAL_BATCH)
        remaining.unpersist()

    def table(self) -> DataFrame:
        """All rows; the row without a line that stood for an order is gone once the order has lines."""
        if not any("=" in name for name in folder_names(self.spark, self.table_path)):
            return self.spark.createDataFrame([], WIDE_STREAM_SCHEMA)
        written = self.spark.read.parquet(self.table_path)
        lines = written.where(F.col("order_item_id").isNotNull())
        empty = (written.where(F.col("order_item_id").isNull()).dropDuplicates(["order_id"])
                 .join(lines.select("order_id"), "order_id", "left_anti"))
        table = lines.unionByName(empty)
        month = F.col("order_purchase_year_month").cast("string").alias("order_purchase_year_month")
        return table.select(*[month if c == "order_purchase_year_month" else c
                              for c in WIDE_STREAM_COLUMNS])


def start_wide_order_items(spark: SparkSession, data_dir: str, base: str,
                           max_files_per_trigger: int | None = None) -> tuple[StreamingQuery, WideStream]:
    job = WideStream(spark, data_dir, base)
    writer = order_and_line_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(job.process)
    query = writer.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start()
    return query, job


def stream_wide_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide order-line table kept current from the order and line streams."""
    base = scratch_path(spark, "wide-stream")
    query, job = start_wide_order_items(spark, data_dir, base)
    query.awaitTermination()
    job.finish()
    return job.table()


# -- month-by-month merge -------------------------------------------------------------------


def month_contributions(wide_month: DataFrame) -> DataFrame:
    """Per customer of one month's wide rows: latest purchase, orders and spend in that month."""
    return (wide_month.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "order_purchase_year_month")
            .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count_distinct("order_id").alias("orders"),
                 F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))


CONTRIBUTION_COLUMNS = ["customer_id", "last_purchase", "orders", "spend", "order_purchase_year_month"]
CONTRIBUTION_SCHEMA = ("customer_id string, last_purchase timestamp_ntz, orders bigint, "
                       "spend decimal(28,2), order_purchase_year_month string")


class MonthlyCustomerMerge:
    """Customer table built by merging one purchase month at a time.

    ``contributions`` holds one partition per applied month (rewritten when the
    month is redone), so its partitions are the record of applied months; the
    customer table is upserted with the recomputed rows of the customers present
    in the month.  A customer that a redone month no longer holds keeps a
    contribution of zero orders there; customers without orders aren't returned.
    """

    def __init__(self, base: str):
        self.contrib_path = f"{base}/contributions"
        self.customers = KeyedTable(f"{base}/customers", ["customer_id"], CUSTOMER_TOTALS)

    def contributions(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(CONTRIBUTION_SCHEMA).parquet(self.contrib_path)

    def applied_months(self, spark: SparkSession) -> list[str]:
        return [r[0] for r in self.contributions(spark).select("order_purchase_year_month")
                .distinct().orderBy(1).collect()]

    def merge_month(self, spark: SparkSession, wide: DataFrame, month: str, seq: int) -> None:
        rows = wide.where(F.col("order_purchase_year_month") == month)
        new = month_contributions(rows).select(*CONTRIBUTION_COLUMNS).withColumn("spend", F.col("spend").cast("decimal(28,2)"))
        if f"order_purchase_year_month={month}" in folder_names(spark, self.contrib_path):
            before = checkpointed(self.contributions(spark).where(F.col("order_purchase_year_month") == month).select("customer_id"))
            gone = before.join(new, "customer_id", "left_anti").select(
                "customer_id", F.lit(None).cast("timestamp_ntz").alias("last_purchase"), F.lit(0).cast("long").alias("orders"),
                F.lit(0).cast("decimal(28,2)").alias("spend"), F.lit(month).alias("order_purchase_year_month"))
            new = new.unionByName(gone)
        (new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_purchase_year_month").parquet(self.contrib_path))
        contrib = self.contributions(spark)
        touched = contrib.where(F.col("order_purchase_year_month") == month).select("customer_id")
        merged = (contrib.join(touched, "customer_id", "left_semi")
                  .groupBy("customer_id")
                  .agg(F.max("last_purchase").alias("last_purchase"),
                       F.sum("orders").cast("long").alias("frequency"),
                       F.sum("spend").cast("double").alias("monetary")))
        self.customers.write_batch(merged, seq)

    def table(self, spark: SparkSession) -> DataFrame:
        return self.customers.current(spark).where(F.col("frequency") > 0)


def rfm_monthly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase table built by merging the purchase months in ascending order."""
    wide = load_wide(spark, data_dir).select(
        "customer_id", "order_id", "order_purchase_timestamp", "price", "order_purchase_year_month")
    wide = checkpointed(wide)
    months = [r[0] for r in wide.select("order_purchase_year_month").distinct()
              .orderBy("order_purchase_year_month").collect()]
    merge = MonthlyCustomerMerge(scratch_path(spark, "rfm-monthly"))
    for seq, month in enumerate(months):
        merge.merge_month(spark, wide, month, seq)
    return merge.table(spark)
