"""Structured Streaming jobs over the arriving order, line and review tables.

Each ``start_*`` function starts one streaming query with an explicit output and
checkpoint folder and returns the running query; restarting it with the same
folders resumes from the checkpoint.  Each ``stream_*`` function runs its job
once over everything available (``availableNow``) in fresh folders below the
shared work folder and returns the resulting table.

Sums are kept as amounts per micro-batch, so late rows count however late they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.denorm import product_english_names
from ..session import scratch_path
from ..sources.orders import typed_orders
from ..sources.schemas import SCHEMAS
from ..sources.tables import Tables
from .keyed import BATCH, KeyedTable, SummedTable
from .sources import table_stream

LINE_COLUMNS = [f.name for f in SCHEMAS["order_lines"].fields]
LINE_KEY = ["order_id", "order_item_id"]
REVIEW_LATENESS = "INTERVAL 60 DAYS"

SELLER_TOTALS = "seller_id string, sales decimal(18,2), lines long"
MONTHLY_SALES = "seller_id string, category string, month date, monthly_sales decimal(28,2), lines long"
REVIEW_COUNTS = "day date, review_score int, reviews long"


def _available_now(query_writer, checkpoint: str) -> StreamingQuery:
    return query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# -- deduplicated lines -----------------------------------------------------------------


def start_dedupe_order_lines(spark: SparkSession, data_dir: str, out_path: str,
                             checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct whole line once to ``out_path`` (Parquet).

    The deduplication state holds the key of every line seen (kept in the state
    store across restarts), so a repeat is dropped whichever batch it arrives in.
    Repeated lines are exact copies sharing (order_id, order_item_id), so the key
    is all the state needs.
    """
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger)
    writer = lines.dropDuplicates(LINE_KEY).writeStream.format("parquet").option("path", out_path)
    return _available_now(writer.outputMode("append"), checkpoint)


def stream_dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line stream stored without repeats (equals the batch deduplication)."""
    base = scratch_path(spark, "dedupe-lines")
    start_dedupe_order_lines(spark, data_dir, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(SCHEMAS["order_lines"]).parquet(f"{base}/table")


# -- running seller totals ----------------------------------------------------------------


def start_seller_sales_totals(spark: SparkSession, data_dir: str, table_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running sales and distinct-line count per seller, upserted per micro-batch."""
    lines = table_stream(spark, data_dir, "order_lines", max_files_per_trigger)
    totals = (lines.dropDuplicates(LINE_KEY).groupBy("seller_id")
              .agg(F.sum("price").cast("decimal(18,2)").alias("sales"),
                   F.count(F.lit(1)).alias("lines")))
    table = KeyedTable(table_path, ["seller_id"], SELLER_TOTALS)
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: table.write_batch(batch, batch_id))
    return _available_now(writer, checkpoint)


def stream_seller_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: running sales total (DECIMAL) and distinct line count from the line stream."""
    base = scratch_path(spark, "seller-totals")
    start_seller_sales_totals(spark, data_dir, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return KeyedTable(f"{base}/table", ["seller_id"], SELLER_TOTALS).current(spark)


# -- running monthly sales ----------------------------------------------------------------


class MonthlySales:
    """Monthly sales per seller and English category, added up from the line stream.

    Lines whose order isn't stored yet wait, as a small snapshot per
    micro-batch, and are tried again with every later one.
    """

    def __init__(self, spark: SparkSession, data_dir: str, base: str):
        self.spark, self.data_dir, self.base = spark, data_dir, base
        self.sales = SummedTable(f"{base}/sales", ["seller_id", "category", "month"], MONTHLY_SALES)
        self.waiting = KeyedTable(f"{base}/waiting", LINE_KEY, "order_id string, order_item_id int, seller_id string, product_id string, price decimal(18,2)")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        t = Tables(self.spark, self.data_dir)
        columns = ["order_id", "order_item_id", "seller_id", "product_id", "price"]
        before = self.waiting.log(self.spark).where(F.col(BATCH) == batch_id - 1)
        orders = typed_orders(t.shop_orders).select("order_id", "order_purchase_timestamp")
        found = lines.select(*columns).unionByName(before.select(*columns)).join(orders, "order_id", "left").persist()
        try:
            self.waiting.write_batch(found.where("order_purchase_timestamp is null").select(*columns), batch_id)
            english = product_english_names(t.catalog_products, t.category_names).select(
                "product_id", F.col("product_category_name_english").alias("category"))
            month = F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month")
            sales = found.where("order_purchase_timestamp is not null").join(english, "product_id").dropna(subset=["seller_id", "category", "price"]) \
                .groupBy("seller_id", "category", month).agg(F.sum("price").alias("monthly_sales"), F.count(F.lit(1)).alias("lines"))
            self.sales.write_batch(sales, batch_id)
        finally:
            found.unpersist()

    def start(self, max_files_per_trigger: int | None = None) -> StreamingQuery:
        lines = table_stream(self.spark, self.data_dir, "order_lines", max_files_per_trigger).dropDuplicates(LINE_KEY)
        return _available_now(lines.writeStream.foreachBatch(self.process), f"{self.base}/checkpoint")

    def table(self) -> DataFrame:
        return self.sales.current(self.spark).withColumn("monthly_sales", F.col("monthly_sales").cast("double"))


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running monthly sales and line counts per seller and English category."""
    job = MonthlySales(spark, data_dir, scratch_path(spark, "monthly-sales"))
    job.start().awaitTermination()
    return job.table()


# -- daily review scores ----------------------------------------------------------------


class DailyReviewScores:
    """Reviews per creation day and score, added up from the review stream.

    A day closes when a review created more than 60 days after it has been read.
    Its counts then also go to the table of closed days, and again if a later
    review changes them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, base: str):
        self.spark, self.data_dir, self.base = spark, data_dir, base
        key = ["day", "review_score"]
        self.counts = SummedTable(f"{base}/counts", key, REVIEW_COUNTS)
        self.closed = KeyedTable(f"{base}/closed", key, REVIEW_COUNTS)

    def process(self, reviews: DataFrame, batch_id: int) -> None:
        counts = reviews.groupBy(F.to_date("review_creation_date").alias("day"), "review_score").agg(F.count(F.lit(1)).alias("reviews"))
        self.counts.write_batch(counts, batch_id)
        log = self.counts.log(self.spark)
        limit = f"(max(day) filter (where {BATCH} {{}} {batch_id})) - {REVIEW_LATENESS}"
        limits = log.agg(F.expr(limit.format("<")).cast("date").alias("before"), F.expr(limit.format("<=")).cast("date").alias("now")).first()
        if limits["now"] is None:
            return
        touched = log.where(F.col(BATCH) == batch_id).select("day").distinct().withColumn("touched", F.lit(True))
        ended = self.counts.current(self.spark, batch_id).where(F.col("day") < F.lit(limits["now"])).join(F.broadcast(touched), "day", "left")
        newly = F.lit(True) if limits["before"] is None else F.col("day") >= F.lit(limits["before"])
        self.closed.write_batch(ended.where(newly | F.col("touched")).drop("touched"), batch_id)

    def start(self, max_files_per_trigger: int | None = None) -> StreamingQuery:
        reviews = table_stream(self.spark, self.data_dir, "order_reviews", max_files_per_trigger)
        return _available_now(reviews.writeStream.foreachBatch(self.process), f"{self.base}/checkpoint")


def stream_review_scores_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily review counts per score from the review stream; closed days are also written to a table of their own."""
    job = DailyReviewScores(spark, data_dir, scratch_path(spark, "review-scores"))
    job.start().awaitTermination()
    return job.counts.current(spark)
