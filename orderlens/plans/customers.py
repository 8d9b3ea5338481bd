"""Customer jobs: the wide table, RFM scores and rule segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rfm
from ..operators.denorm import write_partitioned_by_month
from ..sources.orders import unreadable_dates, write_typed_orders
from ..sources.tables import Tables
from .base import load_typed_orders, load_wide


def orders_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with readable purchase time; date columns typed, missing spellings nulled."""
    return load_typed_orders(spark, data_dir)


def order_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order_id, column, text) of every order date text that cannot be read."""
    return unreadable_dates(Tables(spark, data_dir).shop_orders)


def publish_typed_orders(spark: SparkSession, data_dir: str, typed_path: str,
                         quarantine_path: str) -> None:
    write_typed_orders(Tables(spark, data_dir).shop_orders, typed_path, quarantine_path)


def wide_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order line (orders without lines kept) with buyer, seller, category and points."""
    return load_wide(spark, data_dir)


def publish_wide_order_items(spark: SparkSession, data_dir: str, path: str,
                             months: list[str] | None = None) -> None:
    """Write the wide table partitioned by purchase month; ``months`` limits the rerun."""
    wide = load_wide(spark, data_dir)
    if months:
        wide = wide.where(F.col("order_purchase_year_month").isin(months))
    write_partitioned_by_month(wide, path)


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest purchase time over all readable orders (the recency reference)."""
    return load_typed_orders(spark, data_dir).agg(
        F.max("order_purchase_timestamp").alias("snapshot"))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency, monetary and 1-5 equal-rank scores per customer."""
    return rfm.rfm_scores(load_wide(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores plus the first matching rule segment."""
    return rfm.with_rule_segment(rfm_scores(spark, data_dir))


def rfm_segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per rule segment."""
    seg = rfm_segments(spark, data_dir)
    total = seg.select(F.count(F.lit(1))).scalar()
    return (seg.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .withColumn("share", F.col("customers") / total))


def customer_unique_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM values, scores and segment per person (customer_unique_id)."""
    wide = load_wide(spark, data_dir)
    return rfm.with_rule_segment(rfm.rfm_scores(wide, key="customer_unique_id"))
