"""Monthly sales series per (seller, category) and the forecast feature rows.

Money stays DECIMAL inside every sum (exact, order-independent) and becomes
DOUBLE only in the output columns.  The lag window is partitioned by series, so
a window partition holds one series (at most one row per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import rank_distributed

CATEGORY = "product_category_name_english"
MAJOR_THRESHOLD = 1000
SERIES_KEY = ["seller_id", "category"]


def monthly_series(wide: DataFrame) -> DataFrame:
    """(seller_id, category, month) sums with the previous observed month's sum.

    Columns: seller_id, category, month, year, month_of_year, monthly_sales,
    previous_month_sales, plus ``_sales_dec`` (exact decimal sum).  Each series'
    first month has no previous month and is left out.
    """
    monthly = (wide.where(F.col("seller_id").isNotNull() & F.col(CATEGORY).isNotNull()
                          & F.col("price").isNotNull())
               .groupBy("seller_id", F.col(CATEGORY).alias("category"),
                        F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month"))
               .agg(F.sum("price").alias("_sales_dec")))
    lagged = monthly.withColumn(
        "_prev_dec", F.lag("_sales_dec").over(Window.partitionBy(*SERIES_KEY).orderBy("month")))
    return (lagged.where(F.col("_prev_dec").isNotNull())
            .select("seller_id", "category", "month",
                    F.year("month").alias("year"), F.month("month").alias("month_of_year"),
                    F.col("_sales_dec").cast("double").alias("monthly_sales"),
                    F.col("_prev_dec").cast("double").alias("previous_month_sales"),
                    "_sales_dec"))


def category_totals(series: DataFrame, threshold: int = MAJOR_THRESHOLD) -> DataFrame:
    """category, total_sales (over all sellers), is_major (total >= threshold, exact)."""
    return (series.groupBy("category").agg(F.sum("_sales_dec").alias("_total"))
            .select("category", F.col("_total").cast("double").alias("total_sales"),
                    (F.col("_total") >= F.lit(threshold)).alias("is_major")))


def _major_rows(series: DataFrame, threshold: int) -> DataFrame:
    majors = category_totals(series, threshold).where("is_major").select("category")
    return series.join(majors, "category", "left_semi")


def _standardised(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """``rows`` with previous sales, year and month scaled by their means and population deviations in ``kept``."""
    stats = kept.select(F.struct(
        *[F.avg(c).alias(f"m_{c}") for c in ("previous_month_sales", "year", "month_of_year")],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in ("previous_month_sales", "year", "month_of_year")]
    )).scalar()

    def scaled(c: str) -> F.Column:
        sd = stats[f"s_{c}"]
        return (F.col(c).cast("double") - stats[f"m_{c}"]) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)

    return rows.select("seller_id", "category", "month", "monthly_sales", "previous_month_sales",
                       scaled("previous_month_sales").alias("scaled_previous"),
                       scaled("year").alias("scaled_year"),
                       scaled("month_of_year").alias("scaled_month"),
                       "_sales_dec")


def feature_rows(series: DataFrame, threshold: int = MAJOR_THRESHOLD) -> DataFrame:
    """Series rows of major categories with standardised previous sales, year and month.

    Means and population deviations are scalar aggregates over the kept rows
    (a deviation of 0 divides by 1).
    """
    kept = _major_rows(series, threshold)
    return _standardised(kept, kept)


def next_month_rows(series: DataFrame, threshold: int = MAJOR_THRESHOLD) -> DataFrame:
    """The feature row of every series for the month after the latest one, scaled like :func:`feature_rows`.

    monthly_sales, which is yet to come, holds the series' last known sales.
    """
    kept = _major_rows(series, threshold)
    month = F.add_months(kept.select(F.max("month")).scalar(), 1)
    last = (kept.groupBy(*SERIES_KEY).agg(F.max_by("_sales_dec", "month").alias("_sales_dec"))
            .withColumn("month", month).withColumn("year", F.year("month")).withColumn("month_of_year", F.month("month"))
            .withColumn("monthly_sales", F.col("_sales_dec").cast("double"))
            .withColumn("previous_month_sales", F.col("monthly_sales")))
    return _standardised(last, kept)


def split_key(df: DataFrame) -> F.Column:
    return F.concat_ws("|", "seller_id", "category", F.date_format("month", "yyyy-MM-dd"))


def train_test_split(features: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Add is_test: the ceil(fraction * n) rows first by md5('<seed>:' || key), ties by key."""
    keyed = features.withColumn("_key", split_key(features)).withColumn(
        "_hash", F.md5(F.concat(F.lit(f"{seed}:"), F.col("_key"))))
    n = keyed.count()
    n_test = -(-int(round(test_fraction * 10 ** 6)) * n // 10 ** 6)
    ranked = rank_distributed(keyed, ["_hash", "_key"], None, "_rank")
    return ranked.withColumn("is_test", F.col("_rank") <= F.lit(n_test)).drop("_key", "_hash", "_rank")
