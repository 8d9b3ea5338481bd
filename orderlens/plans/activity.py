"""Activity figures: payments by month, returning buyers, reviews and deliveries per seller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import parse_delivery_time, safe_ratio
from ..operators.joins import drop_key_repeats
from ..sources.tables import Tables
from .base import load_typed_orders, load_wide


def _month(col: str) -> F.Column:
    return F.to_date(F.date_trunc("month", col))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and value of payments per purchase month and payment type; payments of unknown orders are left out."""
    payments = drop_key_repeats(Tables(spark, data_dir).order_payments, ["order_id", "payment_sequential"])
    orders = load_typed_orders(spark, data_dir).select("order_id", _month("order_purchase_timestamp").alias("month"))
    return (payments.join(orders, "order_id").groupBy("month", "payment_type")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("decimal(20,2)").alias("value")))


def purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons of each first-purchase month buy again in later months, and what they spend."""
    person = Window.partitionBy("customer_unique_id")
    months = (load_wide(spark, data_dir).where(F.col("customer_unique_id").isNotNull())
              .groupBy("customer_unique_id", _month("order_purchase_timestamp").alias("month"))
              .agg(F.sum("price").alias("_sales"))
              .withColumn("cohort", F.min("month").over(person)))
    later = ((F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")).cast("int")
    counts = (months.groupBy("cohort", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("persons"), F.coalesce(F.sum("_sales"), F.lit(0)).alias("_sales")))
    everyone = F.sum(F.when(F.col("months_later") == 0, F.col("persons"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "months_later", "persons", (F.col("persons") / everyone).alias("share"),
                         F.col("_sales").cast("decimal(28,2)").alias("sales"))


def seller_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and mean score of the reviews of each seller's orders; exact repeated review rows count once.

    Reviews are partitioned by order first, so removing repeats and summing per
    order share one shuffle.
    """
    t = Tables(spark, data_dir)
    per_order = (t.order_reviews.repartition("order_id").distinct().groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_reviews"), F.sum("review_score").alias("_score"),
                      F.count("review_score").alias("_scored")))
    orders = t.order_lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    return (orders.join(per_order, "order_id", "left").groupBy("seller_id")
            .agg(F.coalesce(F.sum("_reviews"), F.lit(0)).alias("reviews"),
                 safe_ratio(F.sum("_score"), F.sum("_scored")).alias("mean_score")))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, deliveries, late deliveries and mean delivery time per seller.

    An order is late when it was delivered on a later day than estimated.
    """
    delivered, bought = F.col("_delivered"), F.col("order_purchase_timestamp")
    orders = (load_wide(spark, data_dir).where(F.col("seller_id").isNotNull())
              .select("seller_id", "order_id", "order_purchase_timestamp", "order_estimated_delivery_date",
                      "order_delivered_customer_date").distinct()
              .withColumn("_delivered", parse_delivery_time(F.col("order_delivered_customer_date"))))
    late = F.to_date(delivered) > F.to_date("order_estimated_delivery_date")
    counts = orders.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count(delivered).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"), F.sum(F.timestamp_diff("SECOND", bought, delivered)).alias("_seconds"))
    return counts.select("seller_id", "orders", "delivered_orders", "late_orders",
                         safe_ratio(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"),
                         (safe_ratio(F.col("_seconds"), F.col("delivered_orders")) / 86400).alias("mean_delivery_days"))


def seller_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, orders and new and returning customers per seller and month, with the seller's standing in that month.

    Rows are first added up per seller, month and person, so no group of raw lines has to be held together.
    """
    sales = F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias("sales")
    month = F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month")
    people = (load_wide(spark, data_dir).where("seller_id is not null").groupBy("seller_id", month, "customer_unique_id")
              .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), sales)
              .withColumn("first_month", F.min("month").over(Window.partitionBy("seller_id", "customer_unique_id"))))
    person = F.col("customer_unique_id").isNotNull()
    months = people.groupBy("seller_id", "month").agg(
        F.sum("orders").alias("orders"), F.sum("lines").alias("lines"), F.sum("sales").cast("decimal(28,2)").alias("sales"),
        F.count_if(person).alias("customers"), F.count_if(person & (F.col("month") == F.col("first_month"))).alias("new_customers"))
    earlier = Window.partitionBy("seller_id").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    before = F.when(follows, F.lag("sales").over(earlier)).otherwise(F.lit(0))
    return months.withColumns({"sales_change": (F.col("sales") - before).cast("decimal(28,2)"),
                               "sales_rank": F.rank().over(Window.partitionBy("month").orderBy(F.desc("sales"))).cast("long")})
