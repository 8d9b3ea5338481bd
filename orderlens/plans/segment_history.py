"""How customers move between the rule segments from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import bucket_of, elapsed_days
from ..operators import rfm
from ..operators.ranking import rank_distributed
from ..session import checkpointed
from .base import load_wide

NEW_CUSTOMER = "none"
SCORES = {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"}


def _until_next(rows: DataFrame, key: list[str], last: Column) -> DataFrame:
    """Each row once for every month from its own until the key's next row, or until ``last``."""
    following = F.lead("month").over(Window.partitionBy(*key).orderBy("month"))
    return (rows.withColumn("_until", F.coalesce(F.add_months(following, -1), last))
            .withColumn("month", F.explode(F.sequence("month", "_until", F.expr("interval 1 month"))))
            .drop("_until"))


def customer_states(wide: DataFrame) -> DataFrame:
    """(customer_id, month, recency, frequency, monetary) as known at each month's end, from the first purchase on.

    Purchases are summed per customer and month first, so running totals need
    a window of at most one row per month, however many orders a customer has.
    """
    month = F.to_date(F.date_trunc("month", "order_purchase_timestamp"))
    monthly = checkpointed(wide.groupBy("customer_id", month.alias("month")).agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("spend")))
    last = monthly.select(F.max("month")).scalar()
    so_far = Window.partitionBy("customer_id").orderBy("month")
    totals = monthly.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "month", F.max("last_purchase").over(so_far).alias("last_purchase"),
        F.sum("orders").over(so_far).alias("frequency"), F.sum("spend").over(so_far).cast("double").alias("monetary"))
    newest = (monthly.groupBy("month").agg(F.max("last_purchase").alias("_newest"))  # one row per month
              .select("month", F.max("_newest").over(Window.orderBy("month")).alias("snapshot")))
    return (_until_next(totals, ["customer_id"], last).join(F.broadcast(_until_next(newest, [], last)), "month")
            .select("customer_id", "month", elapsed_days(F.col("last_purchase"), F.col("snapshot")).cast("long").alias("recency"),
                    "frequency", "monetary"))


def monthly_segments(states: DataFrame) -> DataFrame:
    """``states`` with scores and rule segment among all customers of the same month.

    All months are ranked in one sort; a month's own ranks start after the rows
    of the months before it.
    """
    states = checkpointed(states)
    sizes = states.groupBy("month").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_before", F.sum("_n").over(Window.orderBy("month")) - F.col("_n"))
    scored = states.join(F.broadcast(sizes), "month")
    for value, score in SCORES.items():
        ranked = rank_distributed(scored, ["month", value], "customer_id", "_rank")
        bucket = bucket_of(F.col("_rank") - F.col("_before"), F.col("_n"))
        scored = ranked.withColumn(score, (6 - bucket if value == "recency" else bucket).cast("int")).drop("_rank")
    return rfm.with_rule_segment(scored.drop("_n", "_before"))


def rfm_segment_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month, segment at the end of the month before ('none' for new ones) and segment at its end."""
    wide = load_wide(spark, data_dir).select("customer_id", "order_id", "order_purchase_timestamp", "price")
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("month"))
    moves = monthly_segments(customer_states(wide)).select(
        "month", F.coalesce(before, F.lit(NEW_CUSTOMER)).alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
