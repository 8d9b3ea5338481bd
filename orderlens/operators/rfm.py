"""Recency / frequency / monetary values, scores and rule segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import elapsed_days, rule_segment
from .ranking import equal_rank_scores
from ..session import checkpointed


def snapshot_instant(wide: DataFrame):
    """The latest purchase time over all rows, as a scalar-subquery Column."""
    return wide.select(F.max("order_purchase_timestamp")).scalar()


def purchase_totals(wide: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per non-null key: last purchase, distinct orders and spend (0.0 when no line)."""
    return (wide.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max("order_purchase_timestamp").alias("last_purchase"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("monetary")))


def rfm_values(wide: DataFrame, key: str = "customer_id") -> DataFrame:
    """Per customer: recency (whole days to the snapshot), frequency, monetary."""
    snapshot = snapshot_instant(wide)
    return (purchase_totals(wide, key)
            .select(key, elapsed_days(F.col("last_purchase"), snapshot).cast("long").alias("recency"),
                    F.col("frequency").cast("long"), "monetary"))


def score_values(values: DataFrame, key: str = "customer_id") -> DataFrame:
    """RFM values plus 1-5 equal-rank scores (recency reversed: recent -> 5).

    The per-customer table is checkpointed once: it feeds three global ranks
    and its row count sets the buckets' limits.
    """
    values = checkpointed(values)
    return equal_rank_scores(values, {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"},
                             key, values.count(), reverse=("r_score",))


def rfm_scores(wide: DataFrame, key: str = "customer_id") -> DataFrame:
    """RFM values and scores per customer of the wide table."""
    scored = score_values(rfm_values(wide, key), key)
    return scored.select(key, "recency", "frequency", "monetary", "r_score", "f_score", "m_score")


def with_rule_segment(scores: DataFrame) -> DataFrame:
    return scores.withColumn("segment", rule_segment(F.col("r_score"), F.col("f_score"),
                                                     F.col("m_score")))
