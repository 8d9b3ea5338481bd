"""Product recommendations for the customer page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.recommendations import recommend
from .base import load_wide


def personal_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products at most for every person, chosen by what people with similar purchases bought."""
    purchases = load_wide(spark, data_dir).select(F.col("customer_unique_id").alias("person"), F.col("product_id").alias("item"))
    return recommend(purchases).select(F.col("person").alias("customer_unique_id"), "position", F.col("item").alias("product_id"), "score")
