"""Corrections of sellers, products, category names and postcode points in the stored order-line table.

Two versions of the lookup tables are compared.  Only purchase months that hold
a changed seller, product or postcode are rewritten, from the stored rows alone:
orders and lines are not joined again.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.denorm import product_english_names, write_partitioned_by_month, zip_centroids
from ..session import checkpointed
from ..sources.tables import Tables

MONTH = "order_purchase_year_month"
#: Means of the same points may differ by this much, since their order of addition isn't fixed.
SAME = 1e-9


class Lookups(NamedTuple):
    """One version of the tables that lines and orders are enriched from."""

    sellers: DataFrame
    products: DataFrame
    category_names: DataFrame
    zip_points: DataFrame

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> Lookups:
        t = Tables(spark, data_dir)
        return cls(t.shop_sellers, t.catalog_products, t.category_names, t.zip_points)

    def columns_by_key(self) -> dict[str, DataFrame]:
        """For each key of the wide table the columns that depend on it."""
        centroids = zip_centroids(self.zip_points).drop("points")
        points = {side: centroids.toDF(f"{side}_zip_code_prefix", f"{side}_lat", f"{side}_lng") for side in ("seller", "customer")}
        return {
            "seller_id": self.sellers.join(points["seller"], "seller_zip_code_prefix", "left"),
            "product_id": product_english_names(self.products, self.category_names).drop("product_category_name"),
            "customer_zip_code_prefix": points["customer"],
        }


def changed_keys(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys whose other columns differ between two versions, or that only one of them has."""
    def same(name: str, kind: str) -> Column:
        before, now = F.col(f"old.{name}"), F.col(f"new.{name}")
        return F.coalesce(F.abs(before - now) <= SAME, before.isNull() & now.isNull()) if kind == "double" else before.eqNullSafe(now)

    alike = reduce(Column.__and__, [same(name, kind) for name, kind in new.dtypes])
    joined = old.alias("old").join(new.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"), "full")
    return joined.where(~alike).select(F.coalesce(f"old.{key}", f"new.{key}").alias(key)).distinct()


def correct_stored_lines(spark: SparkSession, path: str, old: Lookups, new: Lookups) -> list[str]:
    """Bring the wide table at ``path`` (partitioned by purchase month) up to date; returns the rewritten months.

    A month is replaced once all its rows are written, so after a stop each
    month is as before or corrected, and the same call completes the rest.
    """
    stored = spark.read.parquet(path)
    stored = stored.withColumn(MONTH, F.col(MONTH).cast("string"))
    before, now = old.columns_by_key(), new.columns_by_key()
    touched = [stored.join(changed_keys(before[key], now[key], key), key, "left_semi").select(MONTH) for key in now]
    months = sorted(row[0] for row in reduce(DataFrame.union, touched).distinct().collect())
    if months:
        rows = stored.where(F.col(MONTH).isin(months))
        for key, columns in now.items():
            rows = rows.drop(*[c for c in columns.columns if c != key]).join(columns, key, "left")
        write_partitioned_by_month(checkpointed(rows.select(*stored.columns)), path)
    return months
