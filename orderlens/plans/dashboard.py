"""Seller dashboard: every panel of the seller page for all requested sellers in one table.

Requested sellers are those the login table resolves to.  The result is tidy:
one row per (login, seller, panel, label, metric) with a numeric ``value`` or a
``text``.  Panels: ``status`` (ok, unknown_seller, no_data, no_location),
``funnel`` and ``share`` (cluster views), ``map`` (seller point and number of
customer points) and ``landscape`` (x, y, z of the seller in the category
landscape).  All sellers are computed in one job; nothing loops over sellers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .base import load_wide, narrow
from .catalog import customer_routes, seller_login_lookup, seller_points
from .clusters import funnel_rows, seller_clusters, share_rows
from .landscape import landscape_points

COLUMNS = ["seller_id", "panel", "label", "metric", "value", "text"]
# Columns of the wide table the panels read (checkpointed once, read by every panel).
DASHBOARD_COLUMNS = ("order_id", "order_item_id", "customer_id", "order_purchase_timestamp", "seller_id",
                     "price", "freight_value", "product_category_name_english", "seller_lat", "seller_lng",
                     "customer_lat", "customer_lng")


def _metrics(df: DataFrame, panel: str, label: F.Column, metrics: list[str]) -> DataFrame:
    return df.select("seller_id", F.explode(F.array(*[
        F.struct(F.lit(panel).alias("panel"), label.cast("string").alias("label"),
                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text")) for m in metrics])).alias("r")
    ).select("seller_id", "r.*")


def dashboard_rows(spark: SparkSession, data_dir: str, wide: DataFrame) -> DataFrame:
    logins = seller_login_lookup(spark, data_dir)
    clusters, pairs = seller_clusters(wide)
    points = seller_points(wide)
    lines = (wide.where(F.col("seller_id").isNotNull()).groupBy("seller_id")
             .agg(F.count(F.lit(1)).alias("_lines")))
    routes = customer_routes(wide).groupBy("seller_id").agg(F.count(F.lit(1)).alias("customer_points"))
    land = (landscape_points(wide).where(F.col("kind") == "seller")
            .select(F.col("id").alias("seller_id"), "x", "y", "z"))
    status = (logins.select("seller_id", F.col("status").alias("_login")).distinct()
              .join(lines, "seller_id", "left").join(points, "seller_id", "left")
              .select("seller_id",
                      F.when(F.col("_login") != "ok", F.col("_login"))
                      .when(F.col("_lines").isNull(), "no_data")
                      .when(F.col("seller_lat").isNull(), "no_location")
                      .otherwise("ok").alias("text")))
    panels = [
        status.select("seller_id", F.lit("status").alias("panel"), F.lit(None).cast("string").alias("label"),
                      F.lit("status").alias("metric"), F.lit(None).cast("double").alias("value"), "text"),
        _metrics(funnel_rows(clusters, pairs), "funnel", F.col("cluster_label"),
                 ["all_customers", "seller_customers", "seller_ratio"]),
        _metrics(share_rows(pairs), "share", F.col("cluster_label"), ["customers", "share"]),
        _metrics(points.join(routes, "seller_id", "left").fillna(0, ["customer_points"]), "map",
                 F.lit(None), ["seller_lat", "seller_lng", "customer_points"]),
        _metrics(land, "landscape", F.lit(None), ["x", "y", "z"]),
    ]
    rows = reduce(lambda a, b: a.unionByName(b), panels)
    requested = logins.select("login_id", "seller_id")
    return requested.join(rows, "seller_id").select("login_id", *COLUMNS)


def seller_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard panels of every seller a login resolves to, in one tidy table."""
    wide = narrow(load_wide(spark, data_dir), *DASHBOARD_COLUMNS)
    return dashboard_rows(spark, data_dir, wide)
