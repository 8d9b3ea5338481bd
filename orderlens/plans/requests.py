"""Answers for the sellers that a page asks for: dashboard panels and customers of one segment.

Clusters and the landscape are those of all customers and sellers; everything
per seller is computed for the requested ones only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rfm
from ..session import checkpointed, scratch_path
from ..sources.tables import Tables
from .base import load_wide, narrow
from .catalog import seller_points
from .clusters import cluster_customers, customers_in_segments, funnel_rows, seller_customers, share_rows
from .dashboard import DASHBOARD_COLUMNS
from .landscape import landscape_points

POINTS = ["seller_lat", "seller_lng", "customer_lat", "customer_lng"]


def busiest_sellers(spark: SparkSession, data_dir: str, count: int) -> list[str]:
    """The sellers with most stored order lines; of equals the least id."""
    lines = Tables(spark, data_dir).order_lines.where(F.col("seller_id").isNotNull())
    top = lines.groupBy("seller_id").count().orderBy(F.col("count").desc(), "seller_id").limit(count)
    return [r["seller_id"] for r in top.collect()]


def _clusters(wide: DataFrame) -> DataFrame:
    return checkpointed(cluster_customers(checkpointed(rfm.rfm_scores(wide))))


def metric_rows(df: DataFrame, panel: str, label: F.Column, metrics: dict[str, str]) -> DataFrame:
    """One row for each entry of ``metrics`` (name -> column)."""
    values = [F.struct(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value")) for name, col in metrics.items()]
    return df.select("seller_id", F.lit(panel).alias("panel"), label.cast("string").alias("label"), F.inline(F.array(*values)))


def panel_rows(found: DataFrame, funnel: DataFrame, share: DataFrame, theirs: DataFrame) -> DataFrame:
    """(seller_id, panel, label, metric, value) from sellers' status, cluster views and order lines.

    ``found`` has seller_id, status, lines, seller_lat and seller_lng; the other
    tables must only hold sellers whose status is ok.
    """
    customers = (theirs.dropna(subset=POINTS).groupBy("seller_id", "customer_zip_code_prefix")
                 .agg(F.max("customer_lat").alias("lat"), F.max("customer_lng").alias("lng"), F.count(F.lit(1)).alias("lines")))
    cluster = F.col("cluster_label")
    return reduce(DataFrame.unionByName, [
        metric_rows(found, "status", F.col("status"), {"lines": "lines"}),
        metric_rows(funnel, "funnel", cluster, {c: c for c in ("all_customers", "seller_customers", "seller_ratio")}),
        metric_rows(share, "share", cluster, {"share": "share"}),
        metric_rows(found.where("status = 'ok'"), "seller", F.lit("point"), {"lat": "seller_lat", "lng": "seller_lng"}),
        metric_rows(customers, "customers", F.col("customer_zip_code_prefix"), {c: c for c in ("lat", "lng", "lines")}),
    ])


def requested_panels(wide: DataFrame, sellers: Iterable[str]) -> DataFrame:
    """(seller_id, panel, label, metric, value) for each seller asked for.

    Every one has a status: ``no_data`` without order lines, ``no_location``
    without a map point, else ``ok``; only the last kind has other panels.
    """
    wanted = wide.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(sellers)], "seller_id string")
    theirs = wide.join(F.broadcast(wanted), "seller_id", "left_semi")
    points = seller_points(theirs)
    lines = theirs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines"))
    status = (F.when(F.col("lines").isNull(), "no_data").when(F.col("seller_lat").isNull(), "no_location").otherwise("ok"))
    found = checkpointed(wanted.join(lines, "seller_id", "left").join(points, "seller_id", "left")
                         .withColumn("status", status).fillna(0, ["lines"]))
    ok = found.where("status = 'ok'")
    theirs = theirs.join(F.broadcast(ok.select("seller_id")), "seller_id", "left_semi")
    clusters = _clusters(wide)
    pairs = checkpointed(seller_customers(theirs).join(clusters, "customer_id"))
    return panel_rows(found, funnel_rows(clusters, pairs), share_rows(pairs), theirs)


def publish_requested_dashboard(spark: SparkSession, data_dir: str, sellers: Iterable[str], path: str) -> None:
    """Write the panels of the sellers asked for, and their landscape points, below ``path``."""
    wide = narrow(load_wide(spark, data_dir), *DASHBOARD_COLUMNS, "customer_zip_code_prefix")
    requested_panels(wide, sellers).write.parquet(f"{path}/panels")
    panels = spark.read.parquet(f"{path}/panels")
    ok = panels.where("panel = 'status' and label = 'ok'").select(F.col("seller_id").alias("id"))
    points = landscape_points(wide).where("kind = 'seller'").join(F.broadcast(ok), "id", "left_semi")
    points.write.parquet(f"{path}/landscape")


def requested_seller_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard panels of the five busiest sellers and of a seller that doesn't exist."""
    path = scratch_path(spark, "requested-dashboard")
    publish_requested_dashboard(spark, data_dir, [*busiest_sellers(spark, data_dir, 5), "unknown"], path)
    return spark.read.parquet(f"{path}/panels")


def segment_customers(customers: DataFrame, seller_id: str, segment: str | None = None) -> DataFrame:
    """One seller's rows of ``customers`` (seller_id, customer_id, segment, ...) in one segment.

    Without a name it is the segment of the seller's customer with the least
    id.  An unknown seller or segment gives no rows.
    """
    theirs = customers.where(F.col("seller_id") == seller_id)
    chosen = F.lit(segment) if segment is not None else theirs.select(F.min_by("segment", "customer_id")).scalar()
    return theirs.where(F.col("segment") == chosen).drop("seller_id")


def requested_segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the busiest seller: in its first segment, in '일반' and in a segment that doesn't exist."""
    wide = narrow(load_wide(spark, data_dir), "customer_id", "order_id", "order_purchase_timestamp", "price", "seller_id")
    seller = (busiest_sellers(spark, data_dir, 1) or ["unknown"])[0]
    pairs = seller_customers(wide.where(F.col("seller_id") == seller)).join(_clusters(wide), "customer_id")
    customers = checkpointed(customers_in_segments(pairs))
    answers = [segment_customers(customers, seller, name).select(F.lit(i).alias("request"), "*")
               for i, name in enumerate((None, "일반", "unknown"), 1)]
    return reduce(DataFrame.unionByName, answers)
