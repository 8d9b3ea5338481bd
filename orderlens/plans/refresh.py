"""Everything the seller dashboard and the customer page read, published as one consistent version.

Each run writes its tables to a folder of its own.  The folder counts as
published once it holds the marker file, which is created last, in one step,
after the tables' keys have been checked.  Until then, and if a run fails,
readers keep the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rfm, series
from ..operators.denorm import write_partitioned_by_month
from ..session import checkpointed, folder_names, scratch_path
from ..sources.tables import Tables
from .base import load_wide
from .catalog import customer_routes, seller_login_lookup, seller_points
from .clusters import MEASURES, cluster_customers, customers_in_segments, funnel_rows, seller_customers, share_rows
from .forecast import sales_report
from .landscape import landscape_points
from .pages import all_seller_pages, pages_of, write_for_lookup

MARKER = "_PUBLISHED"

#: The published tables and the columns that identify a row.
TABLE_KEYS = {
    "wide_order_items": ["order_id", "order_item_id"],
    "rfm_segments": ["customer_id"],
    "customer_clusters": ["customer_id"],
    "cluster_funnel": ["seller_id", "cluster_label"],
    "cluster_share": ["seller_id", "cluster_label"],
    "customers_by_segment": ["seller_id", "customer_id"],
    "seller_locations": ["seller_id"],
    "seller_customer_routes": ["order_id", "order_item_id"],
    "seller_sales_report": ["seller_id", "position"],
    "seller_login_lookup": ["login_id"],
    "category_landscape": ["kind", "id"],
    "seller_pages": ["seller_id", "panel", "label", "metric"],
}
#: Tables made for lookups, which repeat what others say about sellers.
DERIVED = ["category_landscape", "seller_pages"]


def published_folder(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest published version below ``path``, or None."""
    done = [name for name in folder_names(spark, path) if MARKER in folder_names(spark, f"{path}/{name}")]
    return f"{path}/{max(done)}" if done else None


def new_version(path: str) -> str:
    """A folder for the next version; names sort by time."""
    return f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, folder: str, keys: dict[str, list[str]]) -> DataFrame:
    """Publish the tables of ``folder`` together, unless a key repeats in one of them.

    Returns (table_name, rows, sellers, customers): the number of rows and of
    different seller_id and customer_id values, null without such a column.
    """
    facts = []
    for name, key in keys.items():
        table = spark.read.parquet(f"{folder}/{name}")
        different = {out: F.count_distinct(col) if col in table.columns else F.lit(None).cast("long")
                     for out, col in (("sellers", "seller_id"), ("customers", "customer_id"))}
        facts.append(table.agg(F.count(F.lit(1)).alias("rows"), *[c.alias(out) for out, c in different.items()],
                               F.count_distinct(F.struct(*key)).alias("keys")).select(F.lit(name).alias("table_name"), "*"))
    found = reduce(DataFrame.unionByName, facts).collect()  # one row per table
    repeated = [row["table_name"] for row in found if row["rows"] != row["keys"]]
    if repeated:
        raise ValueError(f"not published, keys repeat in: {', '.join(repeated)}")
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)
    return spark.createDataFrame([tuple(row)[:4] for row in found], "table_name string, rows long, sellers long, customers long")


def write_dashboard_tables(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write all tables below ``folder``; later ones are computed from those already stored."""
    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    joined = load_wide(spark, data_dir)
    write_partitioned_by_month(joined, f"{folder}/wide_order_items")
    wide = spark.read.schema(joined.schema).parquet(f"{folder}/wide_order_items")

    scores = stored("rfm_segments", rfm.with_rule_segment(rfm.rfm_scores(wide))).drop("segment")
    clusters = stored("customer_clusters", cluster_customers(scores).select("customer_id", *MEASURES, "cluster", "cluster_label"))
    theirs = clusters.join(scores.drop(*MEASURES), "customer_id")
    pairs = stored("customers_by_segment", customers_in_segments(seller_customers(wide).join(theirs, "customer_id"))) \
        .withColumnRenamed("segment", "cluster_label")
    stored("cluster_funnel", funnel_rows(clusters, pairs))
    stored("cluster_share", share_rows(pairs))

    stored("seller_locations", seller_points(wide))
    stored("seller_customer_routes", customer_routes(wide))
    write_for_lookup(seller_login_lookup(spark, data_dir), f"{folder}/seller_login_lookup", "login_id")
    sales = checkpointed(series.monthly_series(wide))
    stored("seller_sales_report", sales_report(series.feature_rows(sales)).drop("_sales"))
    stored("category_landscape", landscape_points(wide))
    write_for_lookup(all_seller_pages(spark, folder), f"{folder}/seller_pages", "seller_id")


def publish_dashboard_tables(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Build the next version of all tables below ``path`` and publish it; returns what :func:`publish_version` does."""
    folder = new_version(path)
    write_dashboard_tables(spark, data_dir, folder)
    return publish_version(spark, folder, TABLE_KEYS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, sellers and customers of each table of a freshly published version (without those made for lookups)."""
    facts = publish_dashboard_tables(spark, data_dir, scratch_path(spark, "dashboard"))
    return facts.where(~F.col("table_name").isin(DERIVED))


def seller_pages(spark: SparkSession, path: str, logins: Iterable[str]) -> DataFrame:
    """Pages of the sellers behind login names, from the newest published version below ``path``."""
    folder = published_folder(spark, path)
    if folder is None:
        raise ValueError(f"nothing is published below {path}")
    return pages_of(spark, folder, logins)


def published_seller_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages of the first and the last login name and of one that doesn't exist, from a freshly published version."""
    path = scratch_path(spark, "dashboard")
    publish_dashboard_tables(spark, data_dir, path)
    ends = Tables(spark, data_dir).seller_logins.agg(F.min("login_id"), F.max("login_id")).first()
    return seller_pages(spark, path, [*filter(None, ends), "unknown"]).where("panel != 'landscape'")
