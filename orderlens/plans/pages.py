"""Seller pages that are ready before anybody asks: one sorted table with all panels of all sellers.

A page is answered by two lookups, of the login and of its seller.  Both tables
are sorted by the key they are asked for and carry Bloom filters of it, so a
lookup reads the few row groups that can hold it, however many sellers there are.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpointed
from .requests import metric_rows, panel_rows

ROW_GROUP_BYTES = 16 << 20


def write_for_lookup(rows: DataFrame, path: str, key: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write ``rows`` sorted by ``key``, with a Bloom filter of it in each row group."""
    rows.repartitionByRange(key).sortWithinPartitions(key).write \
        .option(f"parquet.bloom.filter.enabled#{key}", "true").option("parquet.block.size", row_group_bytes).parquet(path)


def all_seller_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(seller_id, panel, label, metric, value) of every seller with order lines, from the tables stored in ``folder``.

    Panels are those of a requested dashboard, the sales report and the
    seller's point in the landscape; only sellers whose status is ok have more
    than that status.
    """
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder}/{name}")

    wide = table("wide_order_items").where("seller_id is not null")
    # One row per seller, kept because every panel asks for it: else the order lines are counted again.
    found = checkpointed(wide.groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines")).join(table("seller_locations"), "seller_id", "left")
                         .withColumn("status", F.when(F.col("seller_lat").isNull(), "no_location").otherwise("ok")))
    ok = found.where("status = 'ok'").select("seller_id")

    def theirs(rows: DataFrame) -> DataFrame:
        return rows.join(ok, "seller_id", "left_semi")

    report = theirs(table("seller_sales_report"))
    points = theirs(table("category_landscape").where("kind = 'seller'").withColumnRenamed("id", "seller_id"))
    return reduce(DataFrame.unionByName, [
        panel_rows(found, theirs(table("cluster_funnel")), theirs(table("cluster_share")), theirs(wide)),
        metric_rows(report, "sales", F.concat_ws(" ", "position", "category"), {"sales": "sales", "share": "share"}),
        metric_rows(points, "landscape", F.lit("point"), {c: c for c in "xyz"}),
    ])


def pages_of(spark: SparkSession, folder: str, logins: Iterable[str]) -> DataFrame:
    """(login_id, seller_id, panel, label, metric, value) for login names, each once, from one published version.

    Every name has a status with its seller's number of order lines:
    ``unknown_login``, ``unknown_seller``, ``no_data``, ``no_location`` or ``ok``.
    """
    names = list(dict.fromkeys(logins))
    lookup = spark.read.parquet(f"{folder}/seller_login_lookup").where(F.col("login_id").isin(names))
    known = {row["login_id"]: row for row in lookup.collect()}  # a row for each name asked for, at most
    asked = spark.createDataFrame([(n, known[n]["seller_id"], known[n]["status"]) if n in known else (n, None, "unknown_login") for n in names],
                                  "login_id string, seller_id string, login_status string")
    sellers = sorted({row["seller_id"] for row in known.values()})
    pages = spark.read.parquet(f"{folder}/seller_pages").where(F.col("seller_id").isin(sellers))
    # A login without a page still has a status; every seller with a page has a row for it there.
    is_status = F.coalesce("panel", F.lit("status")) == "status"
    label = F.when(F.col("login_status") != "ok", F.col("login_status")).otherwise(F.coalesce("label", F.lit("no_data")))
    return asked.join(pages, "seller_id", "left").where(is_status | (F.col("login_status") == "ok")).select(
        "login_id", "seller_id", F.coalesce("panel", F.lit("status")).alias("panel"), F.when(is_status, label).otherwise(F.col("label")).alias("label"),
        F.coalesce("metric", F.lit("lines")).alias("metric"), F.when(is_status, F.coalesce("value", F.lit(0.0))).otherwise(F.col("value")).alias("value"))
