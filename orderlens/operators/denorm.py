"""The denormalised order-line table and its lookups.

Plan shape: lines are enriched with seller, English category and seller point;
orders with buyer and customer point; the two meet in one shuffle join on
order_id.  Postcode points are pre-aggregated to one centroid per prefix before
any join.  No side is forced into a broadcast: the planner broadcasts a side
when its size (file statistics, or the measured shuffle size under adaptive
execution) is below ``spark.sql.autoBroadcastJoinThreshold`` and uses a
sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .joins import drop_key_repeats


LINE_KEY = ["order_id", "order_item_id"]

WIDE_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_unique_id", "customer_zip_code_prefix",
    "customer_city", "customer_state", "order_item_id", "product_id", "seller_id",
    "shipping_limit_date", "price", "freight_value", "seller_zip_code_prefix", "seller_city",
    "seller_state", "product_category_name_english", "seller_lat", "seller_lng", "customer_lat",
    "customer_lng", "order_purchase_year", "order_purchase_month", "order_purchase_year_month",
]


def zip_centroids(zip_points: DataFrame) -> DataFrame:
    """Mean point and point count per postcode prefix (all rows, outliers and repeats included)."""
    return (zip_points
            .where(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("points")))


def product_english_names(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """product_id, product_category_name and its English name by exact key match."""
    names = category_names.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id", "product_category_name", "product_category_name_english"))


def _points(centroids: DataFrame, prefix_col: str, lat: str, lng: str) -> DataFrame:
    return centroids.select(F.col("zip_prefix").alias(prefix_col),
                            F.col("lat").alias(lat), F.col("lng").alias(lng))


def wide_order_items(orders: DataFrame, buyers: DataFrame, lines: DataFrame, sellers: DataFrame,
                     products: DataFrame, category_names: DataFrame,
                     zip_points: DataFrame) -> DataFrame:
    """One row per (order, distinct line); an order without lines keeps one row.

    ``orders`` are typed orders.  Exact repeated buyer and line rows count once
    (repeats share their key: a line's (order_id, order_item_id), a buyer's
    customer_id); lines of unknown orders are dropped (the order side drives the
    left join).
    """
    centroids = zip_centroids(zip_points)
    # Lines equal in (order_id, order_item_id) are exact copies, and so are
    # buyers equal in customer_id: removing repeats by those keys keeps the same
    # rows while letting the scan read only the columns a job uses.  Lines are
    # hash-partitioned by order_id first, so the repeat removal and the final
    # join on order_id share one shuffle; the dimension joins in between are
    # broadcast when the planner finds them small, which keeps that partitioning.
    line_side = (drop_key_repeats(lines.repartition("order_id"), LINE_KEY)
                 .join(sellers, "seller_id", "left")
                 .join(products.select("product_id", "product_category_name"), "product_id", "left")
                 .join(category_names.select("product_category_name", "product_category_name_english"),
                       "product_category_name", "left")
                 .drop("product_category_name")
                 .join(_points(centroids, "seller_zip_code_prefix", "seller_lat", "seller_lng"),
                       "seller_zip_code_prefix", "left"))
    order_side = (orders
                  .join(drop_key_repeats(buyers, ["customer_id"]), "customer_id", "left")
                  .join(_points(centroids, "customer_zip_code_prefix", "customer_lat",
                                "customer_lng"),
                        "customer_zip_code_prefix", "left"))
    ts = F.col("order_purchase_timestamp")
    return (order_side.join(line_side, "order_id", "left")
            .withColumn("order_purchase_year", F.year(ts))
            .withColumn("order_purchase_month", F.month(ts))
            .withColumn("order_purchase_year_month", F.date_format(ts, "yyyyMM"))
            .select(*WIDE_COLUMNS))


def write_partitioned_by_month(df: DataFrame, path: str, month_col: str = "order_purchase_year_month") -> None:
    """Write ``df`` partitioned by purchase month, replacing only the months it holds.

    Dynamic partition overwrite: a rerun of one month replaces that month's folder
    and leaves the others; the commit protocol publishes a month only when the
    job has finished, so a stopped run leaves no partial month.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(month_col)
     .parquet(path))
