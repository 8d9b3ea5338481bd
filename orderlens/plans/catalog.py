"""Catalog, seller and location jobs: lookups, per-category and per-seller aggregates, maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..operators import denorm
from ..sources.tables import Tables
from .base import load_typed_orders, load_wide

CATEGORY = "product_category_name_english"


def _mean(col: str) -> F.Column:
    """Arithmetic mean of a decimal column as DOUBLE: exact sum, one division."""
    return F.sum(col).cast("double") / F.count(col)


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latitude/longitude and point count per postcode prefix."""
    return denorm.zip_centroids(Tables(spark, data_dir).zip_points)


def category_english_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its category key and English category name (exact key match)."""
    t = Tables(spark, data_dir)
    return denorm.product_english_names(t.catalog_products, t.category_names)


def category_korean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Korean display name of every category key used by products."""
    t = Tables(spark, data_dir)
    keys = (t.catalog_products.select("product_category_name")
            .where(F.col("product_category_name").isNotNull()).distinct())
    names = t.category_ko.select("product_category_name", "name_ko")
    return keys.join(names, "product_category_name", "left")


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable orders that no order line names (explains zero spend)."""
    lines = Tables(spark, data_dir).order_lines.select("order_id")
    return (load_typed_orders(spark, data_dir)
            .join(lines, "order_id", "left_anti")
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp"))


def category_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, mean freight and line count per English category."""
    return (load_wide(spark, data_dir).where(F.col(CATEGORY).isNotNull())
            .groupBy(F.col(CATEGORY).alias("category"))
            .agg(_mean("price").alias("mean_price"), _mean("freight_value").alias("mean_freight"),
                 F.count(F.lit(1)).alias("lines")))


def seller_price_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, mean freight and line count per seller (with or without category)."""
    return (load_wide(spark, data_dir).where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(_mean("price").alias("mean_price"), _mean("freight_value").alias("mean_freight"),
                 F.count(F.lit(1)).alias("lines")))


def category_sales(wide: DataFrame) -> DataFrame:
    """category, sales (DOUBLE), log_sales = ln(1 + sales)."""
    return (wide.where(F.col(CATEGORY).isNotNull())
            .groupBy(F.col(CATEGORY).alias("category"))
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("sales"))
            .withColumn("log_sales", F.log1p("sales")))


def seller_sales(wide: DataFrame) -> DataFrame:
    """seller_id, sales (DOUBLE), log_sales = ln(1 + sales)."""
    return (wide.where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("sales"))
            .withColumn("log_sales", F.log1p("sales")))


def category_sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per English category and ln(1 + total), the landscape height."""
    return category_sales(load_wide(spark, data_dir))


def seller_sales_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per seller and ln(1 + total)."""
    return seller_sales(load_wide(spark, data_dir))


def seller_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's sales per English category and its share of the seller's total."""
    per = (load_wide(spark, data_dir)
           .where(F.col("seller_id").isNotNull() & F.col(CATEGORY).isNotNull())
           .groupBy("seller_id", F.col(CATEGORY).alias("category"))
           .agg(F.sum("price").alias("_sales")))
    seller_total = F.sum("_sales").over(Window.partitionBy("seller_id"))
    return per.select("seller_id", "category", F.col("_sales").cast("double").alias("sales"),
                      safe_ratio(F.col("_sales"), seller_total).alias("share"))


def seller_points(wide: DataFrame) -> DataFrame:
    """seller_id, seller_lat, seller_lng for sellers with order lines and a known point."""
    return (wide.where(F.col("seller_id").isNotNull() & F.col("seller_lat").isNotNull()
                       & F.col("seller_lng").isNotNull())
            .groupBy("seller_id")
            .agg(F.max("seller_lat").alias("seller_lat"), F.max("seller_lng").alias("seller_lng")))


def seller_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map point (postcode centroid) of every seller with order lines."""
    return seller_points(load_wide(spark, data_dir))


def customer_routes(wide: DataFrame) -> DataFrame:
    known = ["seller_lat", "seller_lng", "customer_lat", "customer_lng"]
    cond = F.col("seller_id").isNotNull()
    for c in known:
        cond = cond & F.col(c).isNotNull()
    return wide.where(cond).select("seller_id", "order_id", "order_item_id", "customer_id", *known)


def seller_customer_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map segment per order line whose seller point and customer point are both known."""
    return customer_routes(load_wide(spark, data_dir))


def seller_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: its point and its customers' points (one per line, sorted by lat, lng).

    Customer points are postcode centroids, so lines are first counted per
    (seller, point); only these counted points are gathered per seller and then
    expanded back to one entry per line.
    """
    located = load_wide(spark, data_dir).where(
        F.col("seller_id").isNotNull() & F.col("seller_lat").isNotNull() & F.col("seller_lng").isNotNull())
    own_point = [F.max("seller_lat").alias("seller_lat"), F.max("seller_lng").alias("seller_lng")]
    counted = (located.groupBy("seller_id", "customer_lat", "customer_lng")
               .agg(*own_point, F.count(F.lit(1)).alias("_lines")))
    point = F.struct(F.col("customer_lat").alias("lat"), F.col("customer_lng").alias("lng"), F.col("_lines").alias("lines"))
    known = F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()
    gathered = (counted.groupBy("seller_id")
                .agg(*own_point, F.array_sort(F.collect_list(F.when(known, point))).alias("_points")))
    expanded = F.flatten(F.transform(
        "_points", lambda p: F.array_repeat(F.struct(p["lat"].alias("lat"), p["lng"].alias("lng")),
                                            p["lines"].cast("int"))))
    return gathered.select("seller_id", F.struct(F.col("seller_lat").alias("lat"), F.col("seller_lng").alias("lng")).alias("seller_point"),
                           expanded.alias("customer_points"))


def seller_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per seller next to the number of all customers."""
    wide = load_wide(spark, data_dir)
    all_customers = wide.select(F.count_distinct("customer_id")).scalar()
    return (wide.where(F.col("seller_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.count_distinct("customer_id").alias("seller_customers"))
            .withColumn("all_customers", all_customers))


def seller_login_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each login's seller (the latest load wins) and whether that seller exists."""
    t = Tables(spark, data_dir)
    latest = (t.seller_logins.groupBy("login_id")
              .agg(F.max_by("seller_id", "load_pos").alias("seller_id")))
    known = t.shop_sellers.select("seller_id").distinct().withColumn("_known", F.lit(True))
    return (latest.join(known, "seller_id", "left")
            .select("login_id", "seller_id",
                    F.when(F.col("_known"), "ok").otherwise("unknown_seller").alias("status")))


def publish_seller_logins(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the deduplicated login table used for lookups."""
    seller_login_lookup(spark, data_dir).write.mode("overwrite").parquet(path)


def approx_distinct_buyers_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers (persons) per seller with the exact line count."""
    return (load_wide(spark, data_dir)
            .where(F.col("seller_id").isNotNull() & F.col("customer_unique_id").isNotNull())
            .groupBy("seller_id")
            .agg(F.approx_count_distinct("customer_unique_id", 0.01).alias("buyers"),
                 F.count(F.lit(1)).alias("exact_lines")))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line price per English category."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], 10000)
    return (load_wide(spark, data_dir)
            .where(F.col(CATEGORY).isNotNull() & F.col("price").isNotNull())
            .groupBy(F.col(CATEGORY).alias("category"))
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines",
                    *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                      for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sellers with most stored order lines (one aggregation pass, exact counts)."""
    counts = (Tables(spark, data_dir).order_lines.where(F.col("seller_id").isNotNull())
              .groupBy("seller_id").agg(F.count(F.lit(1)).alias("lines")))
    top = counts.orderBy(F.col("lines").desc(), F.col("seller_id")).limit(10)
    return top.select(F.row_number().over(Window.orderBy(F.col("lines").desc(), "seller_id"))
                      .alias("rank"), "seller_id", "lines")


def approx_monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying accounts and exact order count per purchase month."""
    return (load_typed_orders(spark, data_dir).where(F.col("customer_id").isNotNull())
            .groupBy(F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month"))
            .agg(F.approx_count_distinct("customer_id", 0.01).alias("buyers"),
                 F.count(F.lit(1)).alias("orders")))
