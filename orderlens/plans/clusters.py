"""Customer clusters and the per-seller views built on them."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import safe_ratio
from ..operators import clustering, ranking, rfm
from ..operators.lookups import CLUSTER_NAMES, cluster_name, strategies_table
from .base import load_wide, narrow
from ..session import checkpointed

MEASURES = ["recency", "frequency", "monetary"]
SCALED = ["z_recency", "z_frequency", "z_monetary"]
CLUSTER_IDS = [1, 2, 3, 4, 5]


def scaled_customers(scores: DataFrame) -> DataFrame:
    """rfm scores plus the three standardised measures z_recency, z_frequency, z_monetary."""
    params = clustering.fit_standard_scaler(scores, MEASURES)
    return clustering.apply_scaler(scores, params, dict(zip(MEASURES, SCALED)))


def cluster_customers(scores: DataFrame) -> DataFrame:
    """Deterministic five-way k-means on the standardised measures, numbered by spend.

    Start: centroid of each m_score group (ids 1-5).  Rounds until no customer
    changes cluster (at most 300).  Clusters are then numbered 0-4 by the mean
    monetary value of their members, highest first, and named.
    """
    scaled = scaled_customers(scores)
    start = clustering.start_from_groups(scaled, SCALED, "m_score", CLUSTER_IDS)
    centroids, _ = clustering.lloyd(scaled, SCALED, start)
    assigned = scaled.withColumn("_cid", clustering.nearest(SCALED, centroids))
    numbering = clustering.number_by_mean(assigned, "_cid", "monetary", CLUSTER_IDS)
    pairs = []
    for cid, number in numbering.items():
        pairs += [F.lit(cid), F.lit(number)]
    number_col = F.element_at(F.create_map(*pairs), F.col("_cid"))
    return (assigned.withColumn("cluster", number_col.cast("int"))
            .withColumn("cluster_label", cluster_name(F.col("cluster")))
            .drop("_cid"))


def clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores, standardised measures, cluster and cluster_label per customer.

    The score table is checkpointed: every k-means round reads it.
    """
    scores = checkpointed(rfm.rfm_scores(load_wide(spark, data_dir)))
    return cluster_customers(scores)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five customer clusters on standardised recency, frequency and monetary value."""
    return clustered(spark, data_dir).select("customer_id", *MEASURES, "cluster", "cluster_label")


def seller_customers(wide: DataFrame) -> DataFrame:
    """Distinct (seller_id, customer_id) pairs of the wide table."""
    return (wide.where(F.col("seller_id").isNotNull() & F.col("customer_id").isNotNull())
            .select("seller_id", "customer_id").distinct())


def _seller_clustered(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return seller_clusters(load_wide(spark, data_dir))


def seller_clusters(wide: DataFrame, stored: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(cluster table, seller-customer pairs with their cluster columns) from the wide table.

    ``stored`` is a cluster table written by :func:`publish_customer_clusters`;
    with it the clustering is not run again.
    """
    if stored is not None:
        return stored, seller_customers(wide).join(stored, "customer_id")
    wide = narrow(wide, "customer_id", "order_id", "order_purchase_timestamp", "price", "seller_id")
    scores = checkpointed(rfm.rfm_scores(wide))
    clusters = cluster_customers(scores)
    pairs = seller_customers(wide).join(clusters, "customer_id")
    return clusters, pairs


def publish_customer_clusters(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the full cluster table (RFM values, scores, standardised values, cluster, name) for reuse."""
    clustered(spark, data_dir).write.mode("overwrite").parquet(path)


def seller_views_from_stored(spark: SparkSession, data_dir: str, clusters_path: str) -> dict[str, DataFrame]:
    """Funnel, shares and seller customers computed from a stored cluster table."""
    stored = spark.read.parquet(clusters_path)
    clusters, pairs = seller_clusters(load_wide(spark, data_dir), stored)
    return {"cluster_funnel": funnel_rows(clusters, pairs), "cluster_share": share_rows(pairs),
            "customers_by_segment": customers_in_segments(pairs)}


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and percent of all customers per cluster name."""
    clusters = customer_clusters(spark, data_dir)
    total = clusters.select(F.count(F.lit(1))).scalar()
    return (clusters.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("customers"))
            .withColumn("percent", F.col("customers") / total)
            .orderBy("cluster_label"))


def funnel_rows(clusters: DataFrame, pairs: DataFrame) -> DataFrame:
    """Funnel rows from the cluster table and (seller, customer, cluster_label) pairs.

    The seller's count for every cluster name comes from one conditional
    aggregation per seller, so zero counts appear without pairing sellers with
    names.
    """
    sizes = clusters.groupBy("cluster_label").agg(F.count(F.lit(1)).alias("all_customers"))
    total = clusters.select(F.count(F.lit(1))).scalar()
    names = list(CLUSTER_NAMES.values())
    per_seller = pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("_seller_total"),
        *[F.count_if(F.col("cluster_label") == n).alias(f"_n{i}") for i, n in enumerate(names)])
    long = per_seller.select(
        "seller_id", "_seller_total",
        F.explode(F.array(*[F.struct(F.lit(n).alias("cluster_label"),
                                     F.col(f"_n{i}").alias("seller_customers"))
                            for i, n in enumerate(names)])).alias("_c"))
    return (long.select("seller_id", "_seller_total", "_c.cluster_label", "_c.seller_customers")
            .join(F.broadcast(sizes), "cluster_label")
            .select("seller_id", "cluster_label", "all_customers",
                    F.col("seller_customers").cast("long").alias("seller_customers"),
                    safe_ratio(F.col("seller_customers"), F.col("all_customers")).alias("seller_ratio"),
                    (F.col("all_customers") / total).alias("all_percent"),
                    safe_ratio(F.col("seller_customers"), F.col("_seller_total")).alias("seller_percent")))


def share_rows(pairs: DataFrame) -> DataFrame:
    """(seller_id, cluster_label, customers, share) for labels the seller has customers in."""
    counts = pairs.groupBy("seller_id", "cluster_label").agg(F.count(F.lit(1)).alias("customers"))
    return counts.withColumn(
        "share", F.col("customers") / F.sum("customers").over(Window.partitionBy("seller_id")))


def cluster_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and cluster: all customers in it, the seller's customers in it, their ratio."""
    clusters, pairs = _seller_clustered(spark, data_dir)
    return funnel_rows(clusters, pairs)


def cluster_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, its customers per cluster name and their share (labels with customers only)."""
    _, pairs = _seller_clustered(spark, data_dir)
    return share_rows(pairs)


def customers_in_segments(pairs: DataFrame) -> DataFrame:
    return pairs.select("seller_id", "customer_id", *MEASURES, "r_score", "f_score", "m_score",
                        "cluster", F.col("cluster_label").alias("segment"))


def customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's customers with RFM values, scores, cluster and cluster name (segment)."""
    _, pairs = _seller_clustered(spark, data_dir)
    return customers_in_segments(pairs)


def publish_customers_by_segment(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the seller-customer table partitioned by segment."""
    customers_by_segment(spark, data_dir).write.mode("overwrite").partitionBy("segment").parquet(path)


def customer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and segment: sorted customer ids, count, share and the recommended actions."""
    _, pairs = _seller_clustered(spark, data_dir)
    seg = customers_in_segments(pairs)
    groups = (seg.groupBy("seller_id", "segment")
              .agg(F.count(F.lit(1)).alias("customer_count"),
                   F.array_sort(F.collect_list("customer_id")).alias("customers")))
    seller_total = F.sum("customer_count").over(Window.partitionBy("seller_id"))
    return (groups.join(F.broadcast(strategies_table(spark)), "segment", "left")
            .select("seller_id", "segment", "customer_count",
                    (F.col("customer_count") / seller_total).alias("share"),
                    "customers", "strategies"))


def customer_records(seg: DataFrame) -> DataFrame:
    record = F.to_json(F.struct(
        F.col("customer_id"), F.col("recency").alias("Recency"),
        F.col("frequency").alias("Frequency"), F.col("monetary").alias("Monetary"),
        F.col("r_score").alias("R"), F.col("f_score").alias("F"), F.col("m_score").alias("M"),
        F.col("cluster").alias("Cluster"), F.col("segment").alias("Segment")))
    return seg.select("seller_id", "customer_id", record.alias("record"), "segment")


def customer_records_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seller's customers as one JSON record per row."""
    return customer_records(customers_by_segment(spark, data_dir)).drop("segment")


def publish_customer_records(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the records as JSON lines, partitioned by segment."""
    (customer_records(customers_by_segment(spark, data_dir))
     .select("segment", "record")
     .write.mode("overwrite").partitionBy("segment").text(path))


def kmeans_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five clusters from Spark ML's k-means (k-means|| start, seed 42) on the same features."""
    scores = checkpointed(rfm.rfm_scores(load_wide(spark, data_dir)))
    scaled = scaled_customers(scores)
    vectors = VectorAssembler(inputCols=SCALED, outputCol="features").transform(scaled)
    model = KMeans(k=5, seed=42, maxIter=300, tol=1e-4, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("customer_id", F.col("cluster").cast("int"))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores from approximate quintile cut points (sketch passes, no global sort)."""
    values = checkpointed(rfm.rfm_values(load_wide(spark, data_dir)))
    scored = ranking.approx_equal_rank_scores(
        values, {"recency": "r_score", "frequency": "f_score", "monetary": "m_score"},
        "customer_id", reverse=("r_score",))
    return scored.select("customer_id", *MEASURES, "r_score", "f_score", "m_score")
