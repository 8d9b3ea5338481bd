"""The writers: typed orders with quarantine, cleaned copies, orphans, keyed payments, logins, segments."""

import json
import os

from pyspark.sql import functions as F

from orderlens.plans import catalog, clusters, customers, quality
from orderlens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def test_typed_orders_and_quarantine(spark, odd_dir, tmp_path):
    customers.publish_typed_orders(spark, odd_dir, str(tmp_path / "typed"), str(tmp_path / "bad"))
    typed = spark.read.parquet(str(tmp_path / "typed"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    assert typed.count() == customers.orders_typed_load(spark, odd_dir).count()
    assert bad.count() == customers.order_date_quarantine(spark, odd_dir).count() > 0
    assert typed.select("order_id").distinct().count() == typed.count()


def test_cleaned_copies_have_unique_keys(spark, odd_dir, tmp_path):
    quality.publish_key_cleaned(spark, odd_dir, str(tmp_path))
    for table, key in PRIMARY_KEYS.items():
        present = F.lit(True)
        for c in key:
            present = present & F.col(c).isNotNull()
        df = spark.read.parquet(str(tmp_path / table)).where(present)
        assert df.groupBy(*key).count().where("count > 1").isEmpty(), table


def test_orphans_quarantined_per_relation(spark, odd_dir, tmp_path):
    quality.publish_orphans(spark, odd_dir, str(tmp_path))
    counts = {r.relation: r.orphan_rows for r in quality.foreign_key_orphans(spark, odd_dir).collect()}
    for child, col, parent, pcol in FOREIGN_KEYS:
        stored = spark.read.parquet(str(tmp_path / f"{child}.{col}")).count()
        assert stored == counts[quality.relation_name(child, col, parent, pcol)]


def test_deduplicated_lines_report_removed(spark, odd_dir, tmp_path):
    removed = quality.publish_deduplicated_lines(spark, odd_dir, str(tmp_path / "lines"))
    lines = spark.read.parquet(str(tmp_path / "lines"))
    assert removed > 0
    assert lines.groupBy("order_id", "order_item_id").count().where("count > 1").isEmpty()


def test_payments_key_and_logins(spark, odd_dir, tmp_path):
    quality.publish_payments(spark, odd_dir, str(tmp_path / "pay"))
    ids = [r.payment_id for r in spark.read.parquet(str(tmp_path / "pay")).select("payment_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    catalog.publish_seller_logins(spark, odd_dir, str(tmp_path / "logins"))
    logins = spark.read.parquet(str(tmp_path / "logins"))
    assert logins.select("login_id").distinct().count() == logins.count()


def test_segment_partitioned_outputs(spark, sf_small, tmp_path):
    clusters.publish_customers_by_segment(spark, sf_small, str(tmp_path / "seg"))
    folders = [d for d in os.listdir(tmp_path / "seg") if d.startswith("segment=")]
    assert folders
    clusters.publish_customer_records(spark, sf_small, str(tmp_path / "json"))
    parts = [os.path.join(dp, f) for dp, _, fs in os.walk(tmp_path / "json") for f in fs if f.startswith("part-")]
    with open(parts[0], encoding="utf-8") as fh:
        record = json.loads(fh.readline())
    assert {"customer_id", "Recency", "Segment"} <= set(record)


def test_seller_views_reuse_stored_clusters(spark, sf_small, tmp_path):
    path = str(tmp_path / "clusters")
    clusters.publish_customer_clusters(spark, sf_small, path)
    views = clusters.seller_views_from_stored(spark, sf_small, path)
    fresh = clusters.cluster_funnel(spark, sf_small)
    assert views["cluster_funnel"].exceptAll(fresh).isEmpty() and fresh.exceptAll(views["cluster_funnel"]).isEmpty()
    assert views["customers_by_segment"].count() == clusters.customers_by_segment(spark, sf_small).count()
