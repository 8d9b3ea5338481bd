"""A corrected order-line table equals one built anew, and only months with a change are rewritten."""

import os

from pyspark.sql import functions as F

from orderlens.operators.denorm import wide_order_items
from orderlens.plans.base import load_typed_orders
from orderlens.plans.corrections import Lookups, correct_stored_lines
from orderlens.plans.customers import publish_wide_order_items
from orderlens.sources.tables import Tables

ROUNDED = ("seller_lat", "seller_lng", "customer_lat", "customer_lng")


def _files(path):
    return {m: sorted(os.listdir(f"{path}/{m}")) for m in os.listdir(path) if "=" in m}


def _rows(df):
    names = sorted(df.columns)
    rounded = df.withColumns({c: F.round(c, 6) for c in ROUNDED}).withColumn("order_purchase_year_month", F.col("order_purchase_year_month").cast("string"))
    return sorted(map(str, rounded.select(*names).collect()))


def test_corrections_equal_a_full_rebuild(spark, sf_small, tmp_path):
    path, t, old = str(tmp_path / "wide"), Tables(spark, sf_small), Lookups.stored(spark, sf_small)
    publish_wide_order_items(spark, sf_small, path)
    assert correct_stored_lines(spark, path, old, old) == []

    rare = t.order_lines.groupBy("seller_id").count().join(t.shop_sellers, "seller_id").orderBy("count", "seller_id").first().seller_id
    moved = old._replace(sellers=t.shop_sellers.withColumn("seller_city", F.when(F.col("seller_id") == rare, "moved").otherwise(F.col("seller_city"))))
    before = _files(path)
    months = correct_stored_lines(spark, path, old, moved)
    after = _files(path)
    assert 0 < len(months) < len(before)
    assert {m.split("=")[1] for m in after if after[m] != before[m]} == set(months)

    new = Lookups(t.shop_sellers.limit(5), t.catalog_products.withColumn("product_category_name", F.lower(F.trim("product_category_name"))),
                  t.category_names, t.zip_points.where("geolocation_zip_code_prefix % 3 != 0"))
    correct_stored_lines(spark, path, moved, new)
    anew = wide_order_items(load_typed_orders(spark, sf_small), t.buyers, t.order_lines, new.sellers, new.products, new.category_names, new.zip_points)
    assert _rows(spark.read.parquet(path)) == _rows(anew)
