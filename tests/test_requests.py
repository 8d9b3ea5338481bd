"""Answers for requested sellers agree with the tables of all sellers."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans import catalog, clusters, forecast, requests
from orderlens.plans.base import load_wide
from orderlens.operators import series


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def panels(spark, sf_small):
    sellers = [*requests.busiest_sellers(spark, sf_small, 3), "nobody"]
    return sellers, requests.requested_panels(load_wide(spark, sf_small), sellers).persist()


def test_every_requested_seller_has_one_status(panels):
    sellers, rows = panels
    status = {r.seller_id: r.label for r in rows.where("panel = 'status'").collect()}
    assert set(status) == set(sellers) and status["nobody"] == "no_data"
    assert {r.seller_id for r in rows.where("panel != 'status'").collect()} == {s for s, label in status.items() if label == "ok"}


def test_panels_equal_the_whole_tables(spark, sf_small, panels):
    _, rows = panels
    ok = [r.seller_id for r in rows.where("panel = 'status' and label = 'ok'").collect()]
    funnel = clusters.cluster_funnel(spark, sf_small).where(F.col("seller_id").isin(ok))
    got = rows.where("panel = 'funnel' and metric = 'seller_customers'").select("seller_id", "label", F.col("value").cast("long"))
    assert _rows(got) == _rows(funnel.select("seller_id", "cluster_label", "seller_customers"))
    routes = catalog.seller_customer_routes(spark, sf_small).where(F.col("seller_id").isin(ok)).count()
    assert rows.where("panel = 'customers' and metric = 'lines'").agg(F.sum("value")).first()[0] == routes


def test_segment_customers(spark):
    rows = spark.createDataFrame([("s", "b", "x"), ("s", "a", "y"), ("s", "c", "y"), ("t", "a", "x")],
                                 "seller_id string, customer_id string, segment string")
    ask = lambda *request: [r.customer_id for r in requests.segment_customers(rows, *request).orderBy("customer_id").collect()]
    assert ask("s") == ["a", "c"] and ask("s", "x") == ["b"]
    assert ask("s", "z") == ask("nobody") == ask("nobody", "x") == []


def test_next_month_rows_continue_each_series(spark, sf_small):
    rows = series.monthly_series(load_wide(spark, sf_small)).persist()
    known, coming = series.feature_rows(rows), series.next_month_rows(rows)
    assert _rows(coming.select("seller_id", "category")) == _rows(known.select("seller_id", "category").distinct())
    latest = known.select(F.add_months(F.max("month"), 1)).first()[0]
    assert {r.month for r in coming.collect()} == {latest}


def test_next_month_forecast_with_few_trees(spark, sf_small, tmp_path):
    forecast.publish_next_month_forecast(spark, sf_small, str(tmp_path), trees=2)
    assert spark.read.parquet(f"{tmp_path}/errors").count() == 5
    assert spark.read.parquet(f"{tmp_path}/forecast").where("ensemble is null").count() == 0
