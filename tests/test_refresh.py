"""Versions of the dashboard's tables appear together or not at all."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans import pages, refresh
from orderlens.plans.base import load_wide
from orderlens.plans.catalog import seller_login_lookup
from orderlens.plans.forecast import seller_sales_report
from orderlens.plans.requests import requested_panels


def _write(spark, folder, sellers):
    spark.createDataFrame([(s, 1) for s in sellers], "seller_id string, n int").write.parquet(f"{folder}/sellers")


def test_a_version_with_repeated_keys_is_not_published(spark, tmp_path):
    path, keys = str(tmp_path), {"sellers": ["seller_id"]}
    assert refresh.published_folder(spark, path) is None
    first, second, third = (refresh.new_version(path) for _ in range(3))
    _write(spark, first, ["a", "b"])
    assert refresh.published_folder(spark, path) is None
    assert [tuple(r) for r in refresh.publish_version(spark, first, keys).collect()] == [("sellers", 2, 2, None)]
    _write(spark, second, ["a", "a"])
    with pytest.raises(ValueError, match="sellers"):
        refresh.publish_version(spark, second, keys)
    assert refresh.published_folder(spark, path) == first
    _write(spark, third, ["a"])
    refresh.publish_version(spark, third, keys)
    assert refresh.published_folder(spark, path) == third


@pytest.fixture(scope="module")
def published(spark, sf_small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("dashboard"))
    return path, {r.table_name: r for r in refresh.publish_dashboard_tables(spark, sf_small, path).collect()}


def test_published_tables_agree(published):
    facts = published[1]
    assert set(facts) == set(refresh.TABLE_KEYS)
    assert facts["customer_clusters"].rows == facts["rfm_segments"].rows
    assert facts["cluster_share"].sellers == facts["cluster_funnel"].sellers
    assert facts["rfm_segments"].sellers is None and facts["seller_login_lookup"].customers is None


def test_pages_equal_panels_computed_anew(spark, sf_small, published):
    logins = {r.login_id: r for r in seller_login_lookup(spark, sf_small).collect()}
    names = [*logins, "nobody", "nobody"]
    found = refresh.seller_pages(spark, published[0], names).collect()
    status = {r.login_id: (r.seller_id, r.label, r.value) for r in found if r.panel == "status"}
    assert set(status) == set(names) and status["nobody"] == (None, "unknown_login", 0)

    anew = requested_panels(load_wide(spark, sf_small), [r.seller_id for r in logins.values()]).collect()
    panels, report = {}, {}
    for r in anew:
        panels.setdefault(r.seller_id, {})[r.panel, r.label, r.metric] = pytest.approx(r.value)
    for r in seller_sales_report(spark, sf_small).collect():
        report.setdefault(r.seller_id, {}).update({("sales", f"{r.position} {r.category}", m): r[m] and pytest.approx(r[m]) for m in ("sales", "share")})
    kinds = set()
    for name, login in logins.items():
        own = {(r.panel, r.label, r.metric): r.value for r in found if r.login_id == name and r.panel != "landscape"}
        expected = panels[login.seller_id] | report.get(login.seller_id, {})
        (_, label, _), lines = next((k, v) for k, v in panels[login.seller_id].items() if k[0] == "status")
        if login.status != "ok" or label != "ok":
            label = login.status if login.status != "ok" else label
            expected = {("status", label, "lines"): lines}
        assert own == expected
        kinds.add(label)
        assert sum(r.login_id == name and r.panel == "landscape" for r in found) == (3 if label == "ok" else 0)
    assert {"ok", "unknown_seller"} <= kinds


def test_answers_come_from_the_newest_complete_version(spark, published):
    path = published[0]
    before = refresh.published_folder(spark, path)
    _write(spark, refresh.new_version(path), ["a"])  # a later version that was never finished
    assert refresh.published_folder(spark, path) == before


def test_lookup_reads_few_row_groups(spark, tmp_path):
    rows = spark.range(200_000).select(F.md5(F.col("id").cast("string")).alias("seller_id"), F.col("id").alias("value"))
    pages.write_for_lookup(rows, str(tmp_path / "pages"), "seller_id", row_group_bytes=1 << 18)
    wanted = rows.where("value = 77").first().seller_id
    found = spark.read.parquet(str(tmp_path / "pages")).where(F.col("seller_id") == wanted)
    assert found.collect()[0].value == 77
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 1 <= scan.metrics().apply("numOutputRows").value() < 20_000


def _relations(df):
    return [line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Relation [" in line]


def test_pages_are_read_once_for_all_logins(spark, tmp_path):
    logins = [("ann", "s1", "ok"), ("bob", "s2", "ok"), ("cid", "s1", "unknown_seller")]  # made up for the test
    rows = [("s1", "status", "ok", "lines", 3.0), ("s1", "sales", "1 toys", "share", None), ("s3", "status", "ok", "lines", 9.0)]
    spark.createDataFrame(logins, "login_id string, seller_id string, status string").write.parquet(f"{tmp_path}/seller_login_lookup")
    spark.createDataFrame(rows, "seller_id string, panel string, label string, metric string, value double").write.parquet(f"{tmp_path}/seller_pages")
    found = pages.pages_of(spark, str(tmp_path), ["ann", "bob", "cid", "dee", "ann"])
    assert {tuple(r) for r in found.collect()} == {
        ("ann", "s1", "status", "ok", "lines", 3.0), ("ann", "s1", "sales", "1 toys", "share", None), ("bob", "s2", "status", "no_data", "lines", 0.0),
        ("cid", "s1", "status", "unknown_seller", "lines", 3.0), ("dee", None, "status", "unknown_login", "lines", 0.0)}
    assert found.count() == 5 and len(_relations(found)) == 1


def test_order_lines_are_not_counted_again_for_each_panel(spark, published):
    made = pages.all_seller_pages(spark, refresh.published_folder(spark, published[0]))
    assert sum("order_status#" in line for line in _relations(made)) == 1
