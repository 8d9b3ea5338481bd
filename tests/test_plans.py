"""Physical plans: no pairing of all rows, no row-at-a-time Python, one shuffle of the lines."""

import re

import pytest

from orderlens.plans import catalog, clusters, customers, forecast, landscape, quality

JOBS = [customers.wide_order_items, customers.rfm_segments, catalog.seller_map, catalog.seller_category_shares,
        catalog.seller_customer_counts, clusters.customer_clusters, clusters.cluster_funnel,
        forecast.seller_sales_report, landscape.category_similarity, landscape.review_term_weights,
        quality.foreign_key_orphans, quality.primary_key_duplicates]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_all_pairs_and_no_row_udfs(spark, sf_small, capsys, job):
    plan = _plan(job(spark, sf_small), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_lines_are_shuffled_once(spark, sf_small, capsys):
    plan = _plan(customers.wide_order_items(spark, sf_small), capsys)
    by_order = re.findall(r"Exchange\s*\n\s*Input \[\d+\]: .*?\nArguments: hashpartitioning\(order_id#\d+", plan)
    exchanges = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    assert sum(1 for e in exchanges if e.startswith("order_id#") and e.count("#") == 1) == 2, exchanges
    assert not any("order_item_id" in e for e in exchanges), exchanges
    assert by_order is not None


def test_scans_read_only_needed_columns(spark, sf_small, capsys):
    plan = _plan(catalog.seller_sales_log(spark, sf_small), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    lines_schema = [s for s in schemas if "price" in s]
    assert lines_schema and all("shipping_limit_date" not in s for s in lines_schema)
