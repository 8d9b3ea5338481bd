"""Jobs without exact reference SQL, checked by their laws, brute force or acceptance bounds."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import clustering
from orderlens.plans import catalog, clusters, customers, dashboard, forecast, landscape

from .compare import duck_for


@pytest.fixture(scope="module")
def cluster_table(spark, sf_mid):
    return clusters.clustered(spark, sf_mid).toPandas()


def test_clusters_are_a_lloyd_fixpoint(cluster_table):
    x = cluster_table[clusters.SCALED].to_numpy()
    labels = cluster_table["cluster"].to_numpy()
    centres = np.array([x[labels == k].mean(axis=0) for k in sorted(set(labels))])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    nearest = np.array(sorted(set(labels)))[d.argmin(axis=1)]
    best = np.sort(d, axis=1)
    near_tie = (best[:, 1] - best[:, 0]) <= 1e-9 * np.maximum(best[:, 1], 1e-300)
    assert ((nearest == labels) | near_tie).all()


def test_clusters_numbered_by_spend(cluster_table):
    means = cluster_table.groupby("cluster")["monetary"].mean().sort_index()
    assert list(means.values) == sorted(means.values, reverse=True)
    names = dict(zip(cluster_table["cluster"], cluster_table["cluster_label"]))
    assert all(names[k] == clustering_name for k, clustering_name in
               {0: "VIP", 1: "프리미엄", 2: "이탈위험", 3: "일반", 4: "신규"}.items() if k in names)


def test_kmeans_library_quality(spark, sf_mid, cluster_table):
    lib = clusters.kmeans_library(spark, sf_mid).toPandas()
    merged = cluster_table.merge(lib, on="customer_id", suffixes=("", "_lib"))
    x = merged[clusters.SCALED].to_numpy()

    def inertia(lab):
        return sum(((x[lab == k] - x[lab == k].mean(axis=0)) ** 2).sum() for k in set(lab))

    assert len(merged) == len(cluster_table)
    assert inertia(merged["cluster_lib"].to_numpy()) <= 1.05 * inertia(merged["cluster"].to_numpy())


def test_cluster_views_laws(spark, sf_small):
    funnel = clusters.cluster_funnel(spark, sf_small).toPandas()
    for _, g in funnel.groupby("seller_id"):
        assert math.isclose(g["seller_percent"].sum(), 1.0) and math.isclose(g["all_percent"].sum(), 1.0)
    share = clusters.cluster_share(spark, sf_small).toPandas()
    assert np.allclose(share.groupby("seller_id")["share"].sum(), 1.0)
    sizes = clusters.cluster_sizes(spark, sf_small).toPandas()
    assert math.isclose(sizes["percent"].sum(), 1.0)
    assert sizes["customers"].sum() == customers.rfm_scores(spark, sf_small).count()


def test_customer_analysis_and_records(spark, sf_small):
    by_seg = clusters.customers_by_segment(spark, sf_small).toPandas()
    analysis = clusters.customer_analysis(spark, sf_small).toPandas()
    assert analysis["customer_count"].sum() == len(by_seg)
    for _, row in analysis.iterrows():
        assert list(row["customers"]) == sorted(row["customers"]) and len(row["strategies"]) == 3
    records = clusters.customer_records_json(spark, sf_small).toPandas()
    rec = json.loads(records["record"].iloc[0])
    assert set(rec) == {"customer_id", "Recency", "Frequency", "Monetary", "R", "F", "M", "Cluster", "Segment"}


def test_approx_jobs_within_bounds(spark, sf_mid):
    con = duck_for(sf_mid)
    exact = dict(con.execute(
        "SELECT seller_id, count(DISTINCT customer_unique_id) FROM order_lines l JOIN shop_orders o USING (order_id) "
        "JOIN (SELECT DISTINCT * FROM buyers) b USING (customer_id) GROUP BY 1").fetchall())
    for r in catalog.approx_distinct_buyers_per_seller(spark, sf_mid).collect():
        e = exact[r.seller_id]
        assert abs(r.buyers - e) <= (2 if e < 40 else 0.05 * e)
    months = dict((str(m), n) for m, n in con.execute(
        "SELECT CAST(date_trunc('month', strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')) AS DATE), "
        "count(DISTINCT customer_id) FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY 1").fetchall())
    for r in catalog.approx_monthly_active_buyers(spark, sf_mid).collect():
        e = months[str(r.month)]
        assert abs(r.buyers - e) <= (2 if e < 40 else 0.05 * e)


def test_approx_quantiles_ranks(spark, sf_mid):
    wide = customers.wide_order_items(spark, sf_mid)
    prices = (wide.where(F.col("product_category_name_english").isNotNull())
              .groupBy("product_category_name_english").agg(F.sort_array(F.collect_list("price")).alias("p"))
              .toPandas())
    got = catalog.approx_price_quantiles_by_category(spark, sf_mid).toPandas().set_index("category")
    for _, row in prices.iterrows():
        p = [float(v) for v in row["p"]]
        n = len(p)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            value = float(got.loc[row["product_category_name_english"], col])
            ranks = [i + 1 for i, v in enumerate(p) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.fixture(scope="module")
def ensemble(spark, sf_mid):
    return forecast.sales_forecast_ensemble(spark, sf_mid).toPandas()


def test_forecasts_beat_the_training_mean(spark, sf_mid, ensemble):
    split = forecast.sales_train_test_split(spark, sf_mid)
    feats = forecast.sales_features(spark, sf_mid).join(split, ["seller_id", "category", "month"]).toPandas()
    mean = feats.loc[~feats["is_test"], "monthly_sales"].mean()
    y = ensemble["monthly_sales"].to_numpy()
    base = math.sqrt(((y - mean) ** 2).mean())
    for col in ("pred_gbt", "pred_forest", "pred_gbt_sub", "ensemble"):
        assert np.isfinite(ensemble[col]).all()
        assert math.sqrt(((ensemble[col] - y) ** 2).mean()) <= base


def test_linear_forecast_is_least_squares(spark, sf_mid, ensemble):
    split = forecast.sales_train_test_split(spark, sf_mid)
    feats = forecast.sales_features(spark, sf_mid).join(split, ["seller_id", "category", "month"]).toPandas()
    train = feats[~feats["is_test"]]
    cols = ["scaled_previous", "scaled_year", "scaled_month"]
    a = np.column_stack([np.ones(len(train)), train[cols].to_numpy()])
    coef, *_ = np.linalg.lstsq(a, train["monthly_sales"].to_numpy(), rcond=None)
    test = feats[feats["is_test"]].merge(ensemble, on=["seller_id", "category", "month"])
    want = np.column_stack([np.ones(len(test)), test[cols].to_numpy()]) @ coef
    assert np.allclose(test["pred_linear"].to_numpy(), want, rtol=1e-6, atol=1e-6)


def test_landscape_and_dashboard(spark, sf_small):
    points = landscape.category_landscape(spark, sf_small).toPandas()
    assert set(points["kind"]) == {"category", "seller"}
    assert np.isfinite(points[["x", "y"]].to_numpy()).all()
    surface = landscape.landscape_surface(spark, sf_small).toPandas()
    assert len(surface) == 100 * 100
    z = surface["z"]
    assert z.notna().all() and z.min() >= points["z"].min() - 1e-9 and z.max() <= points["z"].max() + 1e-9
    board = dashboard.seller_dashboard(spark, sf_small).toPandas()
    assert set(board["panel"]) >= {"status", "funnel", "share", "map", "landscape"}
    assert set(board.loc[board["panel"] == "status", "text"]) <= {"ok", "unknown_seller", "no_data", "no_location"}


def test_approx_rfm_errors_are_allowed_ones(spark, sf_mid):
    exact = customers.rfm_scores(spark, sf_mid).toPandas().set_index("customer_id").sort_index()
    approx = clusters.approx_rfm_scores(spark, sf_mid).toPandas().set_index("customer_id").sort_index()
    n = len(exact)
    for value, score, rev in (("recency", "r_score", True), ("frequency", "f_score", False),
                              ("monetary", "m_score", False)):
        order = exact.reset_index().sort_values([value, "customer_id"]).reset_index(drop=True)
        rank = {c: i + 1 for i, c in enumerate(order["customer_id"])}
        bounds = [1 + k * (n - 1) / 5 for k in range(1, 5)]
        values_at = order[value].to_numpy()
        for cid, row in exact.iterrows():
            d = abs(int(row[score]) - int(approx.loc[cid, score]))
            if d == 0:
                continue
            r = rank[cid]
            near = min(abs(r - b) for b in bounds) <= 0.01 * n + 1
            shares = any(values_at[int(b) - 1] == row[value] or values_at[min(int(b), n - 1)] == row[value]
                         for b in bounds)
            assert d == 1 and (near or shares), (cid, score, d, r)
