"""Operators on small hand-built tables, checked against plain-Python computations."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import clustering, landscape, ranking, rfm, series, text
from orderlens.plans.forecast import sales_report, summary_text

WIDE_SCHEMA = ("order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, "
               "price double, seller_id string, product_category_name_english string")


def _wide(spark, rows):
    df = spark.createDataFrame([tuple(float(v) if isinstance(v, int) and i == 3 else v
                                      for i, v in enumerate(r)) for r in rows], WIDE_SCHEMA)
    return df.withColumn("price", F.col("price").cast("decimal(18,2)"))


def test_rank_equals_sorted_position(spark):
    rnd = random.Random(7)
    rows = [(f"k{i:04d}", rnd.randint(0, 20)) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(5)
    a = {r.k: r.r for r in ranking.rank_distributed(df, ["v"], "k", "r", partitions=6).collect()}
    assert sorted(a.values()) == list(range(1, 701))
    expected = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert a == expected


def test_rfm_scores_follow_sorted_positions(spark):
    rows = []
    rnd = random.Random(3)
    for c in range(60):
        for o in range(rnd.randint(1, 3)):
            ts = dt.datetime(2018, 1, 1) + dt.timedelta(hours=rnd.randint(0, 5000))
            rows.append((f"o{c}-{o}", f"c{c:03d}", ts, None if o == 2 else rnd.randint(1, 999), "s", "x"))
    wide = _wide(spark, rows)
    got = rfm.rfm_scores(wide).collect()
    assert len(got) == 60
    for value, score, flip in (("recency", "r_score", True), ("frequency", "f_score", False), ("monetary", "m_score", False)):
        for position, row in enumerate(sorted(got, key=lambda r: (r[value], r.customer_id))):
            bucket = max(1, math.ceil(5 * position / (len(got) - 1)))
            assert row[score] == (6 - bucket if flip else bucket)


def test_order_without_lines_spends_zero(spark):
    rows = [("o1", "c1", dt.datetime(2018, 1, 1), None, None, None),
            ("o2", "c2", dt.datetime(2018, 1, 3), 10, "s", "x")]
    got = {r.customer_id: r for r in rfm.rfm_scores(_wide(spark, rows)).collect()}
    assert got["c1"].monetary == 0.0 and got["c1"].recency == 2 and got["c1"].r_score == 1
    assert got["c2"].r_score == 5


def test_series_lag_skips_gaps_and_threshold_is_inclusive(spark):
    rows = [("o1", "c", dt.datetime(2018, 1, 5), 500, "s1", "cat_a"),
            ("o2", "c", dt.datetime(2018, 3, 5), 999.99, "s1", "cat_a"),
            ("o3", "c", dt.datetime(2018, 1, 5), 1, "s1", "cat_b"),
            ("o4", "c", dt.datetime(2018, 2, 5), 1000, "s1", "cat_b")]
    wide = _wide(spark, rows)
    s = series.monthly_series(wide)
    got = {(r.category, str(r.month)): r.previous_month_sales for r in s.collect()}
    assert got == {("cat_a", "2018-03-01"): 500.0, ("cat_b", "2018-02-01"): 1.0}
    major = {r.category: r.is_major for r in series.category_totals(s).collect()}
    assert major == {"cat_a": False, "cat_b": True}


def _report(spark, n_categories):
    rows = [("s1", f"c{i:02d}", i + 1.0) for i in range(n_categories)]
    feats = spark.createDataFrame(rows, "seller_id string, category string, v double").select(
        "seller_id", "category", F.col("v").cast("decimal(18,2)").alias("_sales_dec"))
    return sales_report(feats)


def test_report_top_ten_and_other(spark):
    ten = sorted(_report(spark, 10).collect(), key=lambda r: r.position)
    assert len(ten) == 11 and ten[-1].category == "Other" and ten[-1].sales == 0.0
    eleven = sorted(_report(spark, 11).collect(), key=lambda r: r.position)
    assert eleven[0].category == "c10" and eleven[-1].category == "Other" and eleven[-1].sales == 1.0
    assert math.isclose(sum(r.share for r in eleven), 1.0)


def test_summary_text_layout(spark):
    report = _report(spark, 2)
    got = summary_text(report, F.lit(12.345)).first()
    assert got.summary == ("Total Predicted Sales: $3.00 | Ensemble RMSE: 12.35 USD\n"
                           "c01: $2.00 (66.7%)\nc00: $1.00 (33.3%)\nOther: $0.00 (0.0%)\n")


def test_scaler_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    params = clustering.fit_standard_scaler(df, ["a", "b"])
    assert params["b"] == (5.0, 1.0)
    out = clustering.apply_scaler(df, params).collect()
    assert [r.b for r in out] == [0.0, 0.0] and sorted(r.a for r in out) == [-1.0, 1.0]


def _numpy_lloyd(x, start, rounds=300):
    c = start.copy()
    prev = None
    for _ in range(rounds):
        a = ((x[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        if prev is not None and (a == prev).all():
            break
        for k in range(len(c)):
            if (a == k).any():
                c[k] = x[a == k].mean(axis=0)
        prev = a
    return c


def test_lloyd_matches_plain_numpy(spark):
    rnd = np.random.default_rng(5)
    x = np.concatenate([rnd.normal(m, 0.5, size=(40, 3)) for m in (0, 3, 6)])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double").repartition(3)
    start = {1: tuple(x[0]), 2: tuple(x[50]), 3: tuple(x[100])}
    got, _ = clustering.lloyd(df, ["a", "b", "c"], start)
    want = _numpy_lloyd(x, np.array([start[i] for i in (1, 2, 3)]))
    assert np.allclose(np.array([got[i] for i in (1, 2, 3)]), want, atol=1e-9)


def test_empty_start_group_starts_at_origin(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, g int")
    start = clustering.start_from_groups(df, ["a"], "g", [1, 2])
    assert start == {1: (1.5,), 2: (0.0,)}


def test_tfidf_matches_hand_computation(spark):
    docs = [("d1", "apple apple pear"), ("d2", "pear plum"), ("d3", "x")]
    df = spark.createDataFrame(docs, "id string, t string")
    weights, _ = text.tfidf(df, ["id"], "t")
    got = {(r.id, r.term): r.weight for r in weights.collect()}
    n = 3
    idf = {"apple": math.log(4 / 2) + 1, "pear": math.log(4 / 3) + 1, "plum": math.log(4 / 2) + 1}
    raw = {("d1", "apple"): 2 * idf["apple"], ("d1", "pear"): idf["pear"],
           ("d2", "pear"): idf["pear"], ("d2", "plum"): idf["plum"]}
    for d in ("d1", "d2"):
        norm = math.sqrt(sum(v * v for (dd, _), v in raw.items() if dd == d))
        for (dd, term), v in raw.items():
            if dd == d:
                assert math.isclose(got[(d, term)], v / norm)
    assert ("d3", "x") not in got and n == 3


def test_cosine_zero_vector_is_zero(spark):
    left = spark.createDataFrame([("a", "f1", 1.0), ("z", "f1", 0.0)], "id string, feature string, value double")
    right = spark.createDataFrame([("b", "f1", 2.0)], "rid string, feature string, value double")
    got = {r.id: r.cosine for r in landscape.cosine_pairs(left, "id", right, "rid").collect()}
    assert got == {"a": 1.0, "z": 0.0}


def test_smacof_reduces_stress(spark):
    rnd = np.random.default_rng(1)
    pts = rnd.normal(size=(8, 2))
    names = [f"p{i}" for i in range(8)]
    rows = [(names[i], names[j], float(np.linalg.norm(pts[i] - pts[j])))
            for i in range(8) for j in range(8)]
    dis = spark.createDataFrame(rows, "a string, b string, dissimilarity double")
    layout = {r.a: (r.x, r.y) for r in landscape.smacof_layout(dis, "a", "b").collect()}
    x = np.array([layout[n] for n in names])
    d = np.array([[r[2] for r in rows[i * 8:(i + 1) * 8]] for i in range(8)])
    r = np.linalg.norm(x[:, None] - x[None], axis=2)
    start = np.array([[math.cos(2 * math.pi * p / 8), math.sin(2 * math.pi * p / 8)] for p in range(8)])
    r0 = np.linalg.norm(start[:, None] - start[None], axis=2)
    assert ((r - d) ** 2).sum() < 0.05 * ((r0 - d) ** 2).sum()


def test_surface_hits_points_and_spans_grid(spark):
    pts = spark.createDataFrame([(0.0, 0.0, 1.0), (1.0, 1.0, 3.0), (0.0, 1.0, 2.0)], "x double, y double, z double")
    grid = landscape.surface(pts, grid=11, radius=20).collect()
    assert len(grid) == 121
    at = {(r.gx, r.gy): r.z for r in grid}
    assert at[(0, 0)] == 1.0 and at[(10, 10)] == 3.0 and at[(0, 10)] == 2.0
    assert all(1.0 <= z <= 3.0 for z in at.values() if z is not None)


@pytest.mark.parametrize("seed", [42])
def test_split_is_exact_and_disjoint(spark, seed):
    rows = [("s", f"c{i % 7}", dt.date(2018, 1 + i % 12, 1)) for i in range(53)]
    df = spark.createDataFrame(rows, "seller_id string, category string, month date").distinct()
    n = df.count()
    out = series.train_test_split(df, seed=seed).collect()
    assert sum(r.is_test for r in out) == math.ceil(0.2 * n) and len(out) == n


def test_sales_report_of_a_seller_without_sales(spark):
    features = spark.createDataFrame([("s", "toys", 0), ("t", "toys", 4)], "seller_id string, category string, _sales_dec int") \
        .withColumn("_sales_dec", F.col("_sales_dec").cast("decimal(18,2)"))
    report = sales_report(features)
    assert {r.share for r in report.where("seller_id = 's'").collect()} == {None}
    text = summary_text(report, F.lit(1.0)).where("seller_id = 's'").first()["summary"]
    assert "toys: $0.00 (-%)" in text


def test_surface_reaches_nodes_far_from_all_points(spark):
    pts = spark.createDataFrame([(0.0, 0.0, 1.0), (0.1, 0.0, 1.0), (100.0, 100.0, 3.0)], "x double, y double, z double")
    nodes = {(r.gx, r.gy): r.z for r in landscape.surface(pts, grid=101, radius=5).collect()}
    assert len(nodes) == 101 * 101 and all(1 - 1e-9 <= z <= 3 + 1e-9 for z in nodes.values())
    assert nodes[20, 20] < nodes[80, 80]


def test_approximate_ties_follow_whole_ids(spark):
    rows = spark.createDataFrame([(f"a-long-shared-beginning-{i:04d}", 1) for i in range(1000)], "id string, v int")
    scores = ranking.approx_equal_rank_scores(rows, {"v": "s"}, "id").orderBy("id").collect()
    exact = ranking.equal_rank_scores(rows, {"v": "s"}, "id", 1000).orderBy("id").collect()
    assert [r.s for r in scores] == [r.s for r in exact]


def test_placed_points_rest_where_their_stress_is_least(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 2))
    layout = spark.createDataFrame([(f"c{i}", float(x), float(y)) for i, (x, y) in enumerate(centres)], "c string, x double, y double")
    wanted = rng.uniform(0.2, 2, size=(5, 6))
    rows = [(f"s{i}", f"c{j}", float(wanted[i, j])) for i in range(5) for j in range(6)]
    found = landscape.place_against_layout(spark.createDataFrame(rows, "s string, c string, dissimilarity double"), "s", layout, "c").collect()
    for r in found:
        stress = lambda x, y: ((np.hypot(*(centres - [x, y]).T) - wanted[int(r.s[1:])]) ** 2).sum()
        around = [stress(r.x + 0.01 * math.cos(a), r.y + 0.01 * math.sin(a)) for a in range(6)]
        assert stress(r.x, r.y) < min(around)
