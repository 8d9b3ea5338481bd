"""Column expressions on hand-made rows, including the awkward cases."""

import datetime as dt

from pyspark.sql import functions as F

from orderlens.functions.columns import (
    bucket_of, elapsed_days, format_money, format_percent, null_if_token, parse_timestamp,
    rule_segment, term_tokens,
)
from orderlens.sources.orders import typed_orders, unreadable_dates


def _buckets(spark, n):
    df = spark.range(1, n + 1).select(bucket_of(F.col("id"), n).alias("b"))
    return [r.b for r in df.orderBy(F.monotonically_increasing_id()).collect()]


def test_bucket_edges(spark):
    assert _buckets(spark, 1) == [1]
    assert _buckets(spark, 2) == [1, 5]
    assert _buckets(spark, 7) == [1, 1, 2, 3, 4, 5, 5]
    sizes = {}
    for b in _buckets(spark, 103):
        sizes[b] = sizes.get(b, 0) + 1
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_elapsed_days_counts_whole_periods(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1)),
         (dt.datetime(2024, 1, 1, 1), dt.datetime(2024, 1, 3, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(elapsed_days(F.col("a"), F.col("b")).alias("d")).collect()] == [0, 2]


def test_rule_segments_in_order(spark):
    rows = [(4, 4, 4), (5, 4, 3), (4, 2, 2), (3, 3, 4), (2, 4, 4), (3, 3, 3), (None, 5, 5)]
    df = spark.createDataFrame(rows, "r int, f int, m int")
    got = [r.s for r in df.select(rule_segment(F.col("r"), F.col("f"), F.col("m")).alias("s")).collect()]
    assert got == ["Royal", "Loyal", "New", "Big Spender", "At Risk", "Others", "Others"]


def test_parse_timestamp_accepts_only_the_one_layout(spark):
    rows = [("2017-01-05 10:00:00",), ("0000-00-00 00:00:00",), ("2017-02-30 10:00:00",),
            ("05/10/2017 05:01",), ("2017-1-5 10:00:00",), (None,)]
    got = [r.t for r in spark.createDataFrame(rows, "s string")
           .select(parse_timestamp(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2017, 1, 5, 10), None, None, None, None, None]


def test_missing_value_tokens_exact_match(spark):
    rows = [("NA",), (" NA",), ("",), ("null",), ("#N/A",), ("x",)]
    got = [r.v for r in spark.createDataFrame(rows, "s string")
           .select(null_if_token(F.col("s")).alias("v")).collect()]
    assert got == [None, " NA", None, None, None, "x"]


def test_typed_orders_quarantine(spark):
    cols = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, " \
           "order_approved_at string, order_delivered_carrier_date string, " \
           "order_delivered_customer_date string, order_estimated_delivery_date string"
    rows = [("a", "c", "delivered", "2018-01-01 10:00:00", "NA", "0000-00-00 00:00:00",
             "05/10/2017 05:01", "2018-01-09 00:00:00"),
            ("b", "c", "delivered", "garbage", None, None, "null", None)]
    df = spark.createDataFrame(rows, cols)
    typed = typed_orders(df).collect()
    assert [r.order_id for r in typed] == ["a"]
    assert typed[0].order_approved_at is None and typed[0].order_delivered_carrier_date is None
    assert typed[0].order_delivered_customer_date == "05/10/2017 05:01"
    bad = sorted((r.order_id, r.column, r.text) for r in unreadable_dates(df).collect())
    assert bad == [("a", "order_delivered_carrier_date", "0000-00-00 00:00:00"),
                   ("b", "order_purchase_timestamp", "garbage")]


def test_terms_keep_accents_and_split_on_emoji(spark):
    # Review-like text made up for the test.
    df = spark.createDataFrame([("Ótimo produto😀chegou_rápido, NOTA 10!",)], "t string")
    assert df.select(term_tokens(F.col("t")).alias("x")).first().x == [
        "ótimo", "produto", "chegou_rápido", "nota", "10"]


def test_money_and_percent_round_half_away(spark):
    df = spark.createDataFrame([(2.675, 0.12345), (1234.5, 0.0005)], "v double, s double")
    got = df.select(format_money(F.col("v")).alias("m"), format_percent(F.col("s")).alias("p")).collect()
    assert [(r.m, r.p) for r in got] == [("2.68", "12.3"), ("1234.50", "0.1")]


def test_parse_timestamp_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        # Midnight-to-one on this date does not exist in that zone (daylight-saving start).
        df = spark.createDataFrame([("2017-10-15 00:30:00",)], "s string")
        assert df.select(parse_timestamp(F.col("s")).alias("t")).first().t == dt.datetime(2017, 10, 15, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_timestamps_with_impossible_times_are_not_read(spark):
    texts = ["2018-01-31 23:59:59", "2018-01-31 12:00:60", "2018-01-31 24:00:00", "2018-01-31 12:60:00", "2018-01-31 12:00:00\n", "2018-02-30 12:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] is not None for r in df.select(parse_timestamp(F.col("t"))).collect()] == [True] + [False] * 5
