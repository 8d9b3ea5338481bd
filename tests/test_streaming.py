"""Streaming and incremental jobs: several micro-batches, restarts, replays, reruns."""

import os

import pytest
from pyspark.sql import functions as F

from orderlens.operators.denorm import write_partitioned_by_month
from orderlens.plans import customers, quality
from orderlens.plans.oracle import reference_sql
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import read_table
from orderlens.streaming import incremental, jobs
from orderlens.streaming.keyed import KeyedTable

from .compare import assert_same_rows, duck_for


PERIODS = ["2017-07-01", "2018-01-01"]


def _period(ts):
    return F.when(ts < PERIODS[0], 0).when(ts < PERIODS[1], 1).otherwise(2)


def _write_parts(df, folder, parts):
    for p in range(parts):
        df.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _split_by_time(spark, sf_dir, out_dir):
    """Orders and lines in three files by purchase period (arrival roughly in event-time order).

    Lines go with their order's period (lines of unknown orders first); the last
    line file repeats a few lines of the first one.
    """
    orders = read_table(spark, sf_dir, "shop_orders")
    orders_p = orders.withColumn("_p", _period(F.col("order_purchase_timestamp")))
    _write_parts(orders_p, os.path.join(out_dir, "shop_orders.parquet"), 3)
    lines = read_table(spark, sf_dir, "order_lines")
    lines_p = (lines.join(orders_p.select("order_id", "_p"), "order_id", "left")
               .withColumn("_p", F.coalesce(F.col("_p"), F.lit(0))))
    repeats = lines_p.where(F.col("_p") == 0).limit(5).withColumn("_p", F.lit(2))
    _write_parts(lines_p.unionByName(repeats), os.path.join(out_dir, "order_lines.parquet"), 3)


@pytest.fixture()
def split_dir(spark, sf_small, tmp_path):
    _split_by_time(spark, sf_small, str(tmp_path))
    for name in ("buyers", "shop_sellers", "catalog_products", "category_names", "zip_points"):
        read_table(spark, sf_small, name).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    return str(tmp_path)


def test_dedupe_stream_survives_restart(spark, split_dir, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    q = jobs.start_dedupe_order_lines(spark, split_dir, out, ck, max_files_per_trigger=1)
    q.awaitTermination()
    first = spark.read.parquet(out).count()
    jobs.start_dedupe_order_lines(spark, split_dir, out, ck, max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == first
    want = quality.deduplicate_order_lines(spark, split_dir)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_seller_totals_over_batches(spark, split_dir, tmp_path):
    table, ck = str(tmp_path / "t"), str(tmp_path / "ck")
    jobs.start_seller_sales_totals(spark, split_dir, table, ck, max_files_per_trigger=1).awaitTermination()
    got = KeyedTable(table, ["seller_id"]).current(spark)
    sql = ("SELECT seller_id, CAST(sum(price) AS DECIMAL(18,2)) AS sales, count(*) AS lines "
           "FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1")
    assert_same_rows(got, duck_for(split_dir), sql)


def test_keyed_table_replay_replaces(spark, tmp_path):
    t = KeyedTable(str(tmp_path / "k"), ["k"])
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    t.write_batch(df, 0)
    t.write_batch(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    t.write_batch(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert [tuple(r) for r in t.current(spark).collect()] == [("a", 2)]


def test_wide_stream_over_batches_equals_batch_table(spark, split_dir, tmp_path):
    query, job = incremental.start_wide_order_items(spark, split_dir, str(tmp_path / "w"), max_files_per_trigger=1)
    query.awaitTermination()
    job.finish()
    want = customers.wide_order_items(spark, split_dir).select(*incremental.WIDE_STREAM_COLUMNS)
    got = job.table()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rfm_upsert_over_batches(spark, split_dir, tmp_path):
    base = str(tmp_path / "r")
    incremental.start_rfm_upsert(spark, split_dir, base, max_files_per_trigger=1).awaitTermination()
    got = KeyedTable(f"{base}/customers", ["customer_id"]).current(spark)
    want = incremental.customer_totals(
        customers.orders_typed_load(spark, split_dir),
        read_table(spark, split_dir, "order_lines").distinct().join(
            customers.orders_typed_load(spark, split_dir).select("order_id"), "order_id", "left_semi"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_monthly_merge_rerun_is_unchanged(spark, sf_small, tmp_path):
    wide = customers.wide_order_items(spark, sf_small).checkpoint()
    merge = incremental.MonthlyCustomerMerge(str(tmp_path / "m"))
    months = [r[0] for r in wide.select("order_purchase_year_month").distinct().orderBy(1).collect()]
    for seq, m in enumerate(months):
        merge.merge_month(spark, wide, m, seq)
    before = merge.table(spark).collect()
    merge.merge_month(spark, wide, months[len(months) // 2], len(months))
    assert sorted(before) == sorted(merge.table(spark).collect())


def test_publish_by_month_replaces_only_that_month(spark, sf_small, tmp_path):
    path = str(tmp_path / "wide")
    wide = customers.wide_order_items(spark, sf_small)
    write_partitioned_by_month(wide, path)
    months = sorted(os.listdir(path))
    one = [m for m in months if m.startswith("order_purchase_year_month=")][0].split("=")[1]
    customers.publish_wide_order_items(spark, sf_small, path, months=[one])
    assert sorted(os.listdir(path)) == months
    assert spark.read.parquet(path).count() == wide.count()


def test_closed_review_days_are_final(spark, sf_small, tmp_path):
    folder = tmp_path / "in"
    reviews = read_table(spark, sf_small, "order_reviews")
    periods = reviews.withColumn("_p", _period(F.col("review_creation_date")))
    _write_parts(periods, str(folder / "order_reviews.parquet"), 3)
    job = jobs.DailyReviewScores(spark, str(folder), str(tmp_path / "out"))
    job.start(max_files_per_trigger=1).awaitTermination()
    final, got = job.counts.current(spark), job.closed.current(spark)
    newest = reviews.agg(F.to_date(F.max("review_creation_date"))).first()[0]
    closed = final.where(F.col("day") < F.date_sub(F.lit(newest), 60))
    assert got.count() > 0
    assert got.exceptAll(final).isEmpty() and closed.exceptAll(got).isEmpty() and got.exceptAll(closed).isEmpty()
    assert final.agg(F.sum("reviews")).first()[0] == reviews.count()


def _one_by_one(spark, sf_dir, name, folder, order):
    """A table's rows in three files, the latest first, so that later files are far behind."""
    rows = read_table(spark, sf_dir, name)
    parts = rows.withColumn("_p", 2 - _period(order)) if isinstance(order, F.Column) else order(rows)
    _write_parts(parts, f"{folder}/{name}.parquet", 3)


def test_reviews_count_however_late_and_after_a_stop(spark, sf_small, tmp_path):
    _one_by_one(spark, sf_small, "order_reviews", tmp_path, F.col("review_creation_date"))
    job = jobs.DailyReviewScores(spark, str(tmp_path), f"{tmp_path}/out")
    whole, done = job.closed.write_batch, []

    def stops(rows, batch_id):
        if batch_id == 1 and not done:
            done.append(batch_id)
            raise RuntimeError("stopped for the test")
        whole(rows, batch_id)

    job.closed.write_batch = stops
    with pytest.raises(Exception, match="stopped for the test"):
        job.start(max_files_per_trigger=1).awaitTermination()
    job.start(max_files_per_trigger=1).awaitTermination()
    assert_same_rows(job.counts.current(spark), duck_for(sf_small), reference_sql("stream_review_scores_daily"))
    final = job.counts.current(spark)
    assert job.closed.current(spark).exceptAll(final).isEmpty() and job.closed.current(spark).count() > 0


def test_monthly_sales_keep_late_lines_and_lines_before_their_order(spark, sf_small, tmp_path):
    for name in ("buyers", "shop_sellers", "catalog_products", "category_names", "zip_points"):
        read_table(spark, sf_small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    orders = read_table(spark, sf_small, "shop_orders")
    early = F.pmod(F.hash("order_id"), F.lit(2)) == 0
    orders.where(early).write.parquet(f"{tmp_path}/shop_orders.parquet")
    when = orders.select("order_id", (2 - _period(F.col("order_purchase_timestamp"))).alias("_p"))
    _one_by_one(spark, sf_small, "order_lines", tmp_path, lambda rows: rows.join(when, "order_id", "left").fillna(0, ["_p"]))
    base = f"{tmp_path}/out"
    jobs.MonthlySales(spark, str(tmp_path), base).start(max_files_per_trigger=1).awaitTermination()
    orders.where(~early).write.mode("append").parquet(f"{tmp_path}/shop_orders.parquet")
    read_table(spark, sf_small, "order_lines").limit(1).write.mode("append").parquet(f"{tmp_path}/order_lines.parquet")
    job = jobs.MonthlySales(spark, str(tmp_path), base)
    job.start(max_files_per_trigger=1).awaitTermination()
    assert_same_rows(job.table(), duck_for(sf_small), reference_sql("stream_monthly_sales"), rel=1e-6)


EMPTY_JOBS = {
    "seller_totals": jobs.stream_seller_sales_totals, "monthly_sales": jobs.stream_monthly_sales, "reviews": jobs.stream_review_scores_daily,
    "rfm_upsert": incremental.stream_rfm_upsert, "wide": incremental.stream_wide_order_items, "monthly_merge": incremental.rfm_monthly_merge,
}


@pytest.mark.parametrize("name", EMPTY_JOBS)
def test_tables_without_rows(spark, sf_small, tmp_path, name):
    for table in SCHEMAS:
        read_table(spark, sf_small, table).limit(0).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    found = EMPTY_JOBS[name](spark, str(tmp_path))
    assert found.count() == 0 and found.dtypes == EMPTY_JOBS[name](spark, sf_small).dtypes


def test_monthly_merge_records_applied_months(spark, sf_small, tmp_path):
    wide = customers.wide_order_items(spark, sf_small).checkpoint()
    merge = incremental.MonthlyCustomerMerge(str(tmp_path / "m"))
    months = [r[0] for r in wide.select("order_purchase_year_month").distinct().orderBy(1).collect()][:3]
    for seq, m in enumerate(months):
        merge.merge_month(spark, wide, m, seq)
    assert merge.applied_months(spark) == months


def test_redone_month_replaces_its_contribution(spark, sf_small, tmp_path):
    wide = customers.wide_order_items(spark, sf_small).where("price is not null").checkpoint()
    months = [r[0] for r in wide.select("order_purchase_year_month").distinct().orderBy(1).collect()][-3:]
    merge = incremental.MonthlyCustomerMerge(str(tmp_path / "m"))
    for seq, month in enumerate(months):
        merge.merge_month(spark, wide, month, seq)
    gone = wide.where(F.col("order_purchase_year_month") == months[1]).first()["customer_id"]
    in_month = F.col("order_purchase_year_month") == months[1]
    changed = wide.where(F.col("customer_id") != gone).withColumn("price", F.when(in_month, F.col("price") + 1).otherwise(F.col("price")))
    for seq, redone in ((10, changed), (11, wide.where(~in_month))):
        merge.merge_month(spark, redone, months[1], seq)
        afresh = incremental.MonthlyCustomerMerge(str(tmp_path / f"afresh{seq}"))
        kept = redone.where(F.col("customer_id") != gone).unionByName(wide.where((F.col("customer_id") == gone) & ~in_month))
        for n, month in enumerate(months):
            afresh.merge_month(spark, kept, month, n)
        assert sorted(merge.table(spark).collect()) == sorted(afresh.table(spark).collect())


@pytest.mark.parametrize("orders_first", [True, False])
def test_wide_stream_keeps_lines_however_they_arrive(spark, sf_small, tmp_path, orders_first):
    """All orders in the first or the last file, lines in three; one more line after the stream was finished."""
    folder = str(tmp_path / "in")
    for name in ("buyers", "shop_sellers", "catalog_products", "category_names", "zip_points"):
        read_table(spark, sf_small, name).write.parquet(f"{folder}/{name}.parquet")
    orders, lines = read_table(spark, sf_small, "shop_orders"), read_table(spark, sf_small, "order_lines").dropDuplicates(["order_id", "order_item_id"])
    late_order = lines.join(orders, "order_id").select(F.min("order_id")).first()[0]
    late = F.col("order_id") == late_order
    if not orders_first:
        orders.limit(0).coalesce(1).write.parquet(f"{folder}/shop_orders.parquet")
    _write_parts(lines.where(~late).withColumn("_p", F.pmod(F.hash("order_id"), F.lit(3))), f"{folder}/order_lines.parquet", 3)
    orders.coalesce(1).write.mode("append").parquet(f"{folder}/shop_orders.parquet")
    base = f"file://{tmp_path}/wide"

    def run():
        query, job = incremental.start_wide_order_items(spark, folder, base, max_files_per_trigger=1)
        query.awaitTermination()
        job.finish()
        return job.table()

    assert run().where(late).select("order_item_id").collect() == [(None,)]
    lines.where(late).coalesce(1).write.mode("append").parquet(f"{folder}/order_lines.parquet")
    got = run().select("order_id", "order_item_id")
    want = customers.wide_order_items(spark, folder).select("order_id", "order_item_id")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
