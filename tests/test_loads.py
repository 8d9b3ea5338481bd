"""Batches of rows reach the same tables however they are cut, ordered, repeated or interrupted."""

import pytest
from pyspark.sql import functions as F

from orderlens.plans.oracle import reference_sql
from orderlens.session import checkpointed
from orderlens.sources.csv import read_csv_batch
from orderlens.sources.schemas import SCHEMAS
from orderlens.sources.tables import read_table
from orderlens.streaming import loads
from orderlens.streaming.loads import TABLES, KeyedTables

from .compare import assert_same_rows, duck_for


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return {name: read_table(spark, odd_dir, name) for name in TABLES}


def test_children_before_parents_and_repeated_delivery(spark, odd_dir, rows, tmp_path):
    tables = KeyedTables(spark, str(tmp_path), buckets=3)
    deliveries = [("lines", TABLES[5:]), ("orders", TABLES[3:5]), ("lines", TABLES[5:]), ("parties", TABLES[:3])]
    assert [tables.load(batch, {n: rows[n] for n in names}) for batch, names in deliveries] == [True, True, False, True]
    assert_same_rows(tables.violations(), duck_for(odd_dir), reference_sql("keyed_batch_load"))
    for name in TABLES:
        assert tables.stored(name).count() + tables.rejected(name).count() == rows[name].count()


def test_rows_cut_across_batches_and_a_load_that_stops(spark, odd_dir, rows, tmp_path, monkeypatch):
    tables = KeyedTables(spark, str(tmp_path), buckets=3)
    part = lambda n: {name: df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == n) for name, df in rows.items()}
    tables.load("first", part(0))
    before = {r.payment_id: (r.order_id, r.payment_sequential) for r in tables.stored("order_payments").collect()}
    stored = tables.stored("shop_orders").count()

    whole = KeyedTables._load_table

    def stops(self, table, *rest):
        if table == "order_payments":
            raise RuntimeError("stopped for the test")
        whole(self, table, *rest)

    monkeypatch.setattr(KeyedTables, "_load_table", stops)
    with pytest.raises(RuntimeError):
        tables.load("second", part(1))
    assert tables.stored("shop_orders").count() == stored  # nothing of the stopped load counts
    monkeypatch.undo()
    assert tables.load("second", part(1)) and not tables.load("second", part(1))
    assert_same_rows(tables.violations(), duck_for(odd_dir), reference_sql("keyed_batch_load"))
    after = {r.payment_id: (r.order_id, r.payment_sequential) for r in tables.stored("order_payments").collect()}
    assert before and before.items() <= after.items() and sorted(after) == list(range(1, len(after) + 1))


def test_malformed_lines_are_set_aside(spark, tmp_path):
    export = tmp_path / "zips.csv"  # made up for the test, with a line that has no number where one must be
    export.write_text("prefix,lat,lng,city,state\n100,-23.5,-46.6,sao paulo,SP\nabc,oops,-46.6,x,SP\n200,-22.9,-43.2,rio,RJ\n")
    tables = KeyedTables(spark, str(tmp_path / "tables"))
    tables.load("zips", {"zip_points": read_csv_batch(spark, str(export), "zip_points")})
    assert sorted(r[0] for r in tables.stored("zip_points").collect()) == [100, 200]
    assert [r[0] for r in tables.malformed("zip_points").collect()] == ["abc,oops,-46.6,x,SP"]
    assert tables.rejected("zip_points").count() == 0


def test_whole_rows_are_kept_twice_however_few_keys_repeat(spark, tmp_path, monkeypatch):
    """As they arrive and with their reason; looking up repeated keys doesn't copy all rows once more."""
    columns = SCHEMAS["catalog_products"].names
    rows = spark.range(42).selectExpr("concat('p', id % 40) as product_id", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in SCHEMAS["catalog_products"] if f.name != "product_id"])
    rows = rows.fillna("made up for this test")
    kept = []
    monkeypatch.setattr(loads, "checkpointed", lambda df: kept.append(df.columns) or checkpointed(df))
    tables = KeyedTables(spark, str(tmp_path), buckets=3)
    tables.load("products", {"catalog_products": rows})
    assert sum(set(columns) <= set(names) for names in kept) == 2
    assert {(r.key_value, r.reason, r.rows) for r in tables.violations().collect()} == {("p0", "key", 1), ("p1", "key", 1)}

    monkeypatch.setattr(loads, "FEW", 0)
    many = KeyedTables(spark, f"{tmp_path}/many", buckets=3)
    many.load("products", {"catalog_products": rows})
    assert {(r.key_value, r.reason, r.rows) for r in many.violations().collect()} == {("p0", "key", 1), ("p1", "key", 1)}


def test_stored_keys_are_found_without_joining_all_rows_to_them(spark, tmp_path, monkeypatch):
    columns = SCHEMAS["shop_sellers"].names

    def sellers(*ids):  # made up for the test
        return spark.createDataFrame([(i,) for i in ids], "seller_id string").select(*[F.col(c) if c == "seller_id" else F.lit(None).cast(SCHEMAS["shop_sellers"][c].dataType).alias(c) for c in columns])

    plans = []
    monkeypatch.setattr(loads, "checkpointed", lambda df: plans.append((df.columns, df._jdf.queryExecution().optimizedPlan().toString())) or checkpointed(df))
    monkeypatch.setattr(loads, "FOREIGN_KEYS", [])
    tables = KeyedTables(spark, str(tmp_path), buckets=3)
    tables.load("first", {"shop_sellers": sellers("a", "b", "b", None)})
    tables.load("second", {"shop_sellers": sellers("b", "b", "c", "c", "c", "d", None)})
    assert sorted(r.seller_id for r in tables.stored("shop_sellers").collect()) == ["a", "b", "c", "d"]
    assert {(r.key_value, r.reason, r.rows) for r in tables.violations().collect()} == {("b", "key", 3), ("c", "key", 2), ("", "null", 2)}
    assert not any("Join" in plan for names, plan in plans if "reason" in names)
