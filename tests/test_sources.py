"""Sources: CSV exports with awkward quoting, typed tables, declared schemas."""

import datetime as dt
import decimal

from orderlens.sources.csv import ingest_exports, load_inferred, read_csv_table
from orderlens.sources.tables import read_checked, read_table


def test_csv_quotes_line_breaks_bom_crlf(spark, tmp_path):
    # A small review export made up for the test: a quoted field with a line
    # break and doubled quotes, a missing title spelled NA, a byte-order mark and
    # CRLF line ends.
    text = ("﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
            "review_creation_date,review_answer_timestamp\r\n"
            'r1,o1,5,NA,"he said ""hi""\r\nsecond line",2018-01-02 00:00:00,2018-01-03 10:11:12\r\n'
            "r2,o2,1,,plain,2018-02-01 00:00:00,\r\n")
    path = tmp_path / "reviews.csv"
    path.write_text(text, encoding="utf-8", newline="")
    rows = sorted(read_csv_table(spark, str(path), "order_reviews").collect())
    assert len(rows) == 2
    # With CRLF row ends the parser reads the quoted CRLF as one LF.
    assert rows[0].review_comment_message.replace("\r\n", "\n") == 'he said "hi"\nsecond line'
    assert rows[0].review_comment_title == "NA"
    assert rows[0].review_answer_timestamp == dt.datetime(2018, 1, 3, 10, 11, 12)
    assert rows[1].review_comment_title is None and rows[1].review_answer_timestamp is None
    normalised = sorted(read_csv_table(spark, str(path), "order_reviews", normalise_tokens=True).collect())
    assert normalised[0].review_comment_title is None


def test_ingest_exports_stores_tables(spark, tmp_path):
    # Two made-up category rows.
    path = tmp_path / "names.csv"
    path.write_text("product_category_name,product_category_name_english\r\nbeleza_saude,health_beauty\r\n"
                    "pcs,computers\r\n", encoding="utf-8", newline="")
    out = ingest_exports(spark, {"category_names": str(path)}, str(tmp_path / "parquet")).collect()
    assert [(r.table_name, r.rows) for r in out] == [("category_names", 2)]
    assert spark.read.parquet(str(tmp_path / "parquet" / "category_names")).count() == 2


def test_declared_and_checked_reads_agree(spark, sf_small):
    for name in ("order_lines", "shop_orders", "zip_points"):
        a, b = read_table(spark, sf_small, name), read_checked(spark, sf_small, name)
        assert a.schema == b.schema
        assert a.exceptAll(b).isEmpty()
    price = read_table(spark, sf_small, "order_lines").first().price
    assert isinstance(price, decimal.Decimal)


def test_types_from_contents(spark, tmp_path):
    (tmp_path / "in.csv").write_text('\ufeffwhole,part,big,text,none\n1,12.00,1,"a\n1",\nNA,-3e2,99999999999999999999,2,null\n', encoding="utf-8")
    found = load_inferred(spark, {"t": str(tmp_path / "in.csv")}, str(tmp_path / "out")).collect()
    assert [(r.column_name, r.rows, r.missing, r.kind) for r in found] == [
        ("whole", 2, 1, "integer"), ("part", 2, 0, "number"), ("big", 2, 0, "number"), ("text", 2, 0, "other"), ("none", 2, 2, "other")]
    assert [t for _, t in spark.read.parquet(str(tmp_path / "out" / "t")).dtypes] == ["bigint", "double", "double", "string", "string"]
