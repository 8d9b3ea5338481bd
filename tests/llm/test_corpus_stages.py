"""Stages keep clean rows whatever their length, ids and columns, and work one after the other."""

import random

import pytest

import corpus_pipeline
from orderlens.llm.decontamination import benchmark_hits, without_contaminated
from orderlens.llm.languages import keep_identified
from orderlens.llm.near_duplicates import keep_one_of_each_group
from orderlens.llm.quality import keep_good

from .test_corpus_operators import invented_text


def test_long_texts_are_judged_like_short_ones(spark):
    rng = random.Random(9)
    good = [(invented_text(rng, 60).capitalize() + ". ") * 1 + invented_text(rng, 3500).capitalize() + "." for _ in range(80)]
    junk = ["*** ".join(invented_text(rng, 3500).split()) for _ in range(20)]  # deliberately spoilt text
    assert min(map(len, good + junk)) > 20_000
    table = spark.createDataFrame([(i, t) for i, t in enumerate(good + junk)], "doc_id long, text string").repartition(4)
    kept = {r.doc_id for r in keep_good(table).select("doc_id").collect()}
    assert len(kept & set(range(80))) >= 78 and not kept & set(range(80, 100))


def test_different_texts_may_share_an_id(spark):
    rng = random.Random(4)
    texts = [invented_text(rng, 50) for _ in range(4)]
    near = texts[0].rsplit(" ", 1)[0] + " changed"
    rows = [(1, texts[0], "a"), (1, texts[1], "b"), (1, texts[1], "b"), (2, near, "c"), (None, texts[2], "d"), (None, texts[3], "e"), (3, texts[3], "f"), (4, None, "g")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, own_id string")).collect()
    names = sorted(r.own_id for r in kept)
    assert names in [sorted(f"b{x}{y}dg") for x in "ac" for y in "ef"]


@pytest.mark.parametrize("pass_bytes", [4_000_000, 60])
def test_stages_leave_columns_alone(spark, pass_bytes):
    rng = random.Random(6)
    item = invented_text(rng, 30)
    rows = [(i, t, "en", "x", "y") for i, t in enumerate([item, invented_text(rng, 200), f"{invented_text(rng, 500)} {item}", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_number string, rows_here string")
    benchmark = spark.createDataFrame([(1, item), (2, invented_text(rng, 20))], "item_id long, text string")
    clean = {r.doc_id for r in benchmark_hits(docs, benchmark, pass_bytes=pass_bytes).where("not contaminated").collect()}
    kept = without_contaminated(docs, benchmark, pass_bytes=pass_bytes)
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if r[0] in clean} and 0 not in clean and 1 in clean
    assert {r.row_number for r in keep_identified(docs, docs).collect()} == {"x"}


def test_pipeline_packs_what_every_stage_kept(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    chosen = packed.select("doc_id").distinct().join(docs, "doc_id").select("text").collect()
    assert 0.3 * docs.count() < len(chosen) == len({r.text for r in chosen}) == packed.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
