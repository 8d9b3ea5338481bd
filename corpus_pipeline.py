"""From raw documents to packed training sequences: five stages, each written as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm.decontamination import without_contaminated
from orderlens.llm.encoding import tokenizer_text
from orderlens.llm.languages import keep_identified
from orderlens.llm.near_duplicates import keep_one_of_each_group
from orderlens.llm.packing import pack_documents
from orderlens.llm.quality import keep_good
from orderlens.llm.tables import materialized, read_raw


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a scorer, learnt from weak labellers' votes on them, doesn't reject."""
    return keep_good(docs)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return keep_identified(docs, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark's items."""
    return without_contaminated(docs, read_raw(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    return pack_documents(docs, tokenizer_text())


STAGES = [
    ("quality", quality),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_raw(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), name)
    return docs
