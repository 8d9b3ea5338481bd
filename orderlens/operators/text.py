"""Term weights (tf-idf) in long form: one row per (document, term).

No vocabulary is built on the driver: terms are exploded, counted per document,
document frequencies are an aggregation per term, and norms a window per
document.  idf = ln((1 + n) / (1 + df)) + 1; weights are divided by the
square root of the document's sum of squared weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import term_tokens


def term_counts(docs: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """(keys..., term, tf) over every term of every text row (rows of one key add up)."""
    return (docs.select(*keys, F.explode(term_tokens(F.col(text_col))).alias("term"))
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("tf")))


def inverse_document_frequency(counts: DataFrame, keys: list[str], n_docs: F.Column) -> DataFrame:
    """term, idf from (keys..., term, tf) rows; ``n_docs`` is the document count."""
    return (counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
            .select("term", (F.log((F.lit(1) + n_docs) / (F.lit(1) + F.col("df"))) + 1)
                    .alias("idf")))


def unit_weights(counts: DataFrame, idf: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., term, weight): tf x idf scaled to unit length per document; unknown terms dropped."""
    weighted = (counts.join(idf, "term")
                .withColumn("_w", F.col("tf") * F.col("idf")))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys)))
    return weighted.select(*keys, "term", (F.col("_w") / norm).alias("weight"))


def tfidf(docs: DataFrame, keys: list[str], text_col: str) -> tuple[DataFrame, DataFrame]:
    """Fit idf on ``docs`` and weight them; returns (weights, idf)."""
    counts = term_counts(docs, keys, text_col)
    n_docs = docs.select(*keys).distinct().select(F.count(F.lit(1))).scalar()
    idf = inverse_document_frequency(counts, keys, n_docs)
    return unit_weights(counts, idf, keys), idf
