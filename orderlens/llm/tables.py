"""Small shared pieces: stored tables and materialised intermediate results."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import checkpointed, scratch_path
from ..sources.tables import read_raw

__all__ = ["bound_batches", "checkpointed", "materialized", "read_raw", "rows_where", "scratch_path", "unused_name"]


BATCH_BYTES = 4 << 20


def bound_batches(df: DataFrame) -> None:
    """Let Spark hand texts to Python in batches of a few megabytes.

    By default a batch holds up to 10,000 rows and 64 MB or more of long texts,
    several times over on their way.  A smaller setting of the session stays.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if not 0 < int(re.sub(r"\D", "", conf.get(key)) or 0) <= BATCH_BYTES:
        conf.set(key, str(BATCH_BYTES))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialized(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as compressed Parquet in the cluster's shared folder, and read back.

    Like a checkpoint it cuts the lineage and survives lost executors, but it
    keeps columns prunable and compressed.  The files stay until the work
    folder is cleaned, because the result may be read at any later time.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_where(docs: DataFrame, make_test: Callable[[], Callable[[pa.Array], list[bool]]]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes a test that each task makes once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        test = make_test()
        for batch in batches:
            yield batch.filter(pa.array(test(batch.column("text")), pa.bool_()))

    bound_batches(docs)
    return docs.mapInArrow(run, docs.schema)
