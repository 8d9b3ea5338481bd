"""A keyed table updated by micro-batches (upsert) without rewriting unchanged rows.

Each micro-batch writes its rows to its own ``batch_id=<n>`` partition with
dynamic partition overwrite, so replaying a batch after a restart replaces that
batch's rows instead of adding to them.  Reading takes, per key, the row of the
latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import folder_names

BATCH = "batch_id"


class KeyedTable:
    """``schema`` declares the columns, the key first; only with it can a table be read before any batch has written rows."""

    def __init__(self, path: str, key: list[str], schema: str | None = None):
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows`` (full new values of their keys) as micro-batch ``batch_id``."""
        (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(self.path))

    def exists(self, spark: SparkSession) -> bool:
        """Whether any batch has written rows; a batch without rows leaves no partition."""
        return any(name.startswith(f"{BATCH}=") for name in folder_names(spark, self.path))

    def log(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The rows of all batches, or of those up to ``upto``, with their ``batch_id``."""
        if self.schema is None:
            rows = spark.read.parquet(self.path)
        else:
            schema = f"{self.schema}, {BATCH} long"
            rows = spark.read.schema(schema).parquet(self.path) if self.exists(spark) else spark.createDataFrame([], schema)
        return rows if upto is None else rows.where(F.col(BATCH) <= upto)

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Latest row per key (key columns first, then the value columns)."""
        log = self.log(spark, upto)
        values = [c for c in log.columns if c not in self.key and c != BATCH]
        latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
        return log.groupBy(*self.key).agg(latest).select(*self.key, *[f"_v.{c}" for c in values])


class SummedTable(KeyedTable):
    """A keyed table whose batches hold amounts to add, so that nothing is too late to count."""

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Sums per key over all batches, or over those up to ``upto``."""
        log = self.log(spark, upto)
        return log.groupBy(*self.key).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name)
                                            for f in log.schema if f.name not in (*self.key, BATCH)])
