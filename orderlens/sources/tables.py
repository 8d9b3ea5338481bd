"""Loading the stored marketplace tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Columns are
selected by name so that the scan reads only what a job needs (Catalyst prunes
the rest) and types are checked against the declared schema by cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table exactly as written (its own column types)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table read with its declared schema (no footer-based inference).

    Use :func:`read_checked` to read with the stored types and cast instead.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table in its declared column order, cast from its stored types."""
    raw = read_raw(spark, data_dir, name)
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, dir).order_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
