"""Ingest of the shop's headered CSV exports with declared schemas.

The exports quote fields with ``"`` (doubled inside a field), may hold line
breaks inside quoted fields, may start with a UTF-8 byte-order mark and may end
lines with CRLF.  The reader runs in multi-line mode with the declared schema;
the header line is skipped (not used for names), so a byte-order mark before it
does no harm.  Timestamps use ``yyyy-MM-dd HH:mm:ss``.  In a file whose rows end
with CRLF, Spark's CSV parser reads a CRLF inside a quoted field as a single
LF: the line break is kept, its spelling is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MISSING_VALUE_TOKENS, null_if_token
from .schemas import SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def read_csv_table(spark: SparkSession, path: str, name: str,
                   normalise_tokens: bool = False) -> DataFrame:
    """One exported table (a file or a folder of files) with its declared schema.

    With ``normalise_tokens`` text values spelled as missing (``NA``, ``null``,
    ...) become null, as spreadsheet tools read them.
    """
    df = spark.read.schema(SCHEMAS[name]).options(**CSV_OPTIONS).csv(path)
    if not normalise_tokens:
        return df
    return df.select(*[null_if_token(F.col(f.name), MISSING_VALUE_TOKENS).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


#: Column that holds a line which can't be read as a row of its table, and is null for all others.
MALFORMED = "malformed_line"


def read_csv_batch(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One exported table with its declared schema; lines that don't fit it come as text in :data:`MALFORMED`."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField(MALFORMED, T.StringType())])
    return spark.read.schema(schema).options(**CSV_OPTIONS | {"mode": "PERMISSIVE"}).option("columnNameOfCorruptRecord", MALFORMED).csv(path)


def ingest_exports(spark: SparkSession, exports: dict[str, str], out_dir: str | None = None) -> DataFrame:
    """Read every export of ``exports`` (table name -> path); optionally store each as Parquet.

    Returns (table_name, rows) per table.
    """
    rows = []
    for name, path in exports.items():
        table = read_csv_table(spark, path, name)
        if out_dir:
            target = f"{out_dir.rstrip('/')}/{name}"
            table.write.mode("overwrite").parquet(target)
            table = spark.read.parquet(target)
        rows.append(table.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


INTEGER_REGEX = r"^[+-]?[0-9]+\z"
NUMBER_REGEX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
KIND_TYPES = {"integer": "bigint", "number": "double", "other": "string"}


def column_kinds(texts: DataFrame) -> DataFrame:
    """(column_name, rows, missing, kind) of a table whose columns are all text, in one pass over all rows.

    ``integer`` columns hold whole numbers of at most 64 bits, ``number``
    columns decimal numbers; dates, other texts and columns without a value are
    ``other``.  Missing-value spellings don't count as values.
    """
    def summary(name: str) -> F.Column:
        value = null_if_token(F.col(f"`{name}`"))
        whole = F.when(value.isNotNull(), value.rlike(INTEGER_REGEX) & value.try_cast("bigint").isNotNull())
        kind = F.when(F.every(whole), "integer").when(F.every(value.rlike(NUMBER_REGEX)), "number").otherwise("other")
        return F.struct(F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("rows"),
                        F.count_if(value.isNull()).alias("missing"), kind.alias("kind"))
    return texts.agg(F.array(*[summary(c) for c in texts.columns]).alias("c")).select(F.inline("c"))


def load_inferred(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """Store every export (table name -> path) as Parquet with column types taken from its contents.

    Returns (table_name, column_name, rows, missing, kind).
    """
    found = []
    for name, path in exports.items():
        texts = spark.read.options(**CSV_OPTIONS).csv(path)
        texts = texts.toDF(*[c.lstrip("\ufeff") for c in texts.columns])
        kinds = column_kinds(texts).collect()
        texts.select(*[null_if_token(F.col(f"`{k.column_name}`")).cast(KIND_TYPES[k.kind]).alias(k.column_name) for k in kinds]) \
            .write.parquet(f"{out_dir.rstrip('/')}/{name}")
        found += [(name, *k) for k in kinds]
    return spark.createDataFrame(found, "table_name string, column_name string, rows long, missing long, kind string")
