"""Data-quality jobs over the stored tables: schema, keys, references, nulls, repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import rank_distributed
from ..sources.orders import normalise_null_tokens
from ..sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS
from ..sources.tables import read_raw, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_token_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """shop_orders with every missing-value spelling in its text columns turned into null."""
    return normalise_null_tokens(read_raw(spark, data_dir, "shop_orders"))


def schema_mismatches(declared: dict[str, T.StructType], actual: dict[str, T.StructType],
                      spark: SparkSession) -> DataFrame:
    """(table_name, column_name, expected_type, actual_type, status) per column on either side."""
    rows = []
    for table, schema in declared.items():
        want = {f.name: f.dataType.simpleString() for f in schema.fields}
        have = {f.name: f.dataType.simpleString() for f in actual[table].fields}
        for col in list(want) + [c for c in have if c not in want]:
            exp, act = want.get(col), have.get(col)
            status = ("missing" if act is None else "extra" if exp is None
                      else "ok" if exp == act else "type_mismatch")
            rows.append((table, col, exp, act, status))
    schema = "table_name string, column_name string, expected_type string, actual_type string, status string"
    return spark.createDataFrame(rows, schema)


def table_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the declared schemas and of the stored tables, with a status."""
    actual = {name: read_raw(spark, data_dir, name).schema for name in SCHEMAS}
    return schema_mismatches(SCHEMAS, actual, spark)


def _key_value(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def primary_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary-key values held by two or more rows, with their row and distinct-row counts."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        df = read_table(spark, data_dir, table)
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        whole = F.struct(*[F.col(c) for c in df.columns])
        # Only keys are shuffled to find the repeated ones; whole rows are compared for those alone.
        repeated = df.where(present).groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        frames.append(df.join(repeated, key)
                      .groupBy(*key, "rows").agg(F.count_distinct(whole).alias("distinct_rows"))
                      .select(F.lit(table).alias("table_name"), _key_value(key).alias("key_value"),
                              "rows", "distinct_rows"))
    return _union(frames)


def keep_one_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per primary-key value (rows with a null key part are kept as they are)."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    return df.where(present).dropDuplicates(key).unionByName(df.where(~present))


def publish_key_cleaned(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write a cleaned copy of every keyed table keeping one row per key."""
    for table, key in PRIMARY_KEYS.items():
        (keep_one_per_key(read_table(spark, data_dir, table), key)
         .write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{table}"))


def deduplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """order_lines with exact repeated rows removed (one copy kept)."""
    return read_table(spark, data_dir, "order_lines").distinct()


def publish_deduplicated_lines(spark: SparkSession, data_dir: str, path: str) -> int:
    """Write the deduplicated lines; returns the number of removed rows."""
    lines = read_table(spark, data_dir, "order_lines")
    deduplicate_order_lines(spark, data_dir).write.mode("overwrite").parquet(path)
    return lines.count() - spark.read.parquet(path).count()


def _orphans(spark: SparkSession, data_dir: str, child: str, col: str, parent: str,
             pcol: str) -> DataFrame:
    parents = read_table(spark, data_dir, parent).select(F.col(pcol).alias(col)).distinct()
    return (read_table(spark, data_dir, child).where(F.col(col).isNotNull())
            .join(parents, col, "left_anti"))


def relation_name(child: str, col: str, parent: str, pcol: str) -> str:
    return f"{child}.{col}->{parent}.{pcol}"


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared relation: child rows and distinct values that name no parent."""
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        frames.append(_orphans(spark, data_dir, child, col, parent, pcol)
                      .agg(F.count(F.lit(1)).alias("orphan_rows"),
                           F.count_distinct(col).alias("orphan_keys"))
                      .select(F.lit(relation_name(child, col, parent, pcol)).alias("relation"),
                              "orphan_rows", "orphan_keys"))
    return _union(frames)


def publish_orphans(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the orphan child rows of every relation to its own quarantine table."""
    for child, col, parent, pcol in FOREIGN_KEYS:
        (_orphans(spark, data_dir, child, col, parent, pcol).write.mode("overwrite")
         .parquet(f"{out_dir.rstrip('/')}/{child}.{col}"))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per required column, one pass per table, zero counts included."""
    frames = []
    for table, cols in REQUIRED_COLUMNS.items():
        df = read_table(spark, data_dir, table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                               F.col(c).alias("null_rows")) for c in cols]))
        frames.append(counts.select(stacked.alias("s"))
                      .select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows"))
    return _union(frames)


PAYMENT_ORDER = ["order_id", "payment_sequential", "payment_type", "payment_installments",
                 "payment_value"]


def payments_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored payment row with a gap-free increasing id in key order."""
    payments = read_table(spark, data_dir, "order_payments")
    ranked = rank_distributed(payments, PAYMENT_ORDER, None, "payment_id")
    return ranked.select("payment_id", *PAYMENT_ORDER)


def publish_payments(spark: SparkSession, data_dir: str, path: str) -> None:
    payments_surrogate_key(spark, data_dir).write.mode("overwrite").parquet(path)
