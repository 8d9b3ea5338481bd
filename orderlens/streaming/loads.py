"""Tables that grow by batches, with required columns, references and primary keys enforced on arrival.

Rows that break a rule are set aside whole, with the reason.  One whose parent
arrives later is stored then.  All files of a batch carry its load's name and
count only once a marker, created last, lists that load: a load that stops
halfway leaves nothing visible, and its batch can simply be loaded again.

Rows lie in buckets of the key that references and repeats are looked up by, so
a batch reads the key columns of just the buckets that its own keys fall in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ranking import rank_distributed
from ..session import checkpointed, folder_names, scratch_path
from ..sources.csv import MALFORMED
from ..sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS
from ..sources.tables import read_table

#: The loaded tables, parents before their children.
TABLES = ["zip_points", "shop_sellers", "buyers", "catalog_products", "shop_orders", "order_lines", "order_payments", "order_reviews"]
BUCKET_KEYS = {"zip_points": "geolocation_zip_code_prefix"} | {t: PRIMARY_KEYS[t][0] for t in TABLES if t in PRIMARY_KEYS}
BUCKETS = 16
#: So many repeated keys are sent to every task.
FEW = 500_000
#: The stored table that numbers its rows, and the order in which a batch's rows are numbered.
NUMBERED, NUMBER = "order_payments", "payment_id"
NUMBER_ORDER = ["order_id", "payment_sequential"]

#: Columns that the files of each kind have besides the table's own.
KINDS = {
    "stored": "",
    "rejected": "reason string, row_id string, arrived string",
    "released": "row_id string",
    "malformed": f"{MALFORMED} string",
}


class KeyedTables:
    """The keyed tables below ``root``; one load may run at a time."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def _done(self) -> dict[str, str]:
        """Load name by batch name."""
        return dict(name.split("~", 1) for name in sorted(folder_names(self.spark, f"{self.root}/done"), reverse=True) if "~" in name)

    def _schema(self, kind: str, table: str) -> T.StructType:
        own = [] if kind in ("released", "malformed") else list(SCHEMAS[table].fields)
        number = [T.StructField(NUMBER, T.LongType())] if (kind, table) == ("stored", NUMBERED) else []
        return T.StructType([*own, *number, *T.StructType.fromDDL(KINDS[kind] + ", " * bool(KINDS[kind]) + "load string, bucket int").fields])

    def _read(self, kind: str, table: str, loads: Iterable[str] | None = None) -> DataFrame:
        path, schema = f"{self.root}/{kind}/{table}", self._schema(kind, table)
        if not folder_names(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).where(F.col("load").isin(list(self._done().values() if loads is None else loads)))

    def _write(self, rows: DataFrame, kind: str, table: str, load: str) -> None:
        schema = self._schema(kind, table)
        placed = rows.withColumn("load", F.lit(load)).withColumn("bucket", self._bucket(BUCKET_KEYS[table]) if kind == "stored" else F.lit(0))
        placed.select(*schema.names).hint("rebalance", "bucket").write.mode("append").partitionBy("load", "bucket").parquet(f"{self.root}/{kind}/{table}")

    def _bucket(self, column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column)), F.lit(self.buckets)).cast("int")

    def stored(self, table: str) -> DataFrame:
        """The accepted rows."""
        return self._read("stored", table).drop("load", "bucket")

    def rejected(self, table: str) -> DataFrame:
        """Rows set aside, with their reason: ``null``, ``parent`` or ``key``."""
        return self._waiting_or_rejected(table, None).drop("load", "bucket", "row_id", "arrived")

    def malformed(self, table: str) -> DataFrame:
        """Lines that couldn't be read as rows."""
        return self._read("malformed", table).select(MALFORMED)

    def _waiting_or_rejected(self, table: str, loads: Iterable[str] | None) -> DataFrame:
        found = self._read("rejected", table, loads)
        released = self._read("released", table, loads).select("row_id", F.lit("parent").alias("reason"))
        return found.join(released, ["row_id", "reason"], "left_anti")

    def load(self, batch: str, tables: dict[str, DataFrame]) -> bool:
        """Add a batch's rows (by table name); False if a batch of that name has been loaded before."""
        done = self._done()
        if batch in done:
            return False
        if "~" in batch or "/" in batch or set(tables) - set(TABLES):
            raise ValueError(f"a batch's name has no '~' or '/', and its tables are among {TABLES}")
        load = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        grown: set[str] = set()
        for table in TABLES:
            if table in tables or any(child == table and parent in grown for child, _, parent, _ in FOREIGN_KEYS):
                self._load_table(table, tables.get(table), [*done.values()], load, grown)
                grown.add(table)
        marker = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/done/{batch}~{load}")
        marker.getFileSystem(self.spark._jsc.hadoopConfiguration()).createNewFile(marker)
        return True

    def _load_table(self, table: str, fresh: DataFrame | None, loads: list[str], load: str, grown: set[str]) -> None:
        columns = SCHEMAS[table].names
        candidates = self._freed(table, loads, load, grown).select(*columns, "row_id", "arrived")
        if fresh is None and candidates.isEmpty():
            return
        if fresh is not None:
            if MALFORMED in fresh.columns:
                fresh = checkpointed(fresh)
                self._write(fresh.where(f"{MALFORMED} is not null"), "malformed", table, load)
                fresh = fresh.where(f"{MALFORMED} is null")
            number = F.concat_ws("-", F.lit(load), F.monotonically_increasing_id().cast("string"))
            candidates = candidates.unionByName(fresh.select(*columns, number.alias("row_id"), F.lit(load).alias("arrived")))
        candidates = checkpointed(candidates)
        touched = self._touched(table, candidates)
        judged = checkpointed(self._judged(table, candidates, [*loads, load], touched))
        if table in PRIMARY_KEYS:
            # Only rows whose key repeats or is stored are looked up. They are few as a rule, so that the others needn't be shuffled for it.
            key = PRIMARY_KEYS[table]
            arrived = judged.where("reason is null").select(*key, F.struct("arrived", "row_id").alias("row"))
            stored = self._near(table, loads, touched[key[0]]).select(*key, F.lit(None).cast(arrived.schema["row"].dataType).alias("row"))
            # A stored key's rows are all late: none of them has the empty id.
            first = F.when(F.col("fresh") == F.col("n"), F.col("first.row_id")).otherwise("")
            repeats = checkpointed(arrived.union(stored).groupBy(*key).agg(F.min("row").alias("first"), F.count("row").alias("fresh"), F.count("*").alias("n"))
                                   .where("n > 1 and fresh > 0").select(*[F.col(k).alias(f"repeated_{k}") for k in key], first.alias("first_id")))
            found = repeats.count()
            if found:
                later = F.col("reason").isNull() & (F.col("row_id") != F.col("first_id"))
                judged = judged.join(F.broadcast(repeats) if found <= FEW else repeats, reduce(Column.__and__, [F.col(k) == F.col(f"repeated_{k}") for k in key]), "left") \
                    .withColumn("reason", F.when(later, "key").otherwise(F.col("reason")))
                judged = judged if found <= FEW else checkpointed(judged)
        accepted, waited = judged.where("reason is null"), F.col("arrived") != load
        if table == NUMBERED:
            last = self._read("stored", table, loads).agg(F.max(NUMBER)).first()[0] or 0
            accepted = rank_distributed(accepted, NUMBER_ORDER, None, NUMBER).withColumn(NUMBER, F.col(NUMBER) + last)
        self._write(accepted, "stored", table, load)
        self._write(judged.where(F.col("reason").isNotNull() & (~waited | (F.col("reason") != "parent"))), "rejected", table, load)
        self._write(judged.where(waited & (F.col("reason").isNull() | (F.col("reason") != "parent"))), "released", table, load)

    def _freed(self, table: str, loads: list[str], load: str, grown: set[str]) -> DataFrame:
        """Rows that wait for a parent, if one that they name has just been stored."""
        waiting = self._waiting_or_rejected(table, loads).where("reason = 'parent'")
        found = [waiting.join(self._read("stored", parent, [load]).select(F.col(pcol).alias(col)), col, "left_semi").select(*waiting.columns)
                 for child, col, parent, pcol in FOREIGN_KEYS if child == table and parent in grown]
        return reduce(DataFrame.union, found).dropDuplicates(["row_id"]) if found else waiting.limit(0)

    def _touched(self, table: str, rows: DataFrame) -> dict[str, list[int]]:
        """The buckets that the references and keys of ``rows`` fall in, by column."""
        asked = dict.fromkeys([col for child, col, _, _ in FOREIGN_KEYS if child == table] + PRIMARY_KEYS.get(table, [])[:1])
        return rows.agg(F.lit(0).alias("none"), *[F.collect_set(self._bucket(c)).alias(c) for c in asked]).first().asDict()

    def _near(self, table: str, loads: list[str], buckets: list[int]) -> DataFrame:
        """Stored rows of some buckets."""
        return self._read("stored", table, loads).where(F.col("bucket").isin(buckets))

    def _judged(self, table: str, rows: DataFrame, loads: list[str], touched: dict[str, list[int]]) -> DataFrame:
        """``rows`` with the first rule that they break, but for repeated keys."""
        orphan = F.lit(False)
        for i, (col, parent, pcol) in enumerate((col, parent, pcol) for child, col, parent, pcol in FOREIGN_KEYS if child == table):
            known = self._near(parent, loads, touched[col]).select(F.col(pcol).alias(f"parent_{i}")).distinct()
            rows = rows.join(known, F.col(col) == F.col(f"parent_{i}"), "left")
            orphan |= F.col(col).isNotNull() & F.col(f"parent_{i}").isNull()
        empty = reduce(Column.__or__, [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]])
        return rows.select(*SCHEMAS[table].names, "row_id", "arrived", F.when(empty, "null").when(orphan, "parent").alias("reason"))

    def violations(self) -> DataFrame:
        """(table_name, key_value, reason, rows) over all rejected rows; parts of a key are joined by '|'."""
        found = [self.rejected(t).select(F.lit(t).alias("table_name"), F.concat_ws("|", *PRIMARY_KEYS.get(t, [])).alias("key_value"), "reason") for t in TABLES]
        return reduce(DataFrame.unionByName, found).groupBy("table_name", "key_value", "reason").agg(F.count(F.lit(1)).alias("rows"))


def keyed_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marketplace's tables in two batches, places and parties first, and list all rows that break a rule."""
    tables = KeyedTables(spark, scratch_path(spark, "keyed-tables"))
    for batch, names in (("parties", TABLES[:4]), ("orders", TABLES[4:])):
        tables.load(batch, {name: read_table(spark, data_dir, name) for name in names})
    return tables.violations()
