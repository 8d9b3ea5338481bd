"""A hash tree over a corpus: one digest vouches for all rows, and a short proof for each of them.

Every source has a tree of its own, and a last tree joins their roots.  Builders
each take an aligned stretch of leaves and append every node to a log when it is
complete, which is postorder.  Where a node stands in such a log follows from
the number of leaves alone, so proofs find siblings without an index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpointed
from .tables import bound_batches, materialized, read_raw

FAN = 16
#: Levels that one builder completes above its stretch of leaves.
LEVELS = 3
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LOG = "tree string, stretch long, size long, nodes string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row's fields: each as its size in bytes, a colon and its text, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(size: int, most: int) -> int:
    """Levels that a builder completes above its leaves in a tree of ``size`` leaves, ``most`` at most."""
    levels = 0
    while size > 1 and levels < most:
        size, levels = -(-size // FAN), levels + 1
    return levels


def place_in_log(level: int, index: int, counts: list[int]) -> int:
    """Where a node stands in a postorder log whose levels have ``counts`` nodes.

    Before it come the nodes below it and its earlier siblings, and all higher nodes that ended earlier.
    """
    below = sum(min(counts[j], (index + 1) * FAN ** (level - j)) for j in range(level + 1))
    return below + sum(index // FAN ** (j - level) for j in range(level + 1, len(counts))) - 1


class LogBuilder:
    """Takes the leaves of a stretch one by one and logs each node as soon as it is complete."""

    def __init__(self, levels: int):
        self.levels, self.log = levels, []
        self.open: list[list[str]] = [[] for _ in range(levels)]

    def add(self, node: str, level: int = 0) -> None:
        self.log.append(node)
        if level < self.levels:
            self.open[level].append(node)
            if len(self.open[level]) == FAN:
                self._close(level)

    def _close(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        self.add(digest("".join(run)), level + 1)

    def finish(self) -> str:
        for level in range(self.levels):
            if self.open[level]:
                self._close(level)
        return "".join(self.log)


class StretchLog:
    """Reads siblings out of one stretch's log."""

    def __init__(self, stretch: int, size: int, nodes: str, levels: int):
        self.nodes, self.runs = nodes, {}
        leaves = min(FAN ** levels, size - stretch * FAN ** levels)
        self.counts = [-(-leaves // FAN ** level) for level in range(levels_above(size, levels) + 1)]

    def _run(self, level: int, run: int) -> str:
        if (level, run) not in self.runs:
            last = min(self.counts[level], (run + 1) * FAN)
            places = [DIGEST * place_in_log(level, i, self.counts) for i in range(run * FAN, last)]
            self.runs[level, run] = "".join([self.nodes[p:p + DIGEST] for p in places])
        return self.runs[level, run]

    def path(self, leaf: int) -> tuple[list[int], list[str]]:
        """For each level the node's place in its run and the run's other digests."""
        places, siblings = [], []
        for level in range(len(self.counts) - 1):
            run, place = divmod(leaf // FAN ** level, FAN)
            nodes = self._run(level, run)
            places.append(place)
            siblings.append(nodes[:DIGEST * place] + nodes[DIGEST * (place + 1):])
        return places, siblings


def number_leaves(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` (tree, ...) with their position from 0 within their tree, by ``order``, and the tree's size.

    A tree may hold most of all rows: it is spread over many partitions, whose row counts are summed up.
    """
    ranged = checkpointed(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    placed = ranged.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()})
    whole = Window.partitionBy("tree")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        F.col("tree").alias("of"), F.col("part").alias("within"), "first",
        (F.sum("rows").over(whole.orderBy("part")) - F.col("rows")).alias("before"), F.sum("rows").over(whole).alias("size"))
    return placed.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("within"))) \
        .withColumn("position", F.col("before") + F.col("row") - F.col("first")).drop("of", "part", "within", "row", "first", "before")


def _write_logs(levels: int):
    def ended(key: list, builder: LogBuilder) -> pa.RecordBatch:
        tree, stretch, size = key
        return pa.RecordBatch.from_arrays([pa.array([tree], pa.string()), pa.array([stretch], pa.int64()), pa.array([size], pa.int64()),
                                           pa.array([builder.finish()], pa.string())], names=["tree", "stretch", "size", "nodes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, builder = None, None
        for batch in batches:
            for *key, node in zip(*(batch.column(c).to_pylist() for c in ("tree", "stretch", "size", "digest"))):
                if key != at:
                    if builder:
                        yield ended(at, builder)
                    at, builder = key, LogBuilder(levels_above(key[2], levels))
                builder.add(node)
        if builder:
            yield ended(at, builder)
    return run


def write_logs(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Logs (tree, stretch, size, nodes) of all trees, from the leaves (tree, position, size, digest) up.

    The last node of each log is a leaf of the next layer; in the last layer each tree has one log, which ends with its root.
    """
    layers, length = [], FAN ** levels
    while True:
        stretches = leaves.withColumn("stretch", F.expr(f"position div {length}")).repartition("tree", "stretch").sortWithinPartitions("tree", "position")
        log = materialized(stretches.select("tree", "stretch", "size", "digest").mapInArrow(_write_logs(levels), LOG), "manifest-log")
        layers.append(log)
        if (log.agg(F.max("size")).first()[0] or 0) <= length:
            return layers
        leaves = log.select("tree", F.col("stretch").alias("position"), F.expr(f"(size + {length - 1}) div {length}").alias("size"),
                            F.expr(f"right(nodes, {DIGEST})").alias("digest"))


def _read_paths(levels: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log, above = None, None
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                rows, places, siblings, roots = [], [], [], []
                logs = batch.column("log")
                for row, position in enumerate(batch.column("position").to_pylist()):
                    if position is None:  # the log comes before its leaves
                        above = logs[row].as_py()
                        log = StretchLog(above["stretch"], above["size"], above["nodes"], levels)
                        continue
                    own = log.path(position % FAN ** levels)
                    rows.append(row)
                    places.append(own[0] + above["places"])
                    siblings.append(own[1] + above["siblings"])
                    roots.append(above["subroot"])
                yield pa.RecordBatch.from_pydict({
                    "held": batch.column("held").take(pa.array(rows, pa.int64())), "places": pa.array(places, pa.list_(pa.int32())),
                    "siblings": pa.array(siblings, pa.list_(pa.string())), "subroot": pa.array(roots, pa.string())})
    return run


def with_paths(leaves: DataFrame, logs: DataFrame, levels: int) -> DataFrame:
    """``leaves`` (tree, position, ...) with places, siblings and subroot, read from their logs and what lies above those."""
    held = [c for c in leaves.columns if c not in ("places", "siblings", "subroot")]
    rows = leaves.select("tree", F.expr(f"position div {FAN ** levels}").alias("part"), "position", F.struct(*held).alias("held"))
    log = logs.select("tree", F.col("stretch").alias("part"), F.struct("stretch", "size", "nodes", "places", "siblings", "subroot").alias("log"))
    together = rows.unionByName(log, allowMissingColumns=True).repartition("tree", "part").sortWithinPartitions("tree", "part", F.asc_nulls_first("position"))
    shape = f"held {rows.schema['held'].dataType.simpleString()}, places array<int>, siblings array<string>, subroot string"
    return together.select("position", "held", "log").mapInArrow(_read_paths(levels), shape).select("held.*", "places", "siblings", "subroot")


def _down(layers: list[DataFrame], top: DataFrame, levels: int) -> DataFrame:
    """The lowest layer's logs with their paths, from those of the highest layer."""
    for log in reversed(layers[:-1]):
        top = with_paths(log.withColumn("position", F.col("stretch")), top, levels)
    return top


class Manifest(NamedTuple):
    """The root digest (null for an empty corpus), numbered leaves and their logs, numbered roots of the sources and their logs."""

    root: str | None
    leaves: DataFrame
    leaf_logs: list[DataFrame]
    subroots: DataFrame
    subroot_logs: list[DataFrame]
    levels: int


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> Manifest:
    """Build all trees over ``leaves`` (source, doc_id, digest, ...), one row per document.

    A builder handles up to 16 to the power of ``levels`` leaves, whatever a tree's size.

    Leaves are ordered by doc_id, then digest, nulls first; sources likewise.
    Rows without source have a tree of their own, and repeated rows are leaves
    of their own.  Further columns stay with the leaves, but for those named
    tree, position, size, places, siblings and subroot.
    """
    bound_batches(leaves)
    numbered = number_leaves(leaves.withColumn("tree", F.col("source")), ["doc_id", "digest"])
    logs = write_logs(numbered, levels)
    subroots = number_leaves(logs[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.struct("stretch", "size", "nodes").alias("own"),
                                             F.expr(f"right(nodes, {DIGEST})").alias("digest")), ["source"])
    subroot_logs = write_logs(subroots, levels)
    last = subroot_logs[-1].select(F.expr(f"right(nodes, {DIGEST})")).first()
    return Manifest(last and last[0], numbered, logs, subroots, subroot_logs, levels)


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf's proof: for each level up to the root its ``places`` and ``siblings``, and its source's ``subroot``.

    A level's siblings are the concatenated digests of the run's other nodes.
    """
    nothing = {"places": "cast(array() as array<int>)", "siblings": "cast(array() as array<string>)", "subroot": "cast(null as string)"}
    top = manifest.subroot_logs[-1].withColumns({name: F.expr(value) for name, value in nothing.items()})
    subroots = with_paths(manifest.subroots.select("tree", "position", "source", "own", "digest"), _down(manifest.subroot_logs, top, manifest.levels), manifest.levels)
    highest = subroots.select(F.col("source").alias("tree"), "own.*", "places", "siblings", F.col("digest").alias("subroot"))
    return with_paths(manifest.leaves, _down(manifest.leaf_logs, highest, manifest.levels), manifest.levels)


def folded_root(leaf: str) -> Column:
    """The root that a leaf digest (column name) leads to along places and siblings."""
    return F.expr(f"""aggregate(arrays_zip(places, siblings), {leaf}, (node, level) -> sha2(concat(
        left(level.siblings, {DIGEST} * level.places), node, substr(level.siblings, {DIGEST} * level.places + 1)), 256))""")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every stored document, a fifth of them after their capital letters were changed, which must not pass."""
    docs = read_raw(spark, data_dir, "documents")
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", "source", row_digest(fields).alias("digest"),
                         row_digest([*fields[:-1], F.when(changed, lowered).otherwise(F.col("text"))]).alias("shown"))
    manifest = build_manifest(materialized(leaves, "manifest-leaves"))
    proofs = prove(manifest).select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"),
                                    F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"), folded_root("shown").alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
