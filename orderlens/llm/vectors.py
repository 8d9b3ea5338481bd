"""Near-duplicate vectors: balanced binary codes find candidates, the original vectors decide."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .grid import group_links
from .tables import materialized, read_raw

#: A rotation gives up to so many bits, and a code has the bits of several rotations.
BITS = 64
CODE_BITS = 512
MOST_TABLES = 256
LONGEST = 40
#: Which bits of the code make each table's key; a shorter key takes the first ones.
PICKS = np.random.Generator(np.random.PCG64(5)).permuted(np.tile(np.arange(CODE_BITS), (MOST_TABLES, 1)), axis=1)[:, :LONGEST]
RECALL = 0.999
SAMPLE = 10_000
ROUNDS = 50
#: Up to this size the pairs of a group are listed; larger groups are compared in cells.
SMALL_GROUP = 32


class Tables(NamedTuple):
    """How vectors of one size are looked up: the key's bits, the number of tables, and how many of a code's first bits may differ."""

    length: int
    count: int
    distance: int


def learn_rotation(sample: np.ndarray, bits: int = CODE_BITS, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs are balanced codes, by iterative quantisation.

    Alternates between the codes of the rotated principal components and the
    rotation that brings the components closest to those codes.  Further
    rotations, each from another start, give the bits that one can't.
    """
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(np.cov((sample - centre).T).reshape(sample.shape[1], -1) if len(sample) > 1 else np.eye(sample.shape[1]))
    random, parts = np.random.Generator(np.random.PCG64(3)), []
    while sum(p.shape[1] for p in parts) < bits:
        use = axes[:BITS].T
        reduced = (sample - centre) @ use
        rotation, _ = np.linalg.qr(random.standard_normal((use.shape[1],) * 2))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        parts.append(use @ rotation)
    return centre, np.concatenate(parts, axis=1)[:, :bits]


def _bits(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (vectors - centre) @ projection >= 0


def _direction(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def plan_tables(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray, limit: float, recall: float, total: int) -> Tables:
    """Tables for ``total`` vectors that find pairs whose cosine is just ``limit`` with the wanted recall.

    Keys grow with the number of vectors, so that strangers seldom share one,
    and longer keys take more tables.  Both are measured on partners made for
    ``vectors``, which shouldn't be those that the projection was learnt from.
    Half of the partners lie in any direction and half towards other vectors;
    both halves must be found.  Where the most tables aren't enough the keys
    are shortened; with length 0 all vectors meet.
    """
    random = np.random.Generator(np.random.PCG64(6))
    start = np.resize(vectors, (max(len(vectors), 4096), vectors.shape[1]))
    shared, distance = [], 0
    for towards in (random.standard_normal(start.shape), random.permutation(start)):
        aside = _direction(towards - (towards * start).sum(axis=1, keepdims=True) * start)
        partners = _direction(limit * start + np.sqrt(max(0.0, 1 - limit**2)) * aside)
        same = _bits(start, centre, projection) == _bits(partners, centre, projection)
        shared.append(np.stack([np.logical_and.accumulate(same[:, picks], axis=1).sum(axis=1) for picks in PICKS], axis=1))
        distance = max(distance, int((~same[:, :BITS]).sum(axis=1).max()))
    for length in range(min(LONGEST, max(total, 1).bit_length() + 3), 0, -1):
        first = [np.where((s >= length).any(axis=1), (s >= length).argmax(axis=1), MOST_TABLES) for s in shared]
        count = 1 + max(int(np.quantile(f, recall, method="higher")) for f in first)
        if count <= MOST_TABLES:
            return Tables(length, count, distance + 1)
    return Tables(0, 1, BITS)


def _keys(codes: list[bytes], tables: Tables) -> np.ndarray:
    """Each code's key in every table."""
    bits = np.unpackbits(np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1), axis=1)
    value = 2.0 ** np.arange(tables.length)
    return np.stack([bits[:, picks[:tables.length]] @ value for picks in PICKS[:tables.count]], axis=1).astype(np.int64)


def _coded(models: dict[int, tuple[np.ndarray, np.ndarray]], kind: str):
    """Adds each vector's code."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = batch.column("payload").to_pylist()
            sizes, codes = np.array([len(p) for p in payloads]), [b""] * len(payloads)
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                for i, code in zip(rows, np.packbits(_bits(_units([payloads[i] for i in rows], kind), *models[int(size)]), axis=1)):
                    codes[i] = code.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.binary())], names=[*batch.schema.names, "code"])
    return run


def _entries(plans: dict[int, Tables]):
    """For each vector its places in the tables for vectors of its size, with the first bits of its code."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = pa.array(np.flatnonzero(sizes == size))
                codes = batch.column("code").take(rows).to_pylist()
                mark = pa.array(np.frombuffer(b"".join(c[:BITS // 8] for c in codes), np.int64))
                for table, part in enumerate(_keys(codes, plans[int(size)]).T):
                    place = np.full(len(rows), int(size) * MOST_TABLES + table, np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(part), batch.column("row").take(rows), mark],
                                                     names=["place", "part", "row", "mark"])
    return run


def _units(payloads: list[bytes], kind: str) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    vectors = np.frombuffer(b"".join(payloads), kind).reshape(len(payloads), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_at_least(limit: float, kind: str, plans: dict[int, Tables]):
    """Link test for table entries (code and vector): each pair counts only in the first table where it meets."""
    code = CODE_BITS // 8

    def test(key: dict, left: list[bytes], right: list[bytes]) -> np.ndarray:
        linked = _units([x[code:] for x in left], kind) @ _units([x[code:] for x in right], kind).T >= limit
        size, table = divmod(key["place"], MOST_TABLES)
        i, j = np.nonzero(linked)
        if table and len(i):
            a, b = (_keys([x[:code] for x in side], plans[size]) for side in (left, right))
            for low in range(0, table, 8):
                earlier = slice(low, min(low + 8, table))
                met = (a[i, earlier] == b[j, earlier]).any(axis=1)
                linked[i[met], j[met]] = False
                i, j = i[~met], j[~met]
                if not len(i):
                    break
        return linked
    return test


def _linked_pairs(limit: float, kind: str, plans: dict[int, Tables]):
    """The pairs whose cosine reaches the limit and that didn't meet in an earlier table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, places = np.zeros(len(batch), bool), batch.column("place").to_numpy()
            for size in np.unique(places // MOST_TABLES):
                rows = np.flatnonzero(places // MOST_TABLES == size)
                take = lambda name: batch.column(name).take(pa.array(rows)).to_pylist()
                rows = rows[(_units(take("payload"), kind) * _units(take("other_payload"), kind)).sum(axis=1) >= limit]
                if len(rows):
                    met = _keys(take("code"), plans[int(size)]) == _keys(take("other_code"), plans[int(size)])
                    keep[rows] = met.argmax(axis=1) == places[rows] % MOST_TABLES
            yield batch.filter(pa.array(keep)).select(["node", "weight", "other", "other_weight"])
    return run


def _small_group_links(entries: DataFrame, groups: DataFrame, coded: DataFrame, test, distance: int) -> DataFrame:
    """(node, links, low) from groups whose pairs can be listed; vectors are fetched only for pairs with similar codes."""
    members = entries.join(groups, ["place", "part"]).groupBy("place", "part").agg(F.collect_list(F.struct("row", "mark")).alias("members"))
    similar = lambda a: lambda b: (b["row"] > a["row"]) & (F.bit_count(a["mark"].bitwiseXOR(b["mark"])) <= distance)
    pairs = members.select("place", F.explode(F.flatten(F.transform("members", lambda a: F.transform(
        F.filter("members", similar(a)), lambda b: F.struct(a["row"].alias("row"), b["row"].alias("other_row")))))).alias("pair")) \
        .groupBy("pair.row", "pair.other_row").agg(F.min("place").alias("place"))
    other = coded.select(F.col("row").alias("other_row"), F.col("node").alias("other"), F.col("weight").alias("other_weight"),
                         F.col("code").alias("other_code"), F.col("payload").alias("other_payload"))
    linked = pairs.join(coded, "row").join(other, "other_row").where("node != other") \
        .mapInArrow(test, "node long, weight long, other long, other_weight long")
    ends = F.array(F.struct("node", F.col("other_weight").alias("links")), F.struct(F.col("other").alias("node"), F.col("weight").alias("links")))
    return linked.select(F.explode(ends).alias("end"), F.least("node", "other").alias("low")).select("end.node", "end.links", "low")


def _payloads(kind: str):
    """Vectors as bytes; null for those that have no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for value in batch.column("embedding").to_pylist():
                usable = bool(value) and None not in value
                vector = np.array(value if usable else [0], dtype=kind) + 0.0  # makes -0 and 0 the same
                payloads.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(payloads, pa.binary())], names=["vec_id", "payload"])
    return run


def link_vectors(vectors: DataFrame, limit: float = 0.95, sample: int = SAMPLE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, ...).

    n_links counts the other vectors found with a cosine of ``limit`` or more,
    component_id is the smallest vec_id that links reach, and kept says whether
    that is the vector itself.  Vectors that are null, empty, zero or hold null
    or non-finite components, and rows without vec_id, are linked with nothing;
    only vectors of the same length are compared.  Rows that share a vec_id
    count as one vector's versions.  Other columns are ignored.

    Equal vectors are one class and searched once.  Codes are learnt from about
    ``sample`` vectors; two vectors are candidates if their keys, some bits of
    the code, agree in one of the tables.  There are as many tables as
    ``recall``, the share of pairs to be found right at the limit, demands;
    closer pairs are found more often.  Groups with the same members in several
    tables are looked at in the first one only.
    """
    kind = "<f4" if vectors.schema["embedding"].dataType.elementType.typeName() == "float" else "<f8"
    units = materialized(vectors.select("vec_id", "embedding").mapInArrow(_payloads(kind), "vec_id long, payload binary"), "vectors")
    known = units.where("vec_id is not null and payload is not null")
    classes = known.groupBy("payload").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    classes = materialized(classes, "vector-classes")

    share = min(1.0, sample / max(classes.count(), 1))
    chosen = classes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000_007)) < int(share * 1_000_000_007) + 1).select("payload").toLocalIterator()
    by_size: dict[int, list[bytes]] = {}
    for row in chosen:
        by_size.setdefault(len(row["payload"]), []).append(row["payload"])
    totals = dict(classes.groupBy(F.octet_length("payload")).count().collect())
    models, plans = {}, {}
    for size, total in totals.items():
        units_here = _units(sorted(by_size[size]), kind) if size in by_size else np.eye(1, size // int(kind[-1]))
        models[size] = learn_rotation(units_here[::2])
        plans[size] = plan_tables(units_here[1::2] if len(units_here) > 1 else units_here, *models[size], limit, recall, total)

    coded = classes.mapInArrow(_coded(models, kind), "payload binary, node long, weight long, code binary")
    coded = materialized(coded.withColumn("row", F.monotonically_increasing_id()), "vector-codes")
    entries = coded.select("row", "code", F.octet_length("payload").alias("size")) \
        .mapInArrow(_entries(plans), "place long, part long, row long, mark long")
    groups = entries.groupBy("place", "part").agg(F.count("*").alias("size"), F.min("row").alias("low"), F.bit_xor(F.xxhash64("row")).alias("members")) \
        .where("size > 1").groupBy("size", "low", "members").agg(F.min_by("part", "place").alias("part"), F.min("place").alias("place"))
    groups = materialized(groups.select("place", "part", "size"), "vector-groups")
    small, large = (groups.where(f"size {sign} {SMALL_GROUP}").select("place", "part") for sign in ("<=", ">"))
    candidates = entries.join(large, ["place", "part"]).join(coded, "row") \
        .select("place", "part", "node", "weight", F.concat("code", "payload").alias("payload"))
    widest = max((plan.distance for plan in plans.values()), default=0)
    links = group_links(candidates, ["place", "part"], cosine_at_least(limit, kind, plans)) \
        .union(_small_group_links(entries, small, coded, _linked_pairs(limit, kind, plans), widest).select("node", "low", "links"))
    links = materialized(links.groupBy("node", "low").agg(F.sum("links").alias("links")), "vector-links")
    groups = connected_components(links, "node", "low").withColumnRenamed("root", "component_id")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = classes.join(counts, "node", "left").join(groups, "node", "left") \
        .select("payload", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    linked = known.join(found, "payload").select("vec_id", "n_links", "component_id")
    alone = units.where("vec_id is null or payload is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every stored embedding."""
    return link_vectors(read_raw(spark, data_dir, "embeddings"))
