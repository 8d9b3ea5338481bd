"""Count the links within groups of rows without ever holding a whole large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: (key values of the group, payloads of some rows, payloads of others) -> True where two rows are linked.
LinkTest = Callable[[dict, list, list], np.ndarray]

RESULT = "node long, links long, low long"


def _find(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _cell_result(nodes: np.ndarray, weights: np.ndarray, sides: np.ndarray, test: Callable, size: int) -> dict:
    """Weight of linked rows for each row of a cell, and the smallest node it is connected with there."""
    order = np.lexsort((nodes, sides))
    nodes, weights, sides = nodes[order], weights[order], sides[order]
    links, parent = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    border = int(np.searchsorted(sides, 1))
    one_side = border in (0, len(nodes))
    left, right = (range(len(nodes)),) * 2 if one_side else (range(border), range(border, len(nodes)))
    for a in range(left.start, left.stop, size):
        rows = np.arange(a, min(a + size, left.stop))
        for b in range(a if one_side else right.start, right.stop, size):
            others = np.arange(b, min(b + size, right.stop))
            linked = test(order[rows], order[others]) & (nodes[rows][:, None] != nodes[others][None, :])
            links[rows] += linked @ weights[others]
            if not one_side or a != b:
                links[others] += weights[rows] @ linked
            hit = linked.any(axis=1)
            for i in np.flatnonzero(hit):
                for j in others[linked[i]]:
                    x, y = _find(parent, rows[i]), _find(parent, j)
                    if x != y:
                        parent[max(x, y)] = min(x, y)
    roots = np.array([_find(parent, i) for i in range(len(nodes))], dtype=np.int64)
    low = np.full(len(nodes), np.iinfo(np.int64).max)
    np.minimum.at(low, roots, nodes)
    seen = links > 0
    return {"node": nodes[seen], "links": links[seen], "low": low[roots][seen]}


def group_links(members: DataFrame, keys: list[str], test: LinkTest, block: int = 1024) -> DataFrame:
    """(node, links, low): links of each node within groups of equal ``keys``, and their connections.

    ``members`` has the key columns, node (long), weight (long) and payload
    (binary); a pair of rows is linked where ``test`` says so.  links sums the
    weights of linked nodes; low is a node that is connected with it, so rows
    (node, low) span every connection.  Nodes without links have no row.

    A group of n rows is dealt into about sqrt(n) / 2.5 stripes, and each pair
    of stripes becomes one cell of its own: tasks get cells of a few sqrt(n)
    rows, and no pair of rows leaves a cell.
    """
    sizes = members.groupBy(*keys).agg(F.count("*").alias("rows_here")).where("rows_here > 1") \
        .withColumn("stripes", F.when(F.col("rows_here") <= 128, 1).otherwise(F.ceil(F.sqrt("rows_here") / 2.5)).cast("int"))
    striped = members.join(sizes, keys) \
        .withColumn("stripe", F.pmod(F.xxhash64("node"), F.col("stripes")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
    cells = striped.select(*keys, F.least("stripe", "other").alias("cell_a"), F.greatest("stripe", "other").alias("cell_b"),
                           (F.col("stripe") > F.col("other")).cast("int").alias("side"), "node", "weight", "payload")
    cell = [*keys, "cell_a", "cell_b"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in _cells(batches, cell):
            payloads = rows["payload"].to_pylist()
            pick = lambda at: [payloads[i] for i in at]
            found = _cell_result(rows["node"].to_numpy(), rows["weight"].to_numpy(), rows["side"].to_numpy(),
                                 lambda a, b, key=key: test(key, pick(a), pick(b)), block)
            if len(found["node"]):
                yield pa.RecordBatch.from_pydict(found)

    dealt = cells.repartition(*cell).sortWithinPartitions(*cell)
    return dealt.mapInArrow(compare, RESULT).groupBy("node", "low").agg(F.sum("links").alias("links"))


def _cells(batches: Iterator[pa.RecordBatch], cell: list[str]) -> Iterator[tuple[dict, pa.Table]]:
    """Rows of each cell; a cell's rows follow each other but may span batches."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = [table[c].to_numpy() for c in cell]
        change = np.zeros(len(table), bool)
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:]):
            part = table.slice(a, b - a)
            if held and any(held[-1][c][0] != part[c][0] for c in cell):
                yield _joined(held, cell)
                held = []
            held.append(part)
    if held:
        yield _joined(held, cell)


def _joined(parts: list[pa.Table], cell: list[str]) -> tuple[dict, pa.Table]:
    rows = pa.concat_tables(parts)
    return {c: rows[c][0].as_py() for c in cell}, rows.combine_chunks()
