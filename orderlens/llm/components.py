"""Connected components of an edge table, for ids of any orderable type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import checkpointed


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """For links (node, other): every ``other`` beside the smallest one that ``node`` sees.

    The smallest is found by an aggregation and joined back, so a node with
    very many links is combined early and its join partition can be split.
    """
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(smallest, "node")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, root) for every node of an edge; root is the smallest id that links reach.

    Alternates between hanging each node's larger neighbours and its smaller
    ones on the smallest neighbour, which ends in one star for each component
    after a number of rounds that grows with the logarithm of the input.
    Edges with a null end and loops are ignored.
    """
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")) \
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other"))).distinct()
    edges, before = checkpointed(edges), None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _hang_on_smallest(both).where(F.col("other") > F.col("node")) \
            .select(F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        smaller = _hang_on_smallest(larger)
        edges = smaller.where(F.col("other") != F.col("low")).select(F.col("other").alias("node"), F.col("low").alias("other")) \
            .union(smaller.select("node", F.col("low").alias("other"))).distinct()
        edges = checkpointed(edges)
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("root")).distinct()
    return edges.select("node", F.col("other").alias("root")).union(roots)
