"""Exact 1..n ranks over a whole table and equal-rank buckets.

A window without ``partitionBy`` would move every row into one task, so the rank
is computed in all partitions, at every size:

1. range-partition by (value, key) and sort inside partitions;
2. checkpoint (reliable storage), so partition contents and order are fixed
   even if executors are lost and tasks rerun;
3. position inside a partition from ``monotonically_increasing_id`` (partition
   index in the high bits, row position in the low bits);
4. per-partition row counts -> prefix sums (one row per partition, so the
   broadcast is bounded by the partition count)
   -> rank = rows of all earlier partitions + position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import bucket_of
from ..session import work_dir


def _order_cols(values: list[str], key: str | None) -> list[Column]:
    tail = [F.col(key).asc()] if key else []
    return [F.col(c).asc_nulls_first() for c in values] + tail


def rank_distributed(df: DataFrame, values: list[str], key: str | None, out: str,
                     partitions: int | None = None) -> DataFrame:
    """Rank 1..n by ``values`` ascending, ties by ``key`` ascending.

    Without ``key``, rows equal in all ``values`` get consecutive ranks in any order.
    """
    spark = df.sparkSession
    work_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order_cols(values, key)
    ranged = (df.repartitionByRange(parts, *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    pos = F.monotonically_increasing_id()
    with_pos = ranged.select("*", F.spark_partition_id().alias("_part"),
                             (pos - F.shiftleft(F.spark_partition_id().cast("long"), 33))
                             .alias("_pos"))
    counts = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("_rows")).alias("_offset"))
    return (with_pos.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
            .drop("_part", "_pos", "_offset"))


def equal_rank_scores(df: DataFrame, measures: dict[str, str], key: str, n: int,
                      reverse: tuple[str, ...] = (), buckets: int = 5) -> DataFrame:
    """Add one bucket score per measure: ``measures`` maps value column -> score column.

    Scores in ``reverse`` are flipped (buckets + 1 - bucket).
    """
    out = df
    for value, score in measures.items():
        rank_col = f"_rank_{value}"
        out = rank_distributed(out, [value], key, rank_col)
        bucket = bucket_of(F.col(rank_col), n, buckets)
        if score in reverse:
            bucket = F.lit(buckets + 1) - bucket
        out = out.withColumn(score, bucket.cast("int")).drop(rank_col)
    return out


def key_cuts(df: DataFrame, key: str, groups: dict[tuple, tuple[Column, int]], tolerance: int) -> dict[tuple, str]:
    """For each group (condition, wanted number of rows) a text up to which about that many of its keys lie.

    A text compares with equally long beginnings of keys.  It grows by two
    characters a round until the keys that begin with it are ``tolerance`` or
    fewer, however long the beginnings are that keys share; each round counts
    for all groups in one pass and returns one row per next two characters.
    """
    open_, found, at = {g: ("", wanted) for g, (_, wanted) in groups.items()}, {}, 1
    while open_:
        order = list(open_)
        step = F.substring(key, at, 2).alias("step")
        inside = [F.when(groups[g][0] & F.col(key).startswith(open_[g][0]), F.struct(F.lit(i).alias("g"), step))
                  for i, g in enumerate(order)]
        rows = df.select(F.inline(F.array_compact(F.array(*inside)))).groupBy("g", "step").count().collect()
        for i, g in enumerate(order):
            begin, wanted = open_.pop(g)
            for _, step, count in sorted(tuple(r) for r in rows if r["g"] == i):
                if wanted <= count:
                    if count <= tolerance or wanted == count or not step:
                        found[g] = begin + step
                    else:
                        open_[g] = (begin + step, wanted)
                    break
                wanted -= count
        at += 2
    return found


def approx_equal_rank_scores(df: DataFrame, measures: dict[str, str], key: str,
                             reverse: tuple[str, ...] = (), buckets: int = 5,
                             accuracy: int = 10000) -> DataFrame:
    """Equal-rank bucket scores from approximate cut points, without a global sort.

    For every measure and boundary k the exact rule puts the first
    floor(1 + k (n - 1) / buckets) ranks (by value, then key) at or below k.  The
    approximation takes the cut value from a quantile sketch, counts exactly how
    many rows lie below and at it, and when the boundary falls inside that tie
    group cuts the group again by the beginnings of its keys, to a ten-thousandth
    of all rows.  Every aggregation pass returns a few numbers.
    """
    n = df.count()
    fracs = [k / buckets for k in range(1, buckets)]
    if n == 0:
        return df.withColumns({s: F.lit(None).cast("int") for s in measures.values()})
    cut_row = df.agg(*[F.percentile_approx(F.col(m).cast("double"), fracs, accuracy).alias(m)
                       for m in measures]).first()
    cuts = {m: [float(v) for v in cut_row[m]] for m in measures}
    count_row = df.agg(*[F.count_if(F.col(m).cast("double") < F.lit(v)).alias(f"{m}_lt{k}")
                         for m in measures for k, v in enumerate(cuts[m])],
                       *[F.count_if(F.col(m).cast("double") == F.lit(v)).alias(f"{m}_eq{k}")
                         for m in measures for k, v in enumerate(cuts[m])]).first()
    splits = {}
    for m in measures:
        for k, v in enumerate(cuts[m]):
            below, ties = count_row[f"{m}_lt{k}"], count_row[f"{m}_eq{k}"]
            keep = math.floor(1 + (k + 1) * (n - 1) / buckets)
            if ties and below < keep < below + ties:
                splits[(m, k)] = (F.col(m).cast("double") == F.lit(v), keep - below)
    ends = key_cuts(df, key, splits, max(1, n // 10_000))
    out = df
    for m, score in measures.items():
        value = F.col(m).cast("double")
        above = F.lit(0)
        for k, v in enumerate(cuts[m]):
            below, ties = count_row[f"{m}_lt{k}"], count_row[f"{m}_eq{k}"]
            keep = math.floor(1 + (k + 1) * (n - 1) / buckets)
            if (m, k) in ends:
                end = ends[(m, k)]
                is_above = (value > v) | ((value == v) & (F.substring(key, 1, len(end)) > F.lit(end)))
            elif ties and keep <= below:
                is_above = value >= v
            else:
                is_above = value > v
            above = above + is_above.cast("int")
        bucket = above + 1
        if score in reverse:
            bucket = F.lit(buckets + 1) - bucket
        out = out.withColumn(score, bucket.cast("int"))
    return out
