"""Standard scaling and k-means on the customer table.

Lloyd's algorithm runs as one single-stage job per round over the cached
feature table.  Centroids are model parameters (k x d numbers) shipped with the
round's task closure; no per-customer data leaves the executors.  Each round
also counts the customers whose nearest centroid changed, which gives the exact
"no assignment changed" stop without keeping earlier assignments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 300


def fit_standard_scaler(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Per column (mean, population standard deviation, 1 when it is 0 or undefined)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    params = {}
    for c in cols:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        sd = row[f"s_{c}"]
        params[c] = (float(mean), float(sd) if sd else 1.0)
    return params


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]],
                 names: dict[str, str] | None = None) -> DataFrame:
    """Add (x - mean) / sd for each fitted column, named by ``names`` (default: same name)."""
    names = names or {c: c for c in params}
    return df.withColumns({names[c]: (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)
                           for c, (mean, sd) in params.items()})


def _sq_dist(features: list[str], centre: list[Column]) -> Column:
    total = None
    for f, v in zip(features, centre):
        term = (F.col(f) - v) * (F.col(f) - v)
        total = term if total is None else total + term
    return total


def _nearest_of(features: list[str], centres: dict[int, list[Column]]) -> Column:
    ids = sorted(centres)
    dists = [_sq_dist(features, centres[i]) for i in ids]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in zip(ids, dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr


def nearest(features: list[str], centroids: dict[int, tuple[float, ...]]) -> Column:
    """Id of the centroid with least squared distance; ties go to the lower id."""
    return _nearest_of(features, {i: [F.lit(float(v)) for v in c] for i, c in centroids.items()})


def start_from_groups(df: DataFrame, features: list[str], group_col: str,
                      ids: list[int]) -> dict[int, tuple[float, ...]]:
    """Centroid of each group value in ``ids``; an absent group starts at the origin."""
    rows = (df.groupBy(group_col).agg(*[F.avg(f).alias(f) for f in features])
            .where(F.col(group_col).isin(ids)).collect())
    found = {int(r[group_col]): tuple(float(r[f]) for f in features) for r in rows}
    return {i: found.get(i, tuple(0.0 for _ in features)) for i in ids}


def _packed(features: list[str]):
    """Task function: each Arrow batch as one row with its features' values, column after column."""
    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"block": [pdf[features].to_numpy(dtype=np.float64).T.tobytes()]})
    return run


def _closest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Position of the nearest centre for each column of ``x``; ties go to the first."""
    best, assign = None, np.zeros(x.shape[1], dtype=np.int64)
    for i, centre in enumerate(centres):
        dist = sum((values - v) ** 2 for values, v in zip(x, centre))
        if best is None:
            best = dist
        else:
            assign[dist < best] = i
            best = np.minimum(best, dist)
    return assign


def _round_sums(current: np.ndarray, previous: np.ndarray | None):
    """Per-partition partial sums of one Lloyd round (runs inside the tasks)."""
    k, d = current.shape

    def run(batches):
        counts = np.zeros(k, dtype=np.int64)
        sums = np.zeros((k, d), dtype=np.float64)
        changed = 0
        for block in (b for pdf in batches for b in pdf["block"]):
            x = np.frombuffer(block, dtype=np.float64).reshape(d, -1)
            assign = _closest(x, current)
            counts += np.bincount(assign, minlength=k)
            sums += np.stack([np.bincount(assign, values, k) for values in x], axis=1)
            changed += x.shape[1] if previous is None else int((_closest(x, previous) != assign).sum())
        yield pd.DataFrame({"counts": [counts.tolist()], "sums": [sums.ravel().tolist()],
                            "changed": [changed]})

    return run


def lloyd(df: DataFrame, features: list[str], start: dict[int, tuple[float, ...]],
          max_rounds: int = MAX_ROUNDS) -> tuple[dict[int, tuple[float, ...]], int]:
    """Run Lloyd rounds until no assignment changes; returns (centroids, rounds).

    Each round is one stage: every partition reduces its customers to k counts,
    k x d sums and a changed-assignment count (numpy over Arrow batches); only
    these per-partition rows reach the driver, which adds them up.  Ties go to
    the lower centroid id (ids are kept in ascending order).  The returned
    centroids are those whose assignment equals the previous round's.
    """
    ids = sorted(start)
    # Packed once: a round then reads blocks of numbers instead of converting every customer's row again.
    data = df.select(*[F.col(f).cast("double") for f in features]).mapInPandas(_packed(features), "block binary").persist()
    schema = "counts array<bigint>, sums array<double>, changed bigint"
    try:
        previous = None
        current = np.array([start[i] for i in ids], dtype=np.float64)
        rounds = 0
        for rounds in range(1, max_rounds + 1):
            parts = data.mapInPandas(_round_sums(current, previous), schema).collect()
            counts = np.sum([np.array(r["counts"], dtype=np.int64) for r in parts], axis=0)
            sums = np.sum([np.array(r["sums"], dtype=np.float64) for r in parts], axis=0)
            moved = sum(int(r["changed"]) for r in parts)
            if previous is not None and moved == 0:
                break
            sums = sums.reshape(current.shape)
            nxt = current.copy()
            filled = counts > 0
            nxt[filled] = sums[filled] / counts[filled][:, None]
            previous, current = current, nxt
        return {i: tuple(float(v) for v in current[pos]) for pos, i in enumerate(ids)}, rounds
    finally:
        data.unpersist()


def number_by_mean(df: DataFrame, cluster_col: str, value_col: str,
                   ids: list[int]) -> dict[int, int]:
    """Map cluster id -> 0..k-1 by mean ``value_col`` of members descending; empty last, then id."""
    rows = df.groupBy(cluster_col).agg(F.avg(value_col).alias("_m")).collect()
    means = {int(r[cluster_col]): float(r["_m"]) for r in rows}
    order = sorted(ids, key=lambda i: (i not in means, -means.get(i, 0.0), i))
    return {cid: pos for pos, cid in enumerate(order)}


def wssse(df: DataFrame, features: list[str], cluster_col: str) -> float:
    """Within-cluster sum of squared distances to the members' mean."""
    means = df.groupBy(cluster_col).agg(*[F.avg(f).alias(f"_m_{f}") for f in features])
    joined = df.join(F.broadcast(means), cluster_col)
    sq = None
    for f in features:
        t = (F.col(f) - F.col(f"_m_{f}")) * (F.col(f) - F.col(f"_m_{f}"))
        sq = t if sq is None else sq + t
    return float(joined.agg(F.sum(sq)).first()[0] or 0.0)
