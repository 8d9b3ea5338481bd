"""Category landscape: vectors, cosine similarity, a 2-D layout and a height surface.

* Vectors are long form (id, feature, value): term weights plus standardised
  mean price and freight.
* Cosine similarity joins two vector tables on the feature.  The right one is
  the categories' (bounded by the reference table) and is broadcast, so sellers
  aren't shuffled by the few features that all of them share.  Position tables
  of the layout hold one row per category and are broadcast too.
* The category layout is metric MDS by SMACOF (Guttman transform) from a fixed
  circle start; each round is one stage whose tasks update their share of the
  points.  Sellers are then placed one by one against the fixed category
  layout (out-of-sample Guttman updates, vectorised per Arrow batch).
* The surface interpolates heights on a regular grid by inverse squared
  distance over the points within a fixed number of grid cells; every point
  feeds a bounded set of cells, so no grid x points product is formed.  Nodes
  without a point in reach use the means of whole blocks of cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


SMACOF_MAX_ROUNDS = 300
SMACOF_TOLERANCE = 1e-3
#: A seller's place is found once a round moves it by less than this; the number of rounds only guards against standstill.
SELLER_STEP = 1e-6
SELLER_MOST_ROUNDS = 5000
GRID = 100
RADIUS_CELLS = 10


def vector_norms(vectors: DataFrame, id_col: str) -> DataFrame:
    return vectors.groupBy(id_col).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_norm"))


def cosine_pairs(left: DataFrame, left_id: str, right: DataFrame, right_id: str) -> DataFrame:
    """(left_id, right_id, cosine) for pairs sharing a feature; zero vectors give 0.

    ``right`` must be small, like the vectors of categories: every task gets all of it.
    """
    r = F.broadcast(right.select(F.col(right_id).alias("_rid"), "feature", F.col("value").alias("_rv")))
    dots = (left.select(F.col(left_id).alias("_lid"), "feature", F.col("value").alias("_lv"))
            .join(r, "feature")
            .groupBy("_lid", "_rid").agg(F.sum(F.col("_lv") * F.col("_rv")).alias("_dot")))
    ln = vector_norms(left, left_id).withColumnRenamed(left_id, "_lid").withColumnRenamed("_norm", "_ln")
    rn = vector_norms(right, right_id).withColumnRenamed(right_id, "_rid").withColumnRenamed("_norm", "_rn")
    cos = F.when((F.col("_ln") == 0) | (F.col("_rn") == 0), F.lit(0.0)).otherwise(
        F.col("_dot") / (F.col("_ln") * F.col("_rn")))
    return (dots.join(ln, "_lid").join(F.broadcast(rn), "_rid")
            .select(F.col("_lid").alias(left_id), F.col("_rid").alias(right_id),
                    cos.alias("cosine")))


def _guttman_rows(x: np.ndarray):
    """Task function: new coordinates of the rows i it holds, from row-wise dissimilarities."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            i = pdf["i"].to_numpy()
            d = np.stack(pdf["d"].to_numpy())          # rows x n
            diff = x[i][:, None, :] - x[None, :, :]      # rows x n x 2
            r = np.sqrt((diff ** 2).sum(axis=2))
            ratio = np.where(r > 0, d / np.where(r > 0, r, 1.0), 0.0)
            new = (ratio[:, :, None] * diff).sum(axis=1) / x.shape[0]
            stress = ((r - d) ** 2).sum(axis=1) / 2.0
            yield pd.DataFrame({"i": i, "x": new[:, 0], "y": new[:, 1], "stress": stress})
    return run


def smacof_layout(dissim: DataFrame, id_col: str, other_col: str,
                  max_rounds: int = SMACOF_MAX_ROUNDS, tol: float = SMACOF_TOLERANCE) -> DataFrame:
    """2-D metric MDS of the items in a complete (id, other, dissimilarity) table.

    Start: item p of n (ids in ascending order) at (cos 2 pi p / n, sin 2 pi p / n).
    Stops when the stress falls by less than ``tol`` (relative) or after
    ``max_rounds`` rounds.  Returns (id, x, y).
    """
    spark = dissim.sparkSession
    ids = [r[0] for r in dissim.select(id_col).distinct().orderBy(id_col).collect()]
    n = len(ids)
    pos = spark.createDataFrame([(v, p) for p, v in enumerate(ids)], f"{id_col} string, _p int")
    pos_other = pos.withColumnRenamed(id_col, other_col).withColumnRenamed("_p", "_q")
    rows = (dissim.join(F.broadcast(pos), id_col).join(F.broadcast(pos_other), other_col)
            .groupBy("_p")
            .agg(F.array_sort(F.collect_list(F.struct("_q", "dissimilarity"))).alias("_d"))
            .select(F.col("_p").alias("i"),
                    F.transform("_d", lambda s: s["dissimilarity"].cast("double")).alias("d"))
            .persist())
    try:
        x = np.array([[math.cos(2 * math.pi * p / n), math.sin(2 * math.pi * p / n)]
                      for p in range(n)], dtype=np.float64)
        last = None
        for _ in range(max_rounds):
            out = rows.mapInPandas(_guttman_rows(x), "i int, x double, y double, stress double").collect()
            new = np.zeros_like(x)
            stress = 0.0
            for r in out:
                new[r["i"]] = (r["x"], r["y"])
                stress += r["stress"]
            x = new
            if last is not None and last > 0 and (last - stress) / last < tol:
                break
            last = stress
    finally:
        rows.unpersist()
    return spark.createDataFrame([(ids[p], float(x[p, 0]), float(x[p, 1])) for p in range(n)],
                                 f"{id_col} string, x double, y double")


def _place_points(centres: np.ndarray, step: float):
    """Task function: out-of-sample Guttman placement of each row's point, until it moves by less than ``step``."""
    n = centres.shape[0]

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            d = np.stack(pdf["d"].to_numpy())                        # b x n
            w = (2.0 - d) ** 2
            x = (w @ centres) / np.maximum(w.sum(axis=1, keepdims=True), 1e-12)
            moving = np.arange(len(x))
            for _ in range(SELLER_MOST_ROUNDS):
                diff = x[moving, None, :] - centres[None, :, :]      # moving x n x 2
                r = np.sqrt((diff ** 2).sum(axis=2))
                ratio = np.where(r > 0, d[moving] / np.where(r > 0, r, 1.0), 0.0)
                new = (centres[None, :, :] + ratio[:, :, None] * diff).sum(axis=1) / n
                far = np.abs(new - x[moving]).max(axis=1) >= step
                x[moving] = new
                moving = moving[far]
                if not len(moving):
                    break
            yield pd.DataFrame({"id": pdf["id"], "x": x[:, 0], "y": x[:, 1]})
    return run


def place_against_layout(dissim: DataFrame, id_col: str, layout: DataFrame, layout_id: str,
                         step: float = SELLER_STEP) -> DataFrame:
    """(id, x, y) of every item of (id, layout_id, dissimilarity) placed in a fixed layout."""
    fixed = layout.orderBy(layout_id).collect()
    names = [r[layout_id] for r in fixed]
    centres = np.array([[r["x"], r["y"]] for r in fixed], dtype=np.float64)
    order = dissim.sparkSession.createDataFrame([(v, p) for p, v in enumerate(names)],
                                                f"{layout_id} string, _q int")
    rows = (dissim.join(F.broadcast(order), layout_id)
            .groupBy(id_col)
            .agg(F.array_sort(F.collect_list(F.struct("_q", "dissimilarity"))).alias("_d"))
            .select(F.col(id_col).alias("id"),
                    F.transform("_d", lambda s: s["dissimilarity"].cast("double")).alias("d")))
    return (rows.mapInPandas(_place_points(centres, step), "id string, x double, y double")
            .withColumnRenamed("id", id_col))


def surface(points: DataFrame, grid: int = GRID, radius: int = RADIUS_CELLS) -> DataFrame:
    """Heights on a grid x grid lattice over the extent of (x, y, z) points.

    Inverse squared distance weighting over the points within ``radius`` cells
    of a node; a node on a point takes that point's height.  For a node with no
    point in reach, the points of each block of ``radius`` x ``radius`` cells
    count as their mean, so that at most (grid / radius + 1)**2 values are used.
    Columns: gx, gy (0-based), x, y, z.
    """
    ext = points.select(F.struct(F.min("x").alias("x0"), F.max("x").alias("x1"),
                                 F.min("y").alias("y0"), F.max("y").alias("y1"))).scalar()
    span_x = F.when(ext["x1"] > ext["x0"], ext["x1"] - ext["x0"]).otherwise(F.lit(1.0))
    span_y = F.when(ext["y1"] > ext["y0"], ext["y1"] - ext["y0"]).otherwise(F.lit(1.0))
    step_x, step_y = span_x / (grid - 1), span_y / (grid - 1)
    cx = F.round((F.col("x") - ext["x0"]) / step_x).cast("int")
    cy = F.round((F.col("y") - ext["y0"]) / step_y).cast("int")
    near = (points.select("x", "y", "z", cx.alias("_cx"), cy.alias("_cy"))
            .withColumn("gx", F.explode(F.sequence(F.greatest(F.lit(0), F.col("_cx") - radius),
                                                   F.least(F.lit(grid - 1), F.col("_cx") + radius))))
            .withColumn("gy", F.explode(F.sequence(F.greatest(F.lit(0), F.col("_cy") - radius),
                                                   F.least(F.lit(grid - 1), F.col("_cy") + radius)))))
    node_x = ext["x0"] + F.col("gx") * step_x
    node_y = ext["y0"] + F.col("gy") * step_y
    d2 = (F.col("x") - node_x) ** 2 + (F.col("y") - node_y) ** 2
    exact = d2 <= F.lit(1e-24)
    contrib = (near.select("gx", "gy", "z", d2.alias("_d2"), exact.alias("_exact"))
               .groupBy("gx", "gy")
               .agg(F.sum(F.when(~F.col("_exact"), F.col("z") / F.col("_d2"))).alias("_wz"),
                    F.sum(F.when(~F.col("_exact"), 1 / F.col("_d2"))).alias("_w"),
                    F.avg(F.when(F.col("_exact"), F.col("z"))).alias("_z0")))
    nodes = (points.sparkSession.range(grid).select(F.col("id").cast("int").alias("gx"))
             .withColumn("gy", F.explode(F.sequence(F.lit(0), F.lit(grid - 1)))))
    blocks = (points.where(F.col("z").isNotNull()).groupBy(F.floor(cx / radius), F.floor(cy / radius))
              .agg(F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z"), F.count(F.lit(1)).alias("n"))
              .agg(F.collect_list(F.struct("x", "y", "z", "n"))).scalar())
    weight = lambda b: b["n"] / ((b["x"] - F.col("x")) ** 2 + (b["y"] - F.col("y")) ** 2)
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    far = F.try_divide(total(F.transform("_blocks", lambda b: b["z"] * weight(b))), total(F.transform("_blocks", weight)))
    z = F.coalesce(F.col("_z0"), F.col("_wz") / F.col("_w"), F.when(F.col("_w").isNull(), far))
    return (nodes.join(contrib, ["gx", "gy"], "left")
            .withColumns({"x": node_x, "y": node_y, "_blocks": blocks})
            .select("gx", "gy", "x", "y", z.alias("z")))
