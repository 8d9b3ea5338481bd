"""A smooth surface through scattered points, read at the nodes of a regular grid.

The surface is made of cubic patches over the Delaunay triangles of the points.
Only triangles that hold a node are needed, and their number is bounded by the
grid, so they are searched without triangulating all points:

* Every node starts in one huge triangle of three artificial corners.
* In each round every task offers, for each node, its point that lies deepest
  in the circle around the node's triangle.  The deepest of all replaces a
  corner, such that the triangle still holds the node.
* A triangle with no point in its circle is a Delaunay triangle.  A node whose
  triangle can't get rid of its artificial corners lies outside the points.

Tasks read only their own points and return one row for each open node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

#: A triangle around the unit square, in which all points and nodes lie.
OUTER = np.array([[-4.0, -4.0, 0.0], [9.0, -4.0, 0.0], [-4.0, 9.0, 0.0]])
#: Nodes are searched a hair aside, so that none lies on an edge between two triangles.
ASIDE = np.array([3.1e-11, 1.7e-11])
#: Values held at once by a task for some points and all nodes or corners.
BLOCK_VALUES = 2_000_000


def _shares(corners: np.ndarray) -> np.ndarray:
    """For each triangle the matrix that turns (x, y, 1) into the shares of its three corners."""
    return np.linalg.inv(np.concatenate([corners[:, :, :2], np.ones((len(corners), 3, 1))], axis=2).transpose(0, 2, 1))


def _depth_terms(corners: np.ndarray, outer: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Terms of x, y, 1 and x² + y² in a point's depth.

    With artificial corners it is their share of the point, otherwise how far
    the point lies in the circle through the corners.
    """
    real = ~outer.any(axis=1)
    at_corner = np.where(real[:, None], (corners[:, :, :2] ** 2).sum(axis=2), outer)
    return np.concatenate([np.einsum("nc,ncx->nx", at_corner, shares), -real[:, None].astype(float)], axis=1)


def _xyz(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy() for c in ("x", "y", "z")], axis=1)


def _deepest(terms: np.ndarray):
    """Of a task's points the deepest one for each row of ``terms``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, point = np.full(len(terms), -np.inf), np.zeros((len(terms), 3))
        step = max(1, BLOCK_VALUES // len(terms))
        for batch in batches:
            rows = _xyz(batch)
            for low in range(0, len(rows), step):
                some = rows[low:low + step]
                depth = np.column_stack([some[:, :2], np.ones(len(some)), (some[:, :2] ** 2).sum(axis=1)]) @ terms.T
                top = depth.argmax(axis=0)
                depth = depth[top, np.arange(len(terms))]
                better = depth > best
                best[better], point[better] = depth[better], some[top[better]]
        found = np.flatnonzero(best > -np.inf)
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (found, best[found], *point[found].T)], names=["node", "depth", "x", "y", "z"])
    return run


def enclosing_triangles(points: DataFrame, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(corners, inside): for each node the x, y and z of its Delaunay triangle's corners, and whether it has one.

    ``points`` (x, y, z doubles) and ``nodes`` lie in the unit square.  Of four
    or more points on one circle any split into triangles may be used.
    """
    corners, outer = np.repeat(OUTER[None], len(nodes), axis=0), np.ones((len(nodes), 3), bool)
    open_nodes, aside = np.arange(len(nodes)), np.column_stack([nodes + ASIDE, np.ones(len(nodes))])
    while len(open_nodes):
        shares = _shares(corners[open_nodes])
        terms = _depth_terms(corners[open_nodes], outer[open_nodes], shares)
        found = points.mapInArrow(_deepest(terms), "node long, depth double, x double, y double, z double") \
            .groupBy("node").agg(F.max(F.struct("depth", "x", "y", "z")).alias("top")).select("node", "top.*").toArrow()
        at, depth = found["node"].to_numpy(), found["depth"].to_numpy()
        entering = np.stack([found[c].to_numpy() for c in ("x", "y", "z")], axis=1)
        known = (corners[open_nodes[at]] == entering[:, None]).all(axis=2).any(axis=1)
        better = (depth > 1e-13 * (1 + np.abs(terms[at]).sum(axis=1))) & ~known
        at, entering = at[better], entering[better]
        of_node = np.einsum("ncx,nx->nc", shares[at], aside[open_nodes[at]])
        of_point = np.einsum("ncx,nx->nc", shares[at], np.column_stack([entering[:, :2], np.ones(len(at))]))
        leaving = np.where(of_point > 1e-14, of_node / np.where(of_point > 1e-14, of_point, 1), np.inf).argmin(axis=1)
        open_nodes = open_nodes[at]
        corners[open_nodes, leaving], outer[open_nodes, leaving] = entering, False
    return corners, ~outer.any(axis=1)


def _slope_sums(corners: np.ndarray):
    """For each corner, sums over a task's points for the plane through the corner that fits near points best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, step = np.zeros((5, len(corners))), max(1, BLOCK_VALUES // len(corners))
        for batch in batches:
            rows = _xyz(batch)
            for low in range(0, len(rows), step):
                dx, dy, dz = (rows[low:low + step, None] - corners[None]).transpose(2, 0, 1)
                square = dx**2 + dy**2
                weight = np.where(square > 0, square, np.inf) ** -2.5
                sums += [(weight * a * b).sum(axis=0) for a, b in ((dx, dx), (dx, dy), (dy, dy), (dx, dz), (dy, dz))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(corners))), *map(pa.array, sums)], names=["corner", "xx", "xy", "yy", "xz", "yz"])
    return run


def slopes(points: DataFrame, corners: np.ndarray) -> np.ndarray:
    """Slopes in x and y of the surface at each of ``corners`` (x, y, z); near points count most."""
    names = ["xx", "xy", "yy", "xz", "yz"]
    sums = points.mapInArrow(_slope_sums(corners), "corner long, " + ", ".join(f"{n} double" for n in names)) \
        .groupBy("corner").agg(*(F.sum(n).alias(n) for n in names)).orderBy("corner").toArrow()
    xx, xy, yy, xz, yz = (sums[n].to_numpy() for n in names)
    left = np.stack([xx, xy, xy, yy], axis=1).reshape(-1, 2, 2)
    return (np.linalg.pinv(left, rcond=1e-12, hermitian=True) @ np.stack([xz, yz], axis=1)[:, :, None])[:, :, 0]


def patch_heights(corners: np.ndarray, slope: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Heights at ``nodes`` of smooth patches over triangles with given heights and slopes at their corners.

    A patch is the Clough-Tocher element: three cubics that meet at the
    triangle's centre.  The slope across an edge changes linearly along it, so
    neighbouring patches have the same slopes where they touch.
    """
    place, height = corners[:, :, :2], corners[:, :, 2]
    centre = place.mean(axis=1)
    toward = lambda i, target: height[:, i] + ((target - place[:, i]) * slope[:, i]).sum(axis=1) / 3
    inner = [toward(i, centre) for i in range(3)]

    def across(i: int, j: int) -> np.ndarray:
        """Control value in the middle of the part between corners i, j and the centre."""
        edge = place[:, j] - place[:, i]
        t = ((centre - place[:, i]) * edge).sum(axis=1) / (edge**2).sum(axis=1)  # foot of the centre on the edge
        near_i, near_j = toward(i, place[:, j]), toward(j, place[:, i])
        start = inner[i] - (1 - t) * height[:, i] - t * near_i
        end = inner[j] - (1 - t) * near_j - t * height[:, j]
        return (start + end) / 2 + (1 - t) * near_i + t * near_j

    middle = {(i, j): across(i, j) for i, j in ((0, 1), (1, 2), (0, 2))}
    between = lambda i, j: middle[min(i, j), max(i, j)]
    deep = [(inner[i] + between(i, (i + 1) % 3) + between(i, (i + 2) % 3)) / 3 for i in range(3)]
    top = sum(deep) / 3
    share = np.einsum("ncx,nx->nc", _shares(corners), np.column_stack([nodes, np.ones(len(nodes))]))
    result, part = np.zeros(len(nodes)), share.argmin(axis=1)
    for k in range(3):
        i, j = (k + 1) % 3, (k + 2) % 3
        a, b, c = share[:, i] - share[:, k], share[:, j] - share[:, k], 3 * share[:, k]
        value = a**3 * height[:, i] + b**3 * height[:, j] + c**3 * top \
            + 3 * (a**2 * b * toward(i, place[:, j]) + a * b**2 * toward(j, place[:, i]) + a**2 * c * inner[i] + b**2 * c * inner[j]
                   + a * c**2 * deep[i] + b * c**2 * deep[j]) + 6 * a * b * c * between(i, j)
        result = np.where(part == k, value, result)
    return result


def smooth_surface(points: DataFrame, grid: int = 100) -> DataFrame:
    """(i, j, x, y, z) for grid x grid nodes over the extent of ``points`` (x, y, z), which have different places.

    The surface passes through every point and has continuous slopes; heights
    on a plane give that plane.  z is null outside the points' convex hull, and
    everywhere if all points lie on one line.  Without points x and y are null too.
    """
    i, j = (v.ravel() for v in np.meshgrid(np.arange(grid), np.arange(grid), indexing="ij"))
    low_x, high_x, low_y, high_y, low_z, xx, yy, xy, xz, yz = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.avg("z"), F.var_pop("x"), F.var_pop("y"),
        F.covar_pop("x", "y"), F.covar_pop("x", "z"), F.covar_pop("y", "z")).first()
    schema = "i int, j int, x double, y double, z double"
    nodes, z = np.full((grid * grid, 2), np.nan), np.full(grid * grid, np.nan)
    if low_x is not None:
        low, extent = np.array([low_x, low_y]), np.array([high_x - low_x, high_y - low_y])
        nodes = low + np.column_stack([i, j]) / (grid - 1) * extent
        size = extent.max() or 1.0
        # Heights are taken from the plane that fits all points, so that points on a plane give it without rounding errors.
        tilt = np.linalg.pinv([[xx, xy], [xy, yy]], hermitian=True) @ [xz, yz]
        plane = lambda x, y: low_z + tilt[0] * (x - low[0]) + tilt[1] * (y - low[1])
        scaled = checkpointed(points.select(((F.col("x") - low_x) / size).alias("x"), ((F.col("y") - low_y) / size).alias("y"),
                               (F.col("z") - plane(F.col("x"), F.col("y"))).alias("z")))
        places = (nodes - low) / size
        corners, inside = enclosing_triangles(scaled, places)
        if inside.any():
            own, which = np.unique(corners[inside].reshape(-1, 3), axis=0, return_inverse=True)
            slope = slopes(scaled, own)[which.reshape(-1)].reshape(-1, 3, 2)
            z[inside] = patch_heights(corners[inside], slope, places[inside]) + plane(*nodes[inside].T)
    columns = [pa.array(i, pa.int32()), pa.array(j, pa.int32()), *(pa.array(v, from_pandas=True) for v in (*nodes.T, z))]
    return points.sparkSession.createDataFrame(pa.Table.from_arrays(columns, names=["i", "j", "x", "y", "z"]), schema)
