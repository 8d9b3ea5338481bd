"""The smooth surface uses Delaunay triangles, passes through its points and has no kinks."""

from itertools import combinations

import numpy as np
import pytest

from orderlens.operators.smooth_surface import enclosing_triangles, patch_heights, slopes, smooth_surface
from orderlens.plans.landscape import landscape_cubic_surface, smooth_heights

XYZ = "x double, y double, z double"


def random_points(count: int, seed: int = 4) -> np.ndarray:
    return np.random.default_rng(seed).random((count, 3))


def table(spark, points):
    return spark.createDataFrame([tuple(map(float, p)) for p in points], XYZ)


def delaunay(points: np.ndarray) -> list[np.ndarray]:
    """All triangles with no other point in their circle, by trying every one."""
    found = []
    for corners in combinations(range(len(points)), 3):
        a, b, c = points[list(corners), :2]
        centre = np.linalg.solve(2 * np.array([b - a, c - a]), [b @ b - a @ a, c @ c - a @ a])
        others = np.delete(points[:, :2], corners, axis=0)
        if (np.linalg.norm(others - centre, axis=1) > np.linalg.norm(a - centre)).all():
            found.append(points[list(corners)])
    return found


def shares(corners: np.ndarray, node: np.ndarray) -> np.ndarray:
    return np.linalg.solve(np.vstack([corners[:, :2].T, np.ones(3)]), [*node, 1])


def test_triangles_equal_brute_force(spark):
    points, nodes = random_points(25), random_points(400, seed=5)[:, :2]
    corners, inside = enclosing_triangles(table(spark, points).repartition(3), nodes)
    triangles = delaunay(points)
    for node, got, found in zip(nodes, corners, inside):
        holding = [t for t in triangles if shares(t, node).min() >= 0]
        assert found == bool(holding)
        if found:
            assert sorted(map(tuple, got)) == sorted(map(tuple, holding[0]))


def test_slopes_are_continuous_across_edges(spark):
    points = random_points(30)
    data, step = table(spark, points), 1e-8
    triangles = delaunay(points)
    slope = {tuple(p): s for p, s in zip(points, slopes(data, points))}
    edges = {}
    for t in triangles:
        for pair in combinations(sorted(map(tuple, t)), 2):
            edges.setdefault(pair, []).append(t)
    shared = [(pair, sides) for pair, sides in edges.items() if len(sides) == 2]
    assert len(shared) > 20
    for (a, b), sides in shared:
        for part in (0.2, 0.5, 0.7):
            on_edge = np.array(a[:2]) * (1 - part) + np.array(b[:2]) * part
            around = on_edge + step * np.array([[1, 0], [-1, 0], [0, 1], [0, -1]])
            one, two = (patch_heights(np.repeat(t[None], 4, axis=0), np.repeat([[slope[tuple(p)] for p in t]], 4, axis=0), around) for t in sides)
            assert one == pytest.approx(two, abs=1e-6)
            assert (one[::2] - one[1::2]) / 2 / step == pytest.approx((two[::2] - two[1::2]) / 2 / step, abs=1e-3)


def test_plane_gives_the_plane_and_points_are_met(spark):
    points = random_points(200) * [30, 2, 1] - [5, 0, 0]
    points[:, 2] = 3 - 2 * points[:, 0] + 7 * points[:, 1]
    got = smooth_surface(table(spark, points), grid=20).toPandas()
    inside = got.dropna()
    assert len(got) == 400 and len(inside) > 250
    assert np.allclose(inside["z"], 3 - 2 * inside["x"] + 7 * inside["y"], rtol=0, atol=1e-9)
    lattice = np.array([(i, j, (3 * i + 5 * j * j) % 7) for i in range(5) for j in range(5)], float)  # every node is a point
    got = smooth_surface(table(spark, lattice), grid=5).toPandas().dropna()
    assert len(got) >= 9 and all(abs(r.z - (3 * r.i + 5 * r.j**2) % 7) < 1e-6 for r in got.itertuples())


def test_points_on_a_line_one_point_and_none(spark):
    for points in ([(i, 2 * i, 1) for i in range(9)], [(i, 0, i) for i in range(4)], [(1, 1, 1)], []):
        got = smooth_surface(table(spark, points), grid=4).toPandas()
        assert len(got) == 16 and got["z"].isna().all() and got["x"].isna().all() == (not points)


def test_points_at_one_place_are_one(spark):
    rows = [(0, 0, 1), (0, 0, 3), (1, 0, 0), (0, 1, 0), (1, 1, 0)]
    got = smooth_heights(table(spark, rows)).toPandas()
    points = got[got["kind"] == "point"].sort_values("i")
    assert points[["i", "x", "y", "z"]].values.tolist() == [[0, 0, 0, 2], [1, 0, 1, 0], [2, 1, 0, 0], [3, 1, 1, 0]]


def test_stored_landscape(spark, sf_small):
    got = landscape_cubic_surface(spark, sf_small).toPandas()
    assert (got["kind"] == "node").sum() == 10_000
    assert 1000 < got[got["kind"] == "node"]["z"].notna().sum() < 10_000
