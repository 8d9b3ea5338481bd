"""Rounds of the customer clustering read packed blocks and find what plain arithmetic finds."""

import numpy as np

from orderlens.operators.clustering import lloyd


def test_rounds_read_blocks_instead_of_rows(spark, monkeypatch):
    points = np.random.default_rng(3).normal(size=(3000, 2))
    df = spark.createDataFrame(points.tolist(), "a double, b double").repartition(4)
    start = {1: (-1.0, 0.0), 2: (1.0, 0.0), 3: (0.0, 1.0), 4: (90.0, 90.0)}
    kept, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda self, *level: kept.append(persist(self, *level)) or kept[-1])
    found, rounds = lloyd(df, ["a", "b"], start)
    assert kept[0].count() <= 4

    centres, before = np.array(list(start.values())), None
    for expected in range(1, 301):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        if before is not None and (nearest == before).all():
            break
        centres = np.array([points[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        before = nearest
    assert rounds == expected
    np.testing.assert_allclose(np.array([found[i] for i in start]), centres, atol=1e-9)
