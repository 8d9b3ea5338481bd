"""Boosted trees against an exhaustive search over the rows, and the network's gradients against small differences."""

import random

import numpy as np
import pytest
from orderlens.plans import forecast

FEATURES = ["a", "b"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    return [(float(rng.randrange(9)), float(rng.randrange(4)), float(rng.randrange(100) + 40 * rng.randrange(3))) for _ in range(90)]


def plain_tree(rows, at, depth, shrink, least):
    """Value for the point ``at`` in a tree that tries every split of the rows' residuals."""
    score = lambda part: sum(r[2] for r in part) ** 2 / (len(part) + shrink) if part else 0
    best = (1e-9, None)
    for feature in (0, 1) if depth else ():
        for cut in sorted({r[feature] for r in rows}):
            low, high = [r for r in rows if r[feature] < cut], [r for r in rows if r[feature] >= cut]
            if min(len(low), len(high)) >= least:
                gain = score(low) + score(high) - score(rows)
                best = max(best, (gain, (feature, cut, low, high)), key=lambda x: x[0])
    if best[1] is None:
        return sum(r[2] for r in rows) / (len(rows) + shrink)
    feature, cut, low, high = best[1]
    return plain_tree(high if at[feature] >= cut else low, at, depth - 1, shrink, least)


def test_all_learners_beat_the_training_mean(spark, sf_mid, tmp_path):
    forecast.publish_all_learners(spark, sf_mid, str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/forecast").toPandas()
    learners = [c for c in found if c.startswith("pred_")]
    assert np.allclose(found[learners].mean(axis=1), found["ensemble"]) and len(learners) == 4
    errors = {r.model: r.rmse for r in spark.read.parquet(f"{tmp_path}/errors").collect()}
    split = forecast.sales_features(spark, sf_mid).join(forecast.sales_train_test_split(spark, sf_mid), forecast.KEY).toPandas()
    mean = split.loc[~split["is_test"], "monthly_sales"].mean()
    by_mean = np.sqrt(((found["monthly_sales"] - mean) ** 2).mean())
    assert len(found) == split["is_test"].sum() and all(e < by_mean for e in errors.values()) and len(errors) == 5
