"""Delivery forecasts cover each open order once and follow what earlier deliveries depended on."""

import datetime as dt
import random

import numpy as np

from orderlens.plans.base import load_wide
from orderlens.plans.deliveries import delivery_rows, forecast_deliveries, open_order_delivery_forecast


def test_every_open_and_test_order_has_a_forecast(spark, sf_mid):
    found = open_order_delivery_forecast(spark, sf_mid).toPandas()
    orders = delivery_rows(load_wide(spark, sf_mid)).toPandas()
    delivered = orders.dropna(subset=["actual_days"]).sort_values(["order_purchase_timestamp", "order_id"])
    cut = len(delivered) - -(-len(delivered) // 5)
    test = found[found["is_test"]]
    assert set(test["order_id"]) == set(delivered["order_id"][cut:])
    still_open = orders["actual_days"].isna() & ~orders["order_status"].isin(["canceled", "unavailable"])
    assert sorted(found.loc[~found["is_test"], "order_id"]) == sorted(orders.loc[still_open, "order_id"])
    error = lambda guess: np.sqrt(((test["actual_days"] - guess) ** 2).mean())
    assert np.isfinite(found["predicted_days"]).all()
    assert error(test["predicted_days"]) <= 1.01 * error(delivered["actual_days"][:cut].mean())


def test_forecast_follows_the_distance(spark, sf_small):
    rng, schema = random.Random(8), delivery_rows(load_wide(spark, sf_small)).schema
    start = dt.datetime(2018, 1, 1)
    rows = []  # made-up orders that take a day per 100 km, a tenth of them still under way
    for i in range(1500):
        km = rng.uniform(0, 2000)
        bought = start + dt.timedelta(hours=i)
        rows.append((f"o{i}", "shipped", bought, bought + dt.timedelta(days=10), None if i % 10 == 0 else km / 100 + rng.random(), 10.0, km, 5.0))
    found = {r.order_id: r for r in forecast_deliveries(spark.createDataFrame(rows, schema)).collect()}
    expected = {r[0]: r[6] / 100 + 0.5 for r in rows}
    assert sum(r.is_test for r in found.values()) == 270 and len(found) == 420
    assert np.mean([abs(r.predicted_days - expected[i]) for i, r in found.items()]) < 1.5
    assert all(r.predicted_late == (expected[i] > 10) for i, r in found.items() if not 6 < expected[i] < 15)


def test_no_orders(spark, sf_small):
    assert forecast_deliveries(delivery_rows(load_wide(spark, sf_small)).limit(0)).count() == 0
