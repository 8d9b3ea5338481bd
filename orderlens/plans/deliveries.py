"""When orders still under way will probably arrive, learnt from those delivered so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import parse_delivery_time
from ..operators.boosting import fit_boosted_trees, with_prediction
from ..operators.ranking import rank_distributed
from ..session import checkpointed
from .base import load_wide

FEATURES = ["promised_days", "distance_km", "freight"]
#: With so few ranges the learner's table of cells stays small.
RANGES = 32
#: Delivery times scatter widely: leaves need many rows before they move a forecast.
LEARNER = {"trees": 100, "rate": 0.05, "shrink": 100, "least": 50, "ranges": RANGES}
CLOSED = ["canceled", "unavailable"]


def _distance_km() -> Column:
    """Great-circle distance between the seller's and the customer's postcode centroids."""
    lat, lng = (F.radians(F.col(f"customer_{c}") - F.col(f"seller_{c}")) / 2 for c in ("lat", "lng"))
    part = F.sin(lat) ** 2 + F.cos(F.radians("customer_lat")) * F.cos(F.radians("seller_lat")) * F.sin(lng) ** 2
    return 12742 * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def delivery_rows(wide: DataFrame) -> DataFrame:
    """One row per order with its delivery time in days, null while it is under way, and what was known when it was bought."""
    bought = F.col("order_purchase_timestamp")
    known = {"distance_km": F.max(_distance_km()), "freight": F.sum("freight_value").cast("double")}
    orders = wide.groupBy("order_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date", "order_delivered_customer_date") \
        .agg(*[F.coalesce(c, F.lit(-1.0)).alias(name) for name, c in known.items()])
    seconds = F.timestamp_diff("SECOND", bought, parse_delivery_time(F.col("order_delivered_customer_date")))
    promised = F.datediff("order_estimated_delivery_date", bought)
    return orders.select("order_id", "order_status", "order_purchase_timestamp", "order_estimated_delivery_date", (seconds / 86400).alias("actual_days"),
                         F.coalesce(promised, F.lit(-1)).cast("double").alias("promised_days"), "distance_km", "freight")


def forecast_deliveries(orders: DataFrame) -> DataFrame:
    """Predicted delivery time of open orders, and of the latest fifth of delivered ones from those before them, as a test."""
    orders = checkpointed(orders)
    delivered = rank_distributed(orders.where("actual_days is not null"), ["order_purchase_timestamp", "order_id"], None, "place")
    delivered = checkpointed(delivered)
    count = delivered.count()
    is_test = F.col("place") > count - -(-count // 5)
    asked = [(delivered.where(~is_test), delivered.where(is_test).drop("place"), True),
             (delivered, orders.where(F.col("actual_days").isNull() & ~F.coalesce(F.col("order_status").isin(CLOSED), F.lit(False))), False)]
    found = [with_prediction(rows, FEATURES, fit_boosted_trees(train, FEATURES, "actual_days", **LEARNER).predict,
                             "predicted_days").withColumn("is_test", F.lit(test)) for train, rows, test in asked]
    arrival = F.expr("order_purchase_timestamp + make_dt_interval(0, 0, 0, cast(predicted_days * 86400 as decimal(18, 6)))")
    late = F.coalesce(F.to_date(arrival) > F.to_date("order_estimated_delivery_date"), F.lit(False))
    return found[0].unionByName(found[1]).select("order_id", "is_test", "actual_days", "predicted_days", late.alias("predicted_late"))


def open_order_delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from purchase to delivery that each open order will probably take, and whether that is later than promised."""
    return forecast_deliveries(delivery_rows(load_wide(spark, data_dir)))
