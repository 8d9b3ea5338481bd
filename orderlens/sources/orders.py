"""Typed orders: date texts parsed, missing-value spellings nulled, bad dates quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import LOAD_NULL_TOKENS, MISSING_VALUE_TOKENS, null_if_token, parse_timestamp

TIMESTAMP_COLUMNS = ["order_purchase_timestamp", "order_approved_at",
                     "order_delivered_carrier_date", "order_estimated_delivery_date"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]


def normalise_null_tokens(orders: DataFrame, tokens: list[str] = MISSING_VALUE_TOKENS) -> DataFrame:
    """Every text column: a missing-value spelling becomes null; nothing else changes."""
    cols = [null_if_token(F.col(f.name), tokens).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in orders.schema.fields]
    return orders.select(*cols)


def _cleaned(shop_orders: DataFrame) -> DataFrame:
    texts = {c: null_if_token(F.col(c), LOAD_NULL_TOKENS) for c in TIMESTAMP_COLUMNS}
    return shop_orders.select(
        "order_id", "customer_id", "order_status",
        *[texts[c].alias(f"{c}__text") for c in TIMESTAMP_COLUMNS],
        *[parse_timestamp(texts[c]).alias(c) for c in TIMESTAMP_COLUMNS],
        null_if_token(F.col("order_delivered_customer_date"), LOAD_NULL_TOKENS)
        .alias("order_delivered_customer_date"))


def typed_orders(shop_orders: DataFrame) -> DataFrame:
    """Orders whose purchase time is readable, with the four date columns typed.

    Unreadable dates in the other three columns become null here (and are listed
    by :func:`unreadable_dates`).
    """
    return (_cleaned(shop_orders)
            .where(F.col("order_purchase_timestamp").isNotNull())
            .select(*ORDER_COLUMNS))


def unreadable_dates(shop_orders: DataFrame) -> DataFrame:
    """Quarantine rows (order_id, column, text): date texts that are neither missing nor readable."""
    cleaned = _cleaned(shop_orders)
    bad = F.array(*[
        F.when(F.col(f"{c}__text").isNotNull() & F.col(c).isNull(),
               F.struct(F.lit(c).alias("column"), F.col(f"{c}__text").alias("text")))
        for c in TIMESTAMP_COLUMNS])
    return (cleaned
            .select("order_id", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("bad"))
            .select("order_id", "bad.column", "bad.text"))


def write_typed_orders(shop_orders: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Persist the typed orders and their quarantine as Parquet."""
    typed_orders(shop_orders).write.mode("overwrite").parquet(typed_path)
    unreadable_dates(shop_orders).write.mode("overwrite").parquet(quarantine_path)
