"""Declared schemas of the marketplace export.

Names follow the export's column names.  Order date columns arrive as raw text
and are typed by ``sources.orders``; every other timestamp is a timestamp
without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)
DEC10 = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_lines": _struct(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "buyers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S)),
    "shop_sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    "seller_logins": _struct(("login_id", S), ("seller_id", S), ("load_pos", L)),
    "catalog_products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I),
        ("product_weight_g", DEC10), ("product_length_cm", DEC10),
        ("product_height_cm", DEC10), ("product_width_cm", DEC10)),
    "category_names": _struct(("product_category_name", S), ("product_category_name_english", S)),
    "category_ko": _struct(("product_category_name", S), ("name_ko", S)),
    "zip_points": _struct(
        ("geolocation_zip_code_prefix", I), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS),
        ("review_answer_timestamp", TS)),
    "order_payments": _struct(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", DEC10)),
}

# Primary keys of the stored tables (parts joined by '|' when reported).
PRIMARY_KEYS: dict[str, list[str]] = {
    "buyers": ["customer_id"],
    "shop_sellers": ["seller_id"],
    "shop_orders": ["order_id"],
    "catalog_products": ["product_id"],
    "order_lines": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "category_names": ["product_category_name"],
}

# Declared references child.column -> parent.column.
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("shop_orders", "customer_id", "buyers", "customer_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "catalog_products", "product_id"),
    ("order_lines", "seller_id", "shop_sellers", "seller_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("buyers", "customer_zip_code_prefix", "zip_points", "geolocation_zip_code_prefix"),
    ("shop_sellers", "seller_zip_code_prefix", "zip_points", "geolocation_zip_code_prefix"),
]

# Columns the relational schema declares NOT NULL.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "buyers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix",
               "customer_city", "customer_state"],
    "shop_orders": ["order_id", "order_status", "order_purchase_timestamp"],
    "order_payments": ["order_id", "payment_sequential", "payment_type",
                       "payment_installments", "payment_value"],
    "catalog_products": ["product_id", "product_category_name"],
    "order_reviews": ["review_id", "order_id", "review_score", "review_creation_date"],
    "order_lines": ["order_id", "order_item_id", "product_id", "seller_id", "price",
                    "freight_value"],
    "zip_points": ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"],
    "shop_sellers": ["seller_id"],
}
