"""Shared inputs of the jobs: typed orders and the denormalised order-line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.denorm import wide_order_items
from ..sources.orders import typed_orders
from ..sources.tables import Tables
from ..session import checkpointed


def load_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_orders(Tables(spark, data_dir).shop_orders)


def load_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return wide_order_items(typed_orders(t.shop_orders), t.buyers, t.order_lines, t.shop_sellers,
                            t.catalog_products, t.category_names, t.zip_points)


def narrow(wide: DataFrame, *cols: str) -> DataFrame:
    """The wide table's ``cols`` only, checkpointed once for jobs that read it many times.

    Every later pass reads these few columns from the checkpoint instead of
    joining the source tables again.
    """
    return checkpointed(wide.select(*cols))
