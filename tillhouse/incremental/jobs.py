"""Standalone update jobs. Each builds a table from earlier extracts, then applies the latest one.

The ``refreshed`` output column flags rows written by the update.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.gold.layer import store_kpis
from tillhouse.incremental import updates
from tillhouse.incremental.updates import LAYOUTS, Increment
from tillhouse.silver.star import DerivedStarSchema, store_star
from tillhouse.sources.extracts import EXTRACT_NUMBERS, Extracts
from tillhouse.storage.warehouse import (
    FIRST_RUN_ID,
    GOLD,
    SILVER,
    Warehouse,
    written_by,
)

UPDATE_RUN_ID = "update"


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after rebuilding new accounts and those with new addresses."""
    warehouse = Warehouse.temporary(spark)
    increment = _get_latest_increment(spark, folder)
    store_star(
        warehouse,
        DerivedStarSchema(increment.before),
        FIRST_RUN_ID,
        ["dim_customer"],
        LAYOUTS,
    )
    updates.update_dim_customer(warehouse, increment, UPDATE_RUN_ID)
    return _read_with_refresh_flag(warehouse, SILVER, "dim_customer").select(
        "customer_id",
        "full_name",
        "default_address_id",
        "default_line1",
        "default_pincode",
        "refreshed",
    )


def fact_cart_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cart-line fact table after rebuilding lines that changed or whose cart changed."""
    warehouse = Warehouse.temporary(spark)
    increment = _get_latest_increment(spark, folder)
    store_star(
        warehouse,
        DerivedStarSchema(increment.before),
        FIRST_RUN_ID,
        ["fact_cart_items"],
        LAYOUTS,
    )
    updates.update_line_fact("fact_cart_items", warehouse, increment, UPDATE_RUN_ID)
    return _read_with_refresh_flag(warehouse, SILVER, "fact_cart_items").select(
        "cart_item_id",
        "cart_id",
        "customer_id",
        "cart_status",
        "channel",
        "variant_id",
        "qty",
        "unit_price",
        "discount_amount",
        "refreshed",
    )


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales after recomputing the dates affected by new or changed orders."""
    warehouse = Warehouse.temporary(spark)
    increment = _get_latest_increment(spark, folder)
    store_kpis(
        warehouse,
        DerivedStarSchema(increment.before),
        FIRST_RUN_ID,
        ["daily_sales_summary"],
    )
    updates.update_daily_sales(warehouse, increment, UPDATE_RUN_ID)
    return _read_with_refresh_flag(warehouse, GOLD, "daily_sales_summary").select(
        "order_date",
        "channel",
        "total_orders",
        "net_revenue",
        "cancelled_revenue",
        "returned_revenue",
        "refreshed",
    )


def _get_latest_increment(spark: SparkSession, folder: str) -> Increment:
    return Increment.of_pull(Extracts(spark, folder), EXTRACT_NUMBERS[-1])


def _read_with_refresh_flag(warehouse: Warehouse, layer: str, name: str) -> DataFrame:
    return (
        warehouse.table(layer, name)
        .read()
        .withColumn("refreshed", written_by(UPDATE_RUN_ID))
    )
