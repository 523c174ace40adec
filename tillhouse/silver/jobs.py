"""Self-contained star schema jobs. Each writes one table from the extracts and reads it back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.silver import history
from tillhouse.silver.star import (
    REPORTING_DAY,
    DerivedStarSchema,
    StoredStar,
    store_star,
)
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import FIRST_RUN_ID, Warehouse


def dim_customer_address(spark: SparkSession, folder: str) -> DataFrame:
    """Return all current and past customer addresses."""
    return _rebuild_table(spark, folder, "dim_customer_address")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer, denormalized with their default address."""
    return _rebuild_table(spark, folder, "dim_customer")


def dim_product(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each variant with its product, category, brand and the tax effective on ``as_of``."""
    return _rebuild_table(spark, folder, "dim_product", as_of)


def dim_variant_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Return each variant's attribute names and values, such as size and colour."""
    return _rebuild_table(spark, folder, "dim_variant_attribute")


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with its order's number, timestamp, status, channel and customer."""
    return _rebuild_table(spark, folder, "fact_order_items")


def fact_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current state of each payment attempt."""
    return _rebuild_table(spark, folder, "fact_payments")


def fact_cart_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cart line with its cart's customer, status, channel and timestamps."""
    return _rebuild_table(spark, folder, "fact_cart_items")


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 history of order headers, with validity ranges given as extract numbers."""
    warehouse = Warehouse.temporary(spark)
    return history.write_order_history(warehouse, Extracts(spark, folder), FIRST_RUN_ID)


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize order status transitions per extract without writing a table."""
    return history.compute_status_transitions(Extracts(spark, folder))


def build_temp_star_schema(
    spark: SparkSession, folder: str, *names: str, as_of: date = REPORTING_DAY
) -> StoredStar:
    """Build the given star schema tables in a temporary warehouse."""
    star = DerivedStarSchema(Extracts(spark, folder), as_of)
    return store_star(Warehouse.temporary(spark), star, FIRST_RUN_ID, names)


def _rebuild_table(
    spark: SparkSession, folder: str, name: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    return build_temp_star_schema(spark, folder, name, as_of=as_of).table(name)
