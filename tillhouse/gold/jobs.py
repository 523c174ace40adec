"""Standalone KPI jobs. Each builds one table from the extracts, writes it and reads it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.gold.calendar import CALENDAR_TABLE, extend_calendar
from tillhouse.gold.layer import store_kpis
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.storage.warehouse import FIRST_RUN_ID, GOLD, Warehouse


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension for the years spanned by orders, carts and payments."""
    warehouse = Warehouse.temporary(spark)
    extend_calendar(
        warehouse, DerivedStarSchema.of_extracts(spark, folder), FIRST_RUN_ID
    )
    return warehouse.read(GOLD, CALENDAR_TABLE)


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day and channel, separating cancellations and returns from revenue."""
    return _rebuild_kpi_table(spark, folder, "daily_sales_summary")


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by day and variant, with product, category and brand names."""
    return _rebuild_kpi_table(spark, folder, "product_performance")


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lifetime value and first and last order dates for each account."""
    return _rebuild_kpi_table(spark, folder, "customer_summary")


def cart_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate carts by day and channel, with status counts, item totals and value."""
    return _rebuild_kpi_table(spark, folder, "cart_funnel")


def payment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate payments by order date, channel and method, broken down by status."""
    return _rebuild_kpi_table(spark, folder, "payment_summary")


def build_kpi_warehouse(spark: SparkSession, folder: str, *names: str) -> Warehouse:
    """Build a temporary warehouse with the named KPI tables and their date dimension."""
    warehouse = Warehouse.temporary(spark)
    store_kpis(
        warehouse, DerivedStarSchema.of_extracts(spark, folder), FIRST_RUN_ID, names
    )
    return warehouse


def _rebuild_kpi_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return build_kpi_warehouse(spark, folder, name).read(GOLD, name)
