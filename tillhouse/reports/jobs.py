"""Standalone report jobs that run directly on a folder of extracts.

Dashboard jobs first write the KPI table they query to a temporary warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.gold.calendar import extend_calendar
from tillhouse.gold.jobs import build_kpi_warehouse
from tillhouse.gold.layer import store_kpis
from tillhouse.reports import checkout, customers, dashboard, orders, products, sales
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.storage.warehouse import FIRST_RUN_ID, Warehouse


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, units and net revenue by sales channel."""
    return sales.revenue_by_channel(DerivedStarSchema.of_extracts(spark, folder))


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue and order count by month."""
    return sales.monthly_revenue_trend(DerivedStarSchema.of_extracts(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue and order count by day."""
    return sales.daily_revenue(DerivedStarSchema.of_extracts(spark, folder))


def daily_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue, units and line count by day and channel."""
    return sales.daily_revenue_by_channel(DerivedStarSchema.of_extracts(spark, folder))


def monthly_revenue_and_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue, units and line count by month."""
    return sales.monthly_revenue_and_units(DerivedStarSchema.of_extracts(spark, folder))


def last_7_days_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue and order count by channel for the 7 days ending at the latest order."""
    return sales.last_days_by_channel(
        DerivedStarSchema.of_extracts(spark, folder), days=7
    )


def active_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct count of purchasing customers by month."""
    return sales.active_customers_by_month(DerivedStarSchema.of_extracts(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 customers by lifetime revenue."""
    return sales.top_customers_by_revenue(DerivedStarSchema.of_extracts(spark, folder))


def sales_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales by shipping city and state."""
    return sales.sales_by_geography(DerivedStarSchema.of_extracts(spark, folder))


def order_lookup(
    spark: SparkSession, folder: str, order_id: int | None = None
) -> DataFrame:
    """Return the lines of the given order, or of a default order chosen for spot checks."""
    return orders.order_lookup(DerivedStarSchema.of_extracts(spark, folder), order_id)


def tax_rate_at_order_date(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each order line's charged tax rate with the rate effective on the order date."""
    return orders.tax_rate_at_order_date(DerivedStarSchema.of_extracts(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 product names by net revenue."""
    return products.top_products_by_revenue(
        DerivedStarSchema.of_extracts(spark, folder)
    )


def category_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue by month and category."""
    return products.category_revenue_by_month(
        DerivedStarSchema.of_extracts(spark, folder)
    )


def sales_by_variant_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Return sales by variant attribute value, such as a size or colour."""
    return products.sales_by_variant_attribute(
        DerivedStarSchema.of_extracts(spark, folder)
    )


def cart_funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return cart counts by status and abandoned cart value for each channel."""
    return checkout.cart_funnel_by_channel(DerivedStarSchema.of_extracts(spark, folder))


def abandoned_cart_value_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return cart count and abandoned cart value by cart creation month."""
    return checkout.abandoned_cart_value_by_month(
        DerivedStarSchema.of_extracts(spark, folder)
    )


def cart_lines_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return line count, units and value by cart status."""
    return checkout.cart_lines_by_status(DerivedStarSchema.of_extracts(spark, folder))


def cart_to_order_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Return each converted cart's totals joined to its order's totals."""
    return checkout.cart_to_order_bridge(DerivedStarSchema.of_extracts(spark, folder))


def payment_status_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment attempt counts by status for each payment method."""
    return checkout.payment_status_by_method(
        DerivedStarSchema.of_extracts(spark, folder)
    )


def average_order_value_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue per order for each channel."""
    warehouse = build_kpi_warehouse(spark, folder, "daily_sales_summary")
    return dashboard.average_order_value_by_channel(warehouse)


def monthly_revenue_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return net revenue by calendar month, rounded to whole currency units."""
    warehouse = Warehouse.temporary(spark)
    star = DerivedStarSchema.of_extracts(spark, folder)
    extend_calendar(warehouse, star, FIRST_RUN_ID)
    store_kpis(warehouse, star, FIRST_RUN_ID, ["daily_sales_summary"])
    return dashboard.monthly_revenue_by_calendar(warehouse)


def cart_conversion_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return cart conversion, abandonment and expiry percentages by channel."""
    return dashboard.cart_conversion_by_channel(
        build_kpi_warehouse(spark, folder, "cart_funnel")
    )


def top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 categories by net revenue."""
    return dashboard.top_categories_by_revenue(
        build_kpi_warehouse(spark, folder, "product_performance")
    )


def payment_success_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return payment success and failure percentages by order month and payment method."""
    return dashboard.payment_success_rates(
        build_kpi_warehouse(spark, folder, "payment_summary")
    )


def customer_value_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers, non-buyers, revenue and last order date by default address city."""
    warehouse = build_kpi_warehouse(spark, folder, "customer_summary")
    return dashboard.customer_value_by_city(
        warehouse, DerivedStarSchema.of_extracts(spark, folder)
    )


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyers and revenue by first-purchase cohort and months since first purchase."""
    return customers.cohort_retention(DerivedStarSchema.of_extracts(spark, folder))
