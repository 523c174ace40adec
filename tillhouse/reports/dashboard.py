"""Dashboard metrics from the warehouse's KPI tables. Rates are always ratios of totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import (
    sum_money,
    percent,
    ratio,
    total,
    round_to_whole_units,
)
from tillhouse.gold.calendar import CALENDAR_TABLE
from tillhouse.silver.dimensions import alias_code_list
from tillhouse.silver.star import StarSchema, StoredStar
from tillhouse.storage.warehouse import GOLD, Warehouse


def average_order_value_by_channel(warehouse: Warehouse) -> DataFrame:
    """Return each channel's net revenue per valid order, or null if it has no valid orders."""
    return (
        warehouse.read(GOLD, "daily_sales_summary")
        .groupBy("channel")
        .agg(
            ratio(total("net_revenue"), total("total_orders")).alias("avg_order_value")
        )
        .orderBy(desc("avg_order_value"), "channel")
    )


def monthly_revenue_by_calendar(warehouse: Warehouse) -> DataFrame:
    """Return net revenue by calendar month, rounded to whole currency units."""
    return (
        warehouse.read(GOLD, "daily_sales_summary")
        .join(warehouse.read(GOLD, CALENDAR_TABLE), "date_key")
        .groupBy("year_month")
        .agg(_rounded_net_revenue())
        .orderBy("year_month")
    )


def cart_conversion_by_channel(warehouse: Warehouse) -> DataFrame:
    """Return cart conversion, abandonment and expiry percentages by channel."""
    return (
        warehouse.read(GOLD, "cart_funnel")
        .groupBy("channel")
        .agg(
            percent(total("converted_carts"), total("total_carts")).alias(
                "conversion_pct"
            ),
            percent(total("abandoned_carts"), total("total_carts")).alias(
                "abandonment_pct"
            ),
            percent(total("expired_carts"), total("total_carts")).alias("expiry_pct"),
        )
    )


def top_categories_by_revenue(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Return the top categories by net revenue. Uncategorised sales rank as a null category."""
    return (
        warehouse.read(GOLD, "product_performance")
        .groupBy("category_name")
        .agg(total("units_sold").alias("units"), _rounded_net_revenue())
        .orderBy(desc("net_revenue"), asc_nulls_last("category_name"))
        .limit(top)
    )


def payment_success_rates(warehouse: Warehouse) -> DataFrame:
    """Return payment success and failure percentages by order month and payment method."""
    return (
        warehouse.read(GOLD, "payment_summary")
        .groupBy(month_start("order_date").alias("month"), "payment_method")
        .agg(
            total("total_payments").alias("total_payments"),
            percent(total("success_payments"), total("total_payments")).alias(
                "success_pct"
            ),
            percent(total("failed_payments"), total("total_payments")).alias(
                "failure_pct"
            ),
        )
    )


def customer_value_by_city(
    warehouse: Warehouse, star: StarSchema | None = None
) -> DataFrame:
    """Return customers, non-buyers, revenue and last order date by default address city.

    The customer summary has no address, so the city is looked up in ``star``, which defaults to
    the stored star schema.
    """
    star = star or StoredStar(warehouse)
    customer_cities = star.table("dim_customer").selectExpr(
        "customer_id", "default_city_id AS city_id"
    )
    city_metrics = (
        warehouse.read(GOLD, "customer_summary")
        .join(customer_cities, "customer_id", "left")
        .groupBy("city_id")
        .agg(
            count("*").alias("customers"),
            count_if(col("total_orders") == 0).alias("never_bought"),
            total("total_orders").alias("total_orders"),
            sum_money("net_revenue").alias("net_revenue"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
    cities = alias_code_list(star.source.read("cities"), "city_id", "city_name")
    return cities.join(city_metrics, "city_id", "right")


def _rounded_net_revenue() -> Column:
    return round_to_whole_units(total("net_revenue")).alias("net_revenue")
