"""Revenue by channel, period, customer and geography, excluding cancelled and returned orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc

from tillhouse.functions.dates import day_of, month_start
from tillhouse.functions.measures import sum_money, net_revenue, total, sum_units
from tillhouse.functions.rules import is_valid_order
from tillhouse.rollups import revenue
from tillhouse.silver.dimensions import dim_geography
from tillhouse.silver.star import DerivedStarSchema, StarSchema


def revenue_by_channel(star: StarSchema) -> DataFrame:
    """Return order count, units and net revenue by sales channel."""
    orders = _get_valid_orders(star, "channel")
    return (
        orders.groupBy("channel")
        .agg(_orders(), sum_units(), net_revenue())
        .orderBy("channel")
    )


def monthly_revenue_trend(star: StarSchema) -> DataFrame:
    """Return net revenue and order count by month."""
    return _aggregate_revenue_by_period(star, month_start("order_datetime"), "month")


def daily_revenue(star: StarSchema) -> DataFrame:
    """Return net revenue and order count by day. Days with no valid orders are omitted."""
    return _aggregate_revenue_by_period(star, day_of("order_datetime"), "day")


def daily_revenue_by_channel(star: StarSchema) -> DataFrame:
    """Return net revenue, units and line count by day and channel, bypassing the stored summary."""
    return revenue.daily_channel_revenue(star).orderBy(*revenue.GROUP_KEYS)


def monthly_revenue_and_units(star: StarSchema) -> DataFrame:
    """Return net revenue, units and line count by month, bypassing the stored summary."""
    return revenue.aggregate_by_month(revenue.get_revenue_deltas(star))


def last_days_by_channel(star: StarSchema, days: int = 7) -> DataFrame:
    """Return net revenue and order count by channel for the trailing ``days`` days.

    The window ends at the latest order, not the current date.
    """
    return (
        star.latest_orders(days, "channel")
        .where(is_valid_order())
        .groupBy("channel")
        .agg(net_revenue(), _orders())
        .orderBy("channel")
    )


def active_customers_by_month(star: StarSchema) -> DataFrame:
    """Return the exact distinct count of purchasing customers by month, excluding guests."""
    return (
        star.order_sums("order_datetime", "customer_id")
        .where(is_valid_order())
        .groupBy(month_start("order_datetime").alias("month"))
        .agg(count_distinct("customer_id").alias("active_customers"))
        .orderBy("month")
    )


def top_customers_by_revenue(star: StarSchema, top: int = 100) -> DataFrame:
    """Return the top customers by lifetime revenue. Guests rank as a single null customer."""
    return (
        _get_valid_orders(star, "customer_id")
        .groupBy("customer_id")
        .agg(sum_money("line_total").alias("lifetime_revenue"), _orders())
        .orderBy(desc("lifetime_revenue"), asc_nulls_last("customer_id"))
        .limit(top)
    )


def sales_by_geography(star: StarSchema) -> DataFrame:
    """Return monthly sales by shipping city. Orders with an unmatched address get a null city."""
    read = star.source.read
    # The order-line fact table has no address column, so read the orders from the raw tables.
    orders = _get_valid_orders(
        DerivedStarSchema(star.source), "order_datetime", "shipping_address_id"
    )
    sales_by_address = orders.groupBy(
        month_start("order_datetime").alias("month"),
        col("shipping_address_id").alias("address_id"),
    ).agg(_orders(), sum_units(), net_revenue())
    sales_by_city = (
        sales_by_address.join(read("customer_addresses"), "address_id", "left")
        .groupBy("month", "city_id")
        .agg(
            total("orders").alias("orders"),
            total("units").alias("units"),
            sum_money("net_revenue").alias("net_revenue"),
        )
    )
    return sales_by_city.join(
        dim_geography(read("cities"), read("states")), "city_id", "left"
    ).select(
        "month", "city_id", "city_name", "state_name", "orders", "units", "net_revenue"
    )


def _aggregate_revenue_by_period(
    star: StarSchema, period: Column, alias: str
) -> DataFrame:
    orders = _get_valid_orders(star, "order_datetime")
    return (
        orders.groupBy(period.alias(alias)).agg(net_revenue(), _orders()).orderBy(alias)
    )


def _get_valid_orders(star: StarSchema, *header_columns: str) -> DataFrame:
    return star.orders(*header_columns).where(is_valid_order())


def _orders() -> Column:
    return count("*").alias("orders")
