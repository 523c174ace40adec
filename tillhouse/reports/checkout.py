"""Reports on cart and payment outcomes. Carts with no lines are excluded from all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_money, amount_if, total, sum_units
from tillhouse.functions.rules import (
    PAYMENT_STATUSES,
    has_cart_status,
    is_linked_cart,
    has_payment_status,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import TOTAL
from tillhouse.silver.star import StarSchema
from tillhouse.storage.scratch import materialize_if_needed

CART_OUTCOMES = ("ABANDONED", "CONVERTED", "EXPIRED")


def cart_funnel_by_channel(star: StarSchema) -> DataFrame:
    """Return cart counts by outcome and the abandoned cart value for each channel."""
    outcome_counts = (
        count_if(has_cart_status(status)).alias(status.lower())
        for status in CART_OUTCOMES
    )
    return (
        star.carts("channel")
        .groupBy("channel")
        .agg(count("*").alias("carts"), *outcome_counts, _abandoned_value())
        .orderBy("channel")
    )


def abandoned_cart_value_by_month(star: StarSchema) -> DataFrame:
    """Return the total cart count and the abandoned cart value by cart creation month."""
    return (
        star.carts("cart_created_at")
        .groupBy(month_start("cart_created_at").alias("month"))
        .agg(count("*").alias("carts"), _abandoned_value())
        .orderBy("month")
    )


def cart_lines_by_status(star: StarSchema) -> DataFrame:
    """Return the line count, units and value per cart status."""
    return (
        star.cart_sums()
        .groupBy("cart_status")
        .agg(
            total("lines").alias("cart_lines"),
            sum_units(),
            sum_money("value").alias("value"),
        )
        .orderBy("cart_status")
    )


def cart_to_order_bridge(star: StarSchema) -> DataFrame:
    """Join each converted cart to its order. Both sides are pre-aggregated to avoid fan-out."""
    carts_df = (
        star.carts("converted_order_id")
        .where(is_linked_cart())
        .select(
            "cart_id",
            col("converted_order_id").alias("order_id"),
            col("qty").alias("cart_units"),
            col("value").cast(TOTAL).alias("cart_value"),
        )
    )
    orders_df = star.orders().select(
        "order_id",
        "order_status",
        col("qty").alias("order_units"),
        col("line_total").cast(TOTAL).alias("order_value"),
    )
    joined_df = lookup_join(
        materialize_if_needed(carts_df),
        orders_df,
        ["order_id"],
        "left",
        spread_by="cart_id",
    )
    return joined_df.select(
        *carts_df.columns, "order_status", "order_units", "order_value"
    )


def payment_status_by_method(star: StarSchema) -> DataFrame:
    """Count payment attempts by status for each method. The total amount includes all statuses."""
    status_counts = (
        count_if(has_payment_status(status)).alias(status.lower())
        for status in PAYMENT_STATUSES
    )
    return (
        star.table("fact_payments")
        .groupBy("payment_method")
        .agg(
            count("*").alias("payments"),
            *status_counts,
            sum_money("amount").alias("total_amount"),
        )
        .orderBy("payment_method")
    )


def _abandoned_value() -> Column:
    return amount_if("value", has_cart_status("ABANDONED")).alias("abandoned_value")
