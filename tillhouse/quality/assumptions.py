"""Find rows that violate the KPI tables' assumptions about orders, payments and carts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import has_cart_status
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import TOTAL
from tillhouse.silver.star import StarSchema
from tillhouse.storage.scratch import materialize_if_needed


def order_payments(star: StarSchema) -> DataFrame:
    """Return orders without exactly one payment, and unknown order ids referenced by payments."""
    orders = star.orders().select("order_id", lit(True).alias("is_known"))
    payment_totals = (
        star.table("fact_payments")
        .groupBy("order_id")
        .agg(count("*").alias("payments"), sum_money("amount").alias("amount"))
    )
    violation_type = (
        when(col("is_known").isNull(), "no_order")
        .when(col("payments").isNull(), "no_payment")
        .when(col("payments") > 1, "several_payments")
    )
    return (
        orders.join(payment_totals, "order_id", "full")
        .select("order_id", violation_type.alias("problem"), "payments", "amount")
        .where(col("problem").isNotNull())
        .fillna(0, ["payments", "amount"])
    )


def unlinked_carts(star: StarSchema) -> DataFrame:
    """Return converted carts that have no matching order, along with their cart value."""
    converted_carts = (
        star.carts("cart_created_at", "channel", "converted_order_id")
        .where(has_cart_status("CONVERTED"))
        .select(
            "cart_id",
            col("converted_order_id").alias("order_id"),
            day_of("cart_created_at").alias("cart_date"),
            "channel",
            col("value").cast(TOTAL).alias("cart_value"),
        )
    )
    # Read from the source, because orders without line items appear in no fact table.
    orders = star.source.read("shop_orders").select(
        "order_id", lit(True).alias("is_known")
    )
    violation_type = when(col("order_id").isNull(), "no_order_id").otherwise(
        "unknown_order"
    )
    return (
        lookup_join(
            materialize_if_needed(converted_carts),
            orders,
            ["order_id"],
            "left",
            spread_by="cart_id",
        )
        .where(col("is_known").isNull())
        .select(
            "cart_id",
            violation_type.alias("problem"),
            "cart_date",
            "channel",
            "cart_value",
        )
    )
