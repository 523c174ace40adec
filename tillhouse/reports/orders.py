"""Order-level and line-level reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.dates import day_of
from tillhouse.operators.joins import lookup_join, as_of_join
from tillhouse.operators.picking import value_at_rank
from tillhouse.silver.star import StarSchema
from tillhouse.storage.scratch import materialize_if_needed

DEFAULT_ORDER_MAX_OFFSET = 500_000


def order_lookup(star: StarSchema, order_id: int | None = None) -> DataFrame:
    """Return the lines of a single order, regardless of its status."""
    order_id = get_default_order_id(star) if order_id is None else order_id
    return (
        star.table("fact_order_items")
        .where(col("order_id") == order_id)
        .select(
            "order_number", "order_status", "channel", "variant_id", "qty", "line_total"
        )
        .orderBy("variant_id")
    )


def get_default_order_id(star: StarSchema) -> int | None:
    """Return the order ID of the median line (capped at line 500,001) for spot checks."""
    return value_at_rank(
        star.order_sums(),
        "order_id",
        weight="lines",
        rank_for=lambda line_count: min(line_count // 2, DEFAULT_ORDER_MAX_OFFSET),
    )


def tax_rate_at_order_date(star: StarSchema) -> DataFrame:
    """Compare each order line's charged tax rate with the rate effective on the order date.

    Reads the raw tables because the fact table rounds the rate and drops the line's product ID.
    """
    read = star.source.read
    items = read("order_items").select(
        "order_item_id", "order_id", "product_id", col("gst_rate").alias("charged_rate")
    )
    order_dates = read("shop_orders").select(
        "order_id", day_of("order_datetime").alias("order_date")
    )
    lines = materialize_if_needed(
        lookup_join(items, order_dates, ["order_id"], spread_by="order_item_id").drop(
            "order_id"
        )
    )
    lines_with_profile = as_of_join(
        lines,
        read("product_tax_profiles"),
        key="product_id",
        day="order_date",
        values=["gst_rate"],
        spread_by="order_item_id",
    )
    match_status = (
        when(col("effective_from").isNull(), "no_profile")
        .when(col("gst_rate") == col("charged_rate"), "same")
        .otherwise("different")
    )
    return lines_with_profile.select(
        "order_item_id",
        "order_date",
        "charged_rate",
        col("gst_rate").alias("profile_rate"),
        col("effective_from").alias("profile_from"),
        match_status.alias("verdict"),
    )
