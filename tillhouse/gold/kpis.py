"""KPI table definitions. Tables store additive sums and counts; reports derive the rates.

Each table aggregates from order or cart grain, which avoids distinct counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, when

from tillhouse.functions.dates import date_key, day_of
from tillhouse.functions.measures import sum_money, amount_if, sum_if, total
from tillhouse.functions.rules import (
    CANCELLED,
    CART_STATUSES,
    PAYMENT_STATUSES,
    RETURNED,
    has_cart_status,
    is_linked_cart,
    is_valid_order,
    order_is,
    has_payment_status,
)
from tillhouse.schema import (
    BIGINT,
    DATE,
    ID,
    INT,
    REVENUE,
    TEXT,
    TOTAL,
    conform_to_schema,
    fields,
)
from tillhouse.silver.facts import sum_order_lines
from tillhouse.silver.star import StarSchema

# Builds a predicate on order status that selects the orders included in revenue.
RevenueRule = Callable[[], Column]

REVENUE_COLUMNS = {
    "gross_revenue": REVENUE,
    "total_discount": REVENUE,
    "total_tax": REVENUE,
    "net_revenue": REVENUE,
}
LOSS_COLUMNS = {
    "cancelled_orders": INT,
    "cancelled_revenue": REVENUE,
    "returned_orders": INT,
    "returned_revenue": REVENUE,
}
DAILY_SALES_SUMMARY_SCHEMA = fields(
    date_key=INT,
    order_date=DATE,
    channel=TEXT,
    total_orders=INT,
    total_items_sold=BIGINT,
    **REVENUE_COLUMNS,
    **LOSS_COLUMNS,
)
PRODUCT_PERFORMANCE_SCHEMA = fields(
    date_key=INT,
    order_date=DATE,
    variant_id=ID,
    product_id=ID,
    product_name=TEXT,
    category_name=TEXT,
    brand_name=TEXT,
    units_sold=BIGINT,
    total_orders=INT,
    **REVENUE_COLUMNS,
    **LOSS_COLUMNS,
)
CUSTOMER_SUMMARY_SCHEMA = fields(
    customer_id=ID,
    full_name=TEXT,
    total_orders=INT,
    total_items=BIGINT,
    net_revenue=REVENUE,
    first_order_date=DATE,
    last_order_date=DATE,
    **LOSS_COLUMNS,
)
CART_FUNNEL_SCHEMA = fields(
    date_key=INT,
    cart_date=DATE,
    channel=TEXT,
    total_carts=INT,
    active_carts=INT,
    abandoned_carts=INT,
    converted_carts=INT,
    converted_carts_linked=INT,
    expired_carts=INT,
    items_in_carts=BIGINT,
    cart_value=TOTAL,
    abandoned_cart_value=TOTAL,
    converted_cart_value=TOTAL,
)
PAYMENT_SUMMARY_SCHEMA = fields(
    date_key=INT,
    order_date=DATE,
    channel=TEXT,
    payment_method=TEXT,
    total_payments=INT,
    success_payments=INT,
    failed_payments=INT,
    pending_payments=INT,
    refunded_payments=INT,
    total_amount=TOTAL,
    success_amount=TOTAL,
    failed_amount=TOTAL,
    pending_amount=TOTAL,
    refunded_amount=TOTAL,
)


def daily_sales_summary(
    star: StarSchema, counts: RevenueRule = is_valid_order
) -> DataFrame:
    """Aggregate sales by day and channel. Days with only cancelled orders show zero revenue."""
    return aggregate_daily_sales(star.orders("order_datetime", "channel"), counts)


def aggregate_daily_sales(
    orders_df: DataFrame, counts: RevenueRule = is_valid_order
) -> DataFrame:
    """Aggregate the given order totals into daily sales summary rows."""
    summary_df = orders_df.groupBy(_order_date(), "channel").agg(
        *_sales_measures(counts(), "total_items_sold")
    )
    return conform_to_schema(
        summary_df.withColumn("date_key", date_key("order_date")),
        DAILY_SALES_SUMMARY_SCHEMA,
    )


def product_performance(
    star: StarSchema, counts: RevenueRule = is_valid_order
) -> DataFrame:
    """Aggregate sales by day and variant, including unknown variants.

    ``total_orders`` is not additive across variants, since one order may contain several.
    """
    group_keys = ("order_date", "variant_id")
    # Few lines share an order and variant, so pre-aggregating them would only add a shuffle.
    lines_df = (
        star.table("fact_order_items")
        .withColumn("order_date", _order_date())
        .repartition(*group_keys)
    )
    per_order_df = sum_order_lines(
        lines_df, *group_keys, "order_id", "order_datetime", "order_status"
    )
    sales_df = per_order_df.groupBy(*group_keys).agg(
        *_sales_measures(counts(), "units_sold")
    )
    summary_df = sales_df.join(star.table("dim_product"), "variant_id", "left")
    return conform_to_schema(
        summary_df.withColumn("date_key", date_key("order_date")),
        PRODUCT_PERFORMANCE_SCHEMA,
    )


def customer_summary(
    star: StarSchema, counts: RevenueRule = is_valid_order
) -> DataFrame:
    """Compute lifetime value per account, including non-buyers. Omits contact data and tax IDs."""
    valid_order_date = when(counts(), day_of("order_datetime"))
    sales_df = (
        star.orders("order_datetime", "customer_id")
        .groupBy("customer_id")
        .agg(
            *_sales_measures(counts(), "total_items"),
            F.min(valid_order_date).alias("first_order_date"),
            F.max(valid_order_date).alias("last_order_date"),
        )
    )
    customers_df = star.table("dim_customer").select("customer_id", "full_name")
    return conform_to_schema(
        customers_df.join(sales_df, "customer_id", "left").fillna(0),
        CUSTOMER_SUMMARY_SCHEMA,
    )


def cart_funnel(star: StarSchema) -> DataFrame:
    """Aggregate carts by creation date and channel, with status counts, item totals and value."""
    funnel_df = (
        star.carts("cart_created_at", "channel", "converted_order_id")
        .groupBy(day_of("cart_created_at").alias("cart_date"), "channel")
        .agg(
            count("*").alias("total_carts"),
            *(
                count_if(has_cart_status(status)).alias(f"{status.lower()}_carts")
                for status in CART_STATUSES
            ),
            count_if(is_linked_cart()).alias("converted_carts_linked"),
            total("qty").alias("items_in_carts"),
            sum_money("value").alias("cart_value"),
            amount_if("value", has_cart_status("ABANDONED")).alias(
                "abandoned_cart_value"
            ),
            amount_if("value", has_cart_status("CONVERTED")).alias(
                "converted_cart_value"
            ),
        )
    )
    return conform_to_schema(
        funnel_df.withColumn("date_key", date_key("cart_date")), CART_FUNNEL_SCHEMA
    )


def payment_summary(star: StarSchema) -> DataFrame:
    """Aggregate payments by day, channel and method, broken down by status.

    Uses the order date because only successful payments have their own timestamp.
    """
    per_order_df = (
        star.table("fact_payments")
        .groupBy("order_id", "payment_method", "payment_status")
        .agg(count("*").alias("payments"), sum_money("amount").alias("amount"))
    )
    status_measures = [
        agg_func(measure, has_payment_status(status)).alias(
            f"{status.lower()}_{measure}"
        )
        for measure, agg_func in (("payments", sum_if), ("amount", amount_if))
        for status in PAYMENT_STATUSES
    ]
    summary_df = (
        per_order_df.join(star.orders("order_datetime", "channel"), "order_id")
        .groupBy(_order_date(), "channel", "payment_method")
        .agg(
            total("payments").alias("total_payments"),
            sum_money("amount").alias("total_amount"),
            *status_measures,
        )
    )
    return conform_to_schema(
        summary_df.withColumn("date_key", date_key("order_date")),
        PAYMENT_SUMMARY_SCHEMA,
    )


def _order_date() -> Column:
    return day_of("order_datetime").alias("order_date")


def _sales_measures(revenue_filter: Column, units_alias: str) -> list[Column]:
    """Return the measures shared by the sales tables, with cancellations and returns split out."""
    return [
        count_if(revenue_filter).alias("total_orders"),
        sum_if("qty", revenue_filter).alias(units_alias),
        amount_if("line_taxable", revenue_filter).alias("gross_revenue"),
        amount_if("discount_line", revenue_filter).alias("total_discount"),
        amount_if("gst_line_total", revenue_filter).alias("total_tax"),
        amount_if("line_total", revenue_filter).alias("net_revenue"),
        count_if(order_is(CANCELLED)).alias("cancelled_orders"),
        amount_if("line_total", order_is(CANCELLED)).alias("cancelled_revenue"),
        count_if(order_is(RETURNED)).alias("returned_orders"),
        amount_if("line_total", order_is(RETURNED)).alias("returned_revenue"),
    ]
