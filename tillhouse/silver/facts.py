"""Fact tables, and the per-order and per-cart totals that most queries build on.

Order lines and payments are separate fact tables because their grains differ. Joining them would
duplicate each payment across all lines of its order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import cart_line_value
from tillhouse.operators.joins import lookup_join
from tillhouse.schema import (
    ID,
    INT,
    MONEY,
    ROUNDED_RATE,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    fields,
)

FACT_ORDER_ITEMS = fields(
    order_item_id=ID,
    order_id=ID,
    order_number=TEXT,
    order_datetime=TIMESTAMP,
    order_status=TEXT,
    channel=TEXT,
    customer_id=ID,
    variant_id=ID,
    hsn_code=TEXT,
    gst_rate=ROUNDED_RATE,
    qty=INT,
    unit_price_taxable=MONEY,
    line_taxable=MONEY,
    discount_line=MONEY,
    cgst_line=MONEY,
    sgst_line=MONEY,
    igst_line=MONEY,
    gst_line_total=MONEY,
    line_total=MONEY,
)
FACT_PAYMENTS = fields(
    payment_id=ID,
    order_id=ID,
    payment_method=TEXT,
    payment_status=TEXT,
    amount=MONEY,
    gateway_ref=TEXT,
    paid_at=TIMESTAMP,
)
FACT_CART_ITEMS = fields(
    cart_item_id=ID,
    cart_id=ID,
    customer_id=ID,
    cart_status=TEXT,
    channel=TEXT,
    cart_created_at=TIMESTAMP,
    cart_updated_at=TIMESTAMP,
    abandoned_at=TIMESTAMP,
    converted_order_id=ID,
    variant_id=ID,
    qty=INT,
    unit_price=MONEY,
    discount_amount=MONEY,
    added_at=TIMESTAMP,
    updated_at=TIMESTAMP,
)

# Additive amounts that reports sum over order lines. Unit prices are non-additive.
ORDER_AMOUNT_COLUMNS = ("line_taxable", "discount_line", "gst_line_total", "line_total")
# Header columns are constant across all lines of an order or cart.
ORDER_HEADER_COLUMNS = ("order_datetime", "order_status", "channel", "customer_id")
CART_HEADER_COLUMNS = (
    "customer_id",
    "cart_status",
    "channel",
    "cart_created_at",
    "cart_updated_at",
    "abandoned_at",
    "converted_order_id",
)


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per order line, joined to its order header. Orphan lines are dropped."""
    headers = orders.select("order_id", "order_number", *ORDER_HEADER_COLUMNS)
    lines = lookup_join(items, headers, ["order_id"], spread_by="order_item_id")
    return conform_to_schema(lines, FACT_ORDER_ITEMS)


def fact_payments(payments: DataFrame) -> DataFrame:
    """Return one row per payment attempt."""
    return conform_to_schema(payments, FACT_PAYMENTS)


def fact_cart_items(items: DataFrame, carts: DataFrame) -> DataFrame:
    """Return one row per cart line, joined to its cart header. Orphan lines are dropped."""
    lines = lookup_join(
        items, select_cart_headers(carts), ["cart_id"], spread_by="cart_item_id"
    )
    return conform_to_schema(lines, FACT_CART_ITEMS)


def select_cart_headers(carts: DataFrame) -> DataFrame:
    column_mapping = {"created_at": "cart_created_at", "updated_at": "cart_updated_at"}
    return carts.withColumnsRenamed(column_mapping).select(
        "cart_id", *CART_HEADER_COLUMNS
    )


def compute_order_totals(
    items: DataFrame, orders: DataFrame, *header_cols: str
) -> DataFrame:
    """Return one row per non-empty order with its ID, status, ``header_cols`` and totals.

    Lines are pre-aggregated before the join. This shuffles one row per order instead of one per
    line, and prevents large orders from skewing the join.
    """
    headers = orders.select("order_id", "order_status", *header_cols)
    return headers.join(sum_order_lines(items, "order_id"), "order_id")


def compute_cart_totals(
    items: DataFrame, carts: DataFrame, *header_cols: str
) -> DataFrame:
    """Return one row per non-empty cart, pre-aggregated as in ``compute_order_totals``."""
    headers = select_cart_headers(carts).select("cart_id", "cart_status", *header_cols)
    return headers.join(sum_cart_lines(items, "cart_id"), "cart_id")


def sum_order_lines(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate order lines. Sums keep their input column names; ``lines`` is the row count."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("lines"),
        F.sum("qty").alias("qty"),
        *(sum_money(name).alias(name) for name in ORDER_AMOUNT_COLUMNS),
    )


def sum_cart_lines(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate cart lines into ``lines``, ``qty`` and ``value``."""
    return df.groupBy(*group_cols).agg(
        count("*").alias("lines"),
        F.sum("qty").alias("qty"),
        sum_money(cart_line_value()).alias("value"),
    )
