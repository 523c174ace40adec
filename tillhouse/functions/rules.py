"""Business rules shared by all tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Common values as spelled in the source database. Other values occur; comparisons are exact.
CANCELLED = "CANCELLED"
RETURNED = "RETURNED"
DELIVERED = "DELIVERED"
ORDER_STATUSES = ("PLACED", "SHIPPED", DELIVERED, CANCELLED, RETURNED)
CART_STATUSES = ("ACTIVE", "ABANDONED", "CONVERTED", "EXPIRED")
PAYMENT_STATUSES = ("SUCCESS", "FAILED", "PENDING", "REFUNDED")
CHANNELS = ("MOBILE_APP", "WEB", "MARKETPLACE", "KIOSK")
PAYMENT_METHODS = ("UPI", "CARD", "COD", "WALLET", "NETBANKING")


def is_valid_order() -> Column:
    """An order counts towards revenue unless it was cancelled or returned."""
    return ~col("order_status").isin(CANCELLED, RETURNED)


def order_is(status: str) -> Column:
    return col("order_status") == status


def has_cart_status(status: str) -> Column:
    return col("cart_status") == status


def has_payment_status(status: str) -> Column:
    return col("payment_status") == status


def is_linked_cart() -> Column:
    """Check whether a cart was converted and references the resulting order."""
    return has_cart_status("CONVERTED") & col("converted_order_id").isNotNull()


def cart_line_value() -> Column:
    """Return the net cart line value. The discount is per line and may exceed the gross value."""
    return col("qty") * col("unit_price") - col("discount_amount")
