"""DuckDB reference queries used to test the date dimension and KPI tables."""

from __future__ import annotations

from tillhouse.silver.sql import (
    CART_LINE_VALUE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_CART_ITEMS,
    FACT_ORDER_ITEMS,
    FACT_PAYMENTS,
)
from tillhouse.sources.sql import VALID, money, quantity

PAYMENT_STATUSES = ("success", "failed", "pending", "refunded")


def _date_columns(timestamp_col: str, alias: str) -> str:
    return f"strftime({timestamp_col}, '%Y%m%d')::INT AS date_key, {timestamp_col}::DATE AS {alias}"


def _count_distinct(column: str, condition: str = "true") -> str:
    return f"(count(DISTINCT {column}) FILTER ({condition}))::INT"


def _lost_order_measures(status: str) -> str:
    has_status = f"order_status = '{status.upper()}'"
    return f"""{_count_distinct("order_id", has_status)} AS {status}_orders,
               {money("line_total", has_status, 16)} AS {status}_revenue"""


def _has_payment_status(status: str) -> str:
    return f"payment_status = '{status.upper()}'"


TOTAL_ORDERS = f"{_count_distinct('order_id', VALID)} AS total_orders"
NET_REVENUE = f"{money('line_total', VALID, 16)} AS net_revenue"
REVENUE_MEASURES = f"""{money("line_taxable", VALID, 16)} AS gross_revenue,
               {money("discount_line", VALID, 16)} AS total_discount,
               {money("gst_line_total", VALID, 16)} AS total_tax, {NET_REVENUE}"""
LOSS_MEASURES = (
    f"{_lost_order_measures('cancelled')}, {_lost_order_measures('returned')}"
)
ABANDONED = "cart_status = 'ABANDONED'"
CONVERTED = "cart_status = 'CONVERTED'"

DIM_DATE = f"""
    WITH times AS (
        SELECT order_datetime AS t FROM ({FACT_ORDER_ITEMS})
        UNION ALL SELECT paid_at FROM ({FACT_PAYMENTS})
        UNION ALL SELECT unnest([cart_created_at, cart_updated_at, abandoned_at])
                  FROM ({FACT_CART_ITEMS})),
    days AS (
        SELECT unnest(range(date_trunc('year', min(t)),
                            date_trunc('year', max(t)) + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS d
        FROM times)
    SELECT {_date_columns("d", "full_date")}, year(d)::SMALLINT AS year, quarter(d)::SMALLINT AS quarter,
           month(d)::SMALLINT AS month, monthname(d) AS month_name,
           strftime(d, '%Y-%m') AS year_month, week(d)::SMALLINT AS week_of_year,
           day(d)::SMALLINT AS day_of_month, isodow(d)::SMALLINT AS day_of_week,
           dayname(d) AS day_name, isodow(d) > 5 AS is_weekend
    FROM days"""
DAILY_SALES_SUMMARY = f"""
    SELECT {_date_columns("order_datetime", "order_date")}, channel, {TOTAL_ORDERS},
           {quantity("qty", VALID)} AS total_items_sold, {REVENUE_MEASURES}, {LOSS_MEASURES}
    FROM ({FACT_ORDER_ITEMS}) GROUP BY ALL"""
PRODUCT_PERFORMANCE = f"""
    SELECT {_date_columns("order_datetime", "order_date")}, variant_id, product_id, product_name,
           category_name, brand_name, {quantity("qty", VALID)} AS units_sold, {TOTAL_ORDERS},
           {REVENUE_MEASURES}, {LOSS_MEASURES}
    FROM ({FACT_ORDER_ITEMS}) LEFT JOIN ({DIM_PRODUCT}) USING (variant_id) GROUP BY ALL"""
CUSTOMER_SUMMARY = f"""
    SELECT customer_id, full_name, {TOTAL_ORDERS}, {quantity("qty", VALID)} AS total_items, {NET_REVENUE},
           (min(order_datetime) FILTER ({VALID}))::DATE AS first_order_date,
           (max(order_datetime) FILTER ({VALID}))::DATE AS last_order_date, {LOSS_MEASURES}
    FROM ({DIM_CUSTOMER}) LEFT JOIN ({FACT_ORDER_ITEMS}) USING (customer_id) GROUP BY ALL"""
CART_FUNNEL = f"""
    SELECT {_date_columns("cart_created_at", "cart_date")}, channel, {_count_distinct("cart_id")} AS total_carts,
           {_count_distinct("cart_id", "cart_status = 'ACTIVE'")} AS active_carts,
           {_count_distinct("cart_id", ABANDONED)} AS abandoned_carts,
           {_count_distinct("cart_id", CONVERTED)} AS converted_carts,
           {_count_distinct("cart_id", CONVERTED + " AND converted_order_id IS NOT NULL")}
               AS converted_carts_linked,
           {_count_distinct("cart_id", "cart_status = 'EXPIRED'")} AS expired_carts,
           {quantity("qty")} AS items_in_carts, {money(CART_LINE_VALUE)} AS cart_value,
           {money(CART_LINE_VALUE, ABANDONED)} AS abandoned_cart_value,
           {money(CART_LINE_VALUE, CONVERTED)} AS converted_cart_value
    FROM ({FACT_CART_ITEMS}) GROUP BY ALL"""
PAYMENT_COUNTS = ", ".join(
    f"(count(*) FILTER ({_has_payment_status(status)}))::INT AS {status}_payments"
    for status in PAYMENT_STATUSES
)
PAYMENT_AMOUNTS = ", ".join(
    f"{money('amount', _has_payment_status(status))} AS {status}_amount"
    for status in PAYMENT_STATUSES
)
PAYMENT_SUMMARY = f"""
    SELECT {_date_columns("order_datetime", "order_date")}, channel, payment_method,
           count(*)::INT AS total_payments, {PAYMENT_COUNTS},
           {money("amount")} AS total_amount, {PAYMENT_AMOUNTS}
    FROM ({FACT_PAYMENTS})
    JOIN (SELECT DISTINCT order_id, order_datetime, channel FROM ({FACT_ORDER_ITEMS}))
        USING (order_id)
    GROUP BY ALL"""

GOLD_TABLES = {
    "dim_date": DIM_DATE,
    "daily_sales_summary": DAILY_SALES_SUMMARY,
    "product_performance": PRODUCT_PERFORMANCE,
    "customer_summary": CUSTOMER_SUMMARY,
    "cart_funnel": CART_FUNNEL,
    "payment_summary": PAYMENT_SUMMARY,
}
