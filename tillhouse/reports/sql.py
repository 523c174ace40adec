"""DuckDB reference queries for testing the reports. All query line-level data directly."""

from __future__ import annotations

from tillhouse.silver.sql import (
    CART_LINE_VALUE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_VARIANT_ATTRIBUTE,
    FACT_CART_ITEMS,
    FACT_ORDER_ITEMS,
    FACT_PAYMENTS,
)
from tillhouse.sources.sql import VALID, code_list, current, money, month, quantity

ORDER_LINES_SQL = f"({FACT_ORDER_ITEMS})"
VALID_ORDER_LINES_SQL = f"(SELECT * FROM {ORDER_LINES_SQL} WHERE {VALID})"
CART_LINES_SQL = f"({FACT_CART_ITEMS})"
MONTH_EXPR = f"{month('order_datetime')} AS month"
ORDER_COUNT_EXPR = "count(DISTINCT order_id) AS orders"
UNITS_EXPR = f"{quantity('qty')} AS units"
REVENUE_EXPR = f"{money('line_total')} AS net_revenue"
ROUNDED_REVENUE_EXPR = (
    f"round({money('line_total', VALID)})::DECIMAL(18, 0) AS net_revenue"
)
ABANDONED_VALUE_EXPR = (
    money(CART_LINE_VALUE, "cart_status = 'ABANDONED'") + " AS abandoned_value"
)
DEFAULT_ORDER_ID_SQL = f"""(
    SELECT order_id FROM {ORDER_LINES_SQL}
    QUALIFY row_number() OVER (ORDER BY order_id) = least(count(*) OVER () // 2, 500000) + 1)"""


def _divide_rounded(scaled_numerator: str, divisor: str, precision: int) -> str:
    """Build SQL that divides to two decimal places, rounding half away from zero.

    ``scaled_numerator`` is in hundredths. Uses integer arithmetic because DuckDB's ``/`` is
    floating-point division.
    """
    rounded = f"(2 * abs({scaled_numerator}) + {divisor}) // nullif(2 * {divisor}, 0)"
    return f"(({rounded})::DECIMAL(20, 0) * sign({scaled_numerator}) * 0.01)::DECIMAL({precision}, 2)"


def _count_carts(status: str) -> str:
    return f"count(DISTINCT cart_id) FILTER (cart_status = '{status}')"


def _cart_percent_sql(status: str) -> str:
    return _divide_rounded(
        f"10000 * {_count_carts(status)}", "count(DISTINCT cart_id)", 5
    )


def _payment_count_sql(status: str) -> str:
    return f"count(*) FILTER (payment_status = '{status}')"


REVENUE_BY_CHANNEL = f"""
    SELECT channel, {ORDER_COUNT_EXPR}, {UNITS_EXPR}, {REVENUE_EXPR} FROM {VALID_ORDER_LINES_SQL} GROUP BY 1 ORDER BY 1"""
MONTHLY_REVENUE_TREND = f"SELECT {MONTH_EXPR}, {REVENUE_EXPR}, {ORDER_COUNT_EXPR} FROM {VALID_ORDER_LINES_SQL} GROUP BY 1 ORDER BY 1"
DAILY_REVENUE = f"""
    SELECT order_datetime::DATE AS day, {REVENUE_EXPR}, {ORDER_COUNT_EXPR} FROM {VALID_ORDER_LINES_SQL} GROUP BY 1 ORDER BY 1"""
DAILY_REVENUE_BY_CHANNEL = f"""
    SELECT order_datetime::DATE AS day, channel, {REVENUE_EXPR}, {UNITS_EXPR}, count(*) AS lines
    FROM {VALID_ORDER_LINES_SQL} GROUP BY 1, 2 ORDER BY 1, 2"""
MONTHLY_REVENUE_AND_UNITS = f"""
    SELECT {MONTH_EXPR}, {REVENUE_EXPR}, {UNITS_EXPR}, count(*) AS lines FROM {VALID_ORDER_LINES_SQL} GROUP BY 1 ORDER BY 1"""
LAST_7_DAYS_BY_CHANNEL = f"""
    SELECT channel, {REVENUE_EXPR}, {ORDER_COUNT_EXPR}
    FROM (SELECT *, max(order_datetime) OVER () AS latest FROM {ORDER_LINES_SQL})
    WHERE {VALID} AND order_datetime + INTERVAL 168 HOUR >= latest GROUP BY 1 ORDER BY 1"""
ACTIVE_CUSTOMERS_BY_MONTH = f"""
    SELECT {MONTH_EXPR}, count(DISTINCT customer_id) AS active_customers
    FROM {VALID_ORDER_LINES_SQL} GROUP BY 1 ORDER BY 1"""
TOP_CUSTOMERS_BY_REVENUE = f"""
    SELECT customer_id, {money("line_total")} AS lifetime_revenue, {ORDER_COUNT_EXPR}
    FROM {VALID_ORDER_LINES_SQL} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 100"""
SALES_BY_GEOGRAPHY = f"""
    SELECT {MONTH_EXPR}, city_id, city.label AS city_name, state.label AS state_name,
           {ORDER_COUNT_EXPR}, {UNITS_EXPR}, {REVENUE_EXPR}
    FROM order_items JOIN {current("shop_orders")} USING (order_id)
    LEFT JOIN customer_addresses ON address_id = shipping_address_id
    LEFT JOIN {code_list("cities")} AS city ON city.code_id = city_id
    LEFT JOIN {code_list("states")} AS state ON state.code_id = city.parent_id
    WHERE {VALID} GROUP BY ALL"""
ORDER_LOOKUP = f"""
    SELECT order_number, order_status, channel, variant_id, qty, line_total
    FROM {ORDER_LINES_SQL} WHERE order_id = {DEFAULT_ORDER_ID_SQL}"""
TAX_RATE_AT_ORDER_DATE = f"""
    SELECT order_item_id, order_datetime::DATE AS order_date, i.gst_rate AS charged_rate,
           t.gst_rate AS profile_rate, effective_from AS profile_from,
           CASE i.gst_rate = t.gst_rate WHEN true THEN 'same' WHEN false THEN 'different'
               ELSE 'no_profile' END AS verdict
    FROM order_items AS i JOIN {current("shop_orders")} USING (order_id)
    LEFT JOIN product_tax_profiles AS t ON t.product_id = i.product_id
        AND effective_from <= order_datetime::DATE
        AND coalesce(effective_to > order_datetime::DATE, true)
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY effective_from DESC, t.gst_rate DESC) = 1"""

TOP_PRODUCTS_BY_REVENUE = f"""
    SELECT product_name, {UNITS_EXPR}, {REVENUE_EXPR} FROM {VALID_ORDER_LINES_SQL} JOIN ({DIM_PRODUCT}) USING (variant_id)
    GROUP BY 1 ORDER BY 3 DESC, 1 LIMIT 10"""
CATEGORY_REVENUE_BY_MONTH = f"""
    SELECT {MONTH_EXPR}, category_name, {REVENUE_EXPR} FROM {VALID_ORDER_LINES_SQL} JOIN ({DIM_PRODUCT}) USING (variant_id)
    GROUP BY ALL ORDER BY 1, 2 NULLS LAST"""
SALES_BY_VARIANT_ATTRIBUTE = f"""
    SELECT attribute_id, attribute_value_id, attribute_name, value_text,
           count(DISTINCT variant_id) AS variants, {UNITS_EXPR}, {REVENUE_EXPR}
    FROM {VALID_ORDER_LINES_SQL} JOIN ({DIM_VARIANT_ATTRIBUTE}) USING (variant_id) GROUP BY ALL"""

CART_FUNNEL_BY_CHANNEL = f"""
    SELECT channel, count(DISTINCT cart_id) AS carts, {_count_carts("ABANDONED")} AS abandoned,
           {_count_carts("CONVERTED")} AS converted, {_count_carts("EXPIRED")} AS expired, {ABANDONED_VALUE_EXPR}
    FROM {CART_LINES_SQL} GROUP BY 1 ORDER BY 1"""
ABANDONED_CART_VALUE_BY_MONTH = f"""
    SELECT {month("cart_created_at")} AS month, count(DISTINCT cart_id) AS carts, {ABANDONED_VALUE_EXPR}
    FROM {CART_LINES_SQL} GROUP BY 1 ORDER BY 1"""
CART_LINES_BY_STATUS = f"""
    SELECT cart_status, count(*) AS cart_lines, {UNITS_EXPR}, {money(CART_LINE_VALUE)} AS value
    FROM {CART_LINES_SQL} GROUP BY 1 ORDER BY 1"""
CART_TO_ORDER_BRIDGE = f"""
    SELECT * FROM (
        SELECT cart_id, converted_order_id AS order_id, {quantity("qty")} AS cart_units,
               {money(CART_LINE_VALUE)} AS cart_value
        FROM {CART_LINES_SQL} WHERE cart_status = 'CONVERTED' AND converted_order_id IS NOT NULL
        GROUP BY ALL)
    LEFT JOIN (
        SELECT order_id, order_status, {quantity("qty")} AS order_units,
               {money("line_total")} AS order_value
        FROM {ORDER_LINES_SQL} GROUP BY ALL) USING (order_id)"""
PAYMENT_STATUS_BY_METHOD = f"""
    SELECT payment_method, count(*) AS payments, {_payment_count_sql("SUCCESS")} AS success,
           {_payment_count_sql("FAILED")} AS failed, {_payment_count_sql("PENDING")} AS pending,
           {_payment_count_sql("REFUNDED")} AS refunded, {money("amount")} AS total_amount
    FROM ({FACT_PAYMENTS}) GROUP BY 1 ORDER BY 1"""

REVENUE_CENTS = f"({money('line_total', VALID, 30)} * 100)::HUGEINT"
AVERAGE_ORDER_VALUE_BY_CHANNEL = f"""
    SELECT channel, {_divide_rounded("cents", "orders", 18)} AS avg_order_value
    FROM (SELECT channel, {REVENUE_CENTS} AS cents, count(DISTINCT order_id) FILTER ({VALID}) AS orders
          FROM {ORDER_LINES_SQL} GROUP BY 1)
    ORDER BY 2 DESC NULLS LAST, 1"""
MONTHLY_REVENUE_BY_CALENDAR = f"""
    SELECT strftime(order_datetime, '%Y-%m') AS year_month, {ROUNDED_REVENUE_EXPR}
    FROM {ORDER_LINES_SQL} GROUP BY 1 ORDER BY 1"""
CART_CONVERSION_BY_CHANNEL = f"""
    SELECT channel, {_cart_percent_sql("CONVERTED")} AS conversion_pct,
           {_cart_percent_sql("ABANDONED")} AS abandonment_pct, {_cart_percent_sql("EXPIRED")} AS expiry_pct
    FROM {CART_LINES_SQL} GROUP BY 1"""
TOP_CATEGORIES_BY_REVENUE = f"""
    SELECT category_name, {quantity("qty", VALID)} AS units, {ROUNDED_REVENUE_EXPR}
    FROM {ORDER_LINES_SQL} LEFT JOIN ({DIM_PRODUCT}) USING (variant_id)
    GROUP BY 1 ORDER BY 3 DESC, 1 NULLS LAST LIMIT 5"""
PAYMENT_SUCCESS_RATES = f"""
    SELECT {MONTH_EXPR}, payment_method, count(*) AS total_payments,
           {_divide_rounded("10000 * " + _payment_count_sql("SUCCESS"), "count(*)", 5)} AS success_pct,
           {_divide_rounded("10000 * " + _payment_count_sql("FAILED"), "count(*)", 5)} AS failure_pct
    FROM ({FACT_PAYMENTS})
    JOIN (SELECT DISTINCT order_id, order_datetime FROM {ORDER_LINES_SQL}) USING (order_id)
    GROUP BY 1, 2"""
CUSTOMER_VALUE_BY_CITY = f"""
    SELECT default_city_id AS city_id, label AS city_name, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (order_id IS NULL) AS never_bought,
           count(DISTINCT order_id) AS total_orders, {REVENUE_EXPR},
           max(order_datetime)::DATE AS last_order_date
    FROM ({DIM_CUSTOMER}) LEFT JOIN {VALID_ORDER_LINES_SQL} USING (customer_id)
    LEFT JOIN {code_list("cities")} ON code_id = default_city_id
    GROUP BY 1, 2"""

COHORT_RETENTION = f"""
    WITH bought AS (SELECT customer_id, {MONTH_EXPR}, line_total FROM {VALID_ORDER_LINES_SQL}),
    firsts AS (SELECT customer_id, min(month) AS cohort FROM bought GROUP BY ALL),
    sizes AS (SELECT cohort, count(customer_id) AS size FROM firsts GROUP BY ALL),
    cells AS (
        SELECT cohort, date_diff('month', cohort, month)::INT AS months_later,
               count(DISTINCT customer_id) AS buyers, {money("line_total")} AS net_revenue
        FROM bought JOIN firsts USING (customer_id) GROUP BY ALL)
    SELECT cells.*, ((20000 * buyers + size) // (2 * size) * 0.01)::DECIMAL(5, 2) AS retained_pct
    FROM cells JOIN sizes USING (cohort) ORDER BY cohort, months_later"""
