"""DuckDB reference queries used to test the serving jobs."""

from __future__ import annotations

from tillhouse.reports import sql as reports
from tillhouse.rollups.sql import DAILY_CHANNEL_REVENUE
from tillhouse.silver.sql import DIM_CUSTOMER, FACT_ORDER_ITEMS, STAR_TABLES
from tillhouse.sources.sql import money, month, quantity

COPY_COMPARISON = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS copy_rows,
               max({time_col}) AS source_max_time, max({time_col}) AS copy_max_time, true AS ok
        FROM ({STAR_TABLES[name]})"""
    for name, time_col in (
        ("dim_customer", "NULL::TIMESTAMP"),
        ("dim_product", "NULL::TIMESTAMP"),
        ("fact_payments", "NULL::TIMESTAMP"),
        ("fact_order_items", "order_datetime"),
        ("fact_cart_items", "cart_created_at"),
    )
)
SEGMENTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, {month(time_col)} AS month, {segment_col} AS segment,
               count(*) AS row_count, {quantity("qty")} AS units,
               min({time_col}) AS min_time, max({time_col}) AS max_time
        FROM ({STAR_TABLES[name]}) GROUP BY 2, 3"""
    for name, time_col, segment_col in (
        ("fact_order_items", "order_datetime", "channel"),
        ("fact_cart_items", "cart_created_at", "cart_status"),
    )
)
TOTALS_AFTER_A_RETURN = f"""
    SELECT {month("order_datetime")} AS month, if(chosen, 'RETURNED', order_status) AS order_status,
           count(*) AS lines, {money("line_total")} AS revenue,
           count(*) FILTER (chosen) AS updated_lines
    FROM (SELECT *, order_id = {reports.DEFAULT_ORDER_ID_SQL} AS chosen FROM ({FACT_ORDER_ITEMS}))
    GROUP BY 1, 2"""
EXPORTED_CUSTOMERS = f"""
    SELECT customer_id, full_name, created_at, default_line1, default_line2, default_pincode
    FROM ({DIM_CUSTOMER})"""
RESULT_FINGERPRINTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, count(*) AS row_count,
               left(md5(coalesce(string_agg(line, chr(10) ORDER BY whole_row), '')), 10)
                   AS fingerprint
        FROM (SELECT r AS whole_row, concat_ws('|', *COLUMNS(*)) AS line FROM ({query}) AS r)"""
    for name, query in (
        ("revenue_by_channel", reports.REVENUE_BY_CHANNEL),
        ("monthly_revenue_trend", reports.MONTHLY_REVENUE_TREND),
        ("daily_revenue", reports.DAILY_REVENUE),
        ("rollup_daily_channel_revenue", DAILY_CHANNEL_REVENUE),
    )
)
