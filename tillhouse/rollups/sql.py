"""DuckDB reference queries for testing the summary jobs."""

from __future__ import annotations

from tillhouse.silver.sql import FACT_ORDER_ITEMS, order_lines_sql
from tillhouse.sources.sql import VALID, current, money, month, quantity

MEASURES = f"{money('line_total')} AS net_revenue, {quantity('qty')} AS units, count(*) AS lines"


def _daily_summary_sql(lines_sql: str) -> str:
    return f"""
        SELECT order_datetime::DATE AS day, channel, {MEASURES}
        FROM ({lines_sql}) WHERE {VALID} GROUP BY ALL"""


DAILY_CHANNEL_REVENUE = _daily_summary_sql(FACT_ORDER_ITEMS)
STALE_SUMMARY = _daily_summary_sql(order_lines_sql("extract_no <= 2"))
MONTHLY_REVENUE = f"""
    SELECT {month("order_datetime")} AS month, {MEASURES}
    FROM ({FACT_ORDER_ITEMS}) WHERE {VALID} GROUP BY 1 ORDER BY 1"""
PARTLY_REFRESHED_SUMMARY = f"""
    SELECT * FROM (SELECT *, true AS refreshed FROM ({DAILY_CHANNEL_REVENUE})
                   UNION ALL SELECT *, false FROM ({STALE_SUMMARY}))
    WHERE refreshed = (
        (SELECT max(order_datetime)::DATE FROM {current("shop_orders")}) - day BETWEEN 0 AND 179)"""
STALE_SUMMARY_DIFFERENCES = f"""
    SELECT day, channel,
           CASE WHEN s.lines IS NULL THEN 'missing' WHEN r.lines IS NULL THEN 'extra'
               ELSE 'different' END AS problem,
           s.net_revenue AS stored_net_revenue, r.net_revenue AS raw_net_revenue,
           s.units AS stored_units, r.units AS raw_units,
           s.lines AS stored_lines, r.lines AS raw_lines
    FROM ({STALE_SUMMARY}) AS s FULL JOIN ({DAILY_CHANNEL_REVENUE}) AS r USING (day, channel)
    WHERE (s.net_revenue = r.net_revenue AND s.units = r.units AND s.lines = r.lines) IS NOT TRUE"""

# Exact distinct counts that the HLL sketches approximate.
EXACT_CUSTOMERS_PER_PERIOD = f"""
    SELECT period, count(*) AS lines, count(DISTINCT customer_id) AS active_customers
    FROM (SELECT customer_id, unnest([strftime(order_datetime, '%Y-%m'),
                                      strftime(order_datetime, '%Y'), 'all']) AS period
          FROM ({FACT_ORDER_ITEMS}) WHERE {VALID})
    GROUP BY 1"""
