"""DuckDB reference queries for the update tests: a full rebuild with affected rows flagged."""

from __future__ import annotations

from tillhouse.gold.sql import DAILY_SALES_SUMMARY
from tillhouse.silver.sql import DIM_CUSTOMER, FACT_ORDER_ITEMS, order_lines_sql
from tillhouse.sources.sql import current


def _affected_keys_predicate(column: str, *tables: str) -> str:
    keys_sql = " UNION ".join(
        f"SELECT {column} FROM {table} WHERE extract_no = 3" for table in tables
    )
    return f"{column} IN ({keys_sql})"


UPDATED_DIM_CUSTOMER = f"""
    SELECT customer_id, full_name, default_address_id, default_line1, default_pincode,
           {_affected_keys_predicate("customer_id", "customers", "customer_addresses")} AS refreshed
    FROM ({DIM_CUSTOMER})"""
UPDATED_FACT_CART_ITEMS = f"""
    SELECT cart_item_id, cart_id, customer_id, cart_status, channel, variant_id, qty, unit_price,
           discount_amount, 3 IN (i.extract_no, c.extract_no) AS refreshed
    FROM {current("cart_items")} AS i JOIN {current("carts")} AS c USING (cart_id)"""
UPDATED_DAILY_SALES_SQL = f"""
    SELECT order_date, channel, total_orders, net_revenue, cancelled_revenue, returned_revenue,
           order_date IN (
               SELECT order_datetime::DATE
               FROM ({FACT_ORDER_ITEMS} UNION ALL {order_lines_sql("extract_no <= 2")})
               WHERE {_affected_keys_predicate("order_id", "shop_orders", "order_items")}) AS refreshed
    FROM ({DAILY_SALES_SUMMARY})"""
