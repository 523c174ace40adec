"""DuckDB reference queries that give the expected results of the quality checks in tests."""

from __future__ import annotations

from tillhouse.bronze.sql import (
    ID_WATERMARK_TABLES,
    TIMESTAMP_WATERMARK_TABLES,
    latest_records_sql,
    taken,
)
from tillhouse.gold.sql import CART_FUNNEL, GOLD_TABLES, PAYMENT_SUMMARY
from tillhouse.rollups.sql import DAILY_CHANNEL_REVENUE
from tillhouse.silver.sql import (
    CART_LINE_VALUE,
    FACT_CART_ITEMS,
    FACT_ORDER_ITEMS,
    FACT_PAYMENTS,
    STAR_TABLES,
)
from tillhouse.sources.sql import KEYS, RAW_TABLES, VALID, current, money


def _build_total_query(column: str, rows: str) -> str:
    return f"(SELECT {money(column)} FROM ({rows}))"


def _keys(table: str, *key_columns: str, rows: str | None = None) -> str:
    columns = ", ".join(key_columns)
    has_null = " OR ".join(f"{column} IS NULL" for column in key_columns)
    return f"""
        SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
               count(*) AS distinct_keys,
               coalesce(sum(n) FILTER ({has_null}), 0)::BIGINT AS null_keys,
               count(*) FILTER (n > 1) AS repeated_keys,
               count(*) FILTER (variants > 1) AS conflicting_keys,
               null_keys + repeated_keys = 0 AS ok
        FROM (SELECT {columns}, count(*) AS n, count(DISTINCT t) AS variants
              FROM {rows or table} AS t GROUP BY {columns})"""


def _build_raw_reconciliation_query(name: str) -> str:
    source_sql = bronze_sql = f"FROM {RAW_TABLES[name]}"
    if name in ID_WATERMARK_TABLES + TIMESTAMP_WATERMARK_TABLES:
        source_sql = f"SELECT * EXCLUDE (extract_no) {source_sql}"
        bronze_sql = f"SELECT COLUMNS('^[^_]') FROM ({latest_records_sql(taken(name), KEYS[name])})"
    return f"""
        SELECT '{name}' AS table_name, (SELECT count(*) FROM ({source_sql})) AS source_rows,
               (SELECT count(*) FROM ({bronze_sql})) AS bronze_rows,
               NOT EXISTS ({source_sql} EXCEPT {bronze_sql}) AS ok"""


RAW_RECONCILIATION_SQL = " UNION ALL ".join(
    map(_build_raw_reconciliation_query, RAW_TABLES)
)
ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT *, bronze_rows - silver_rows AS difference, bronze_rows = silver_rows AS ok
        FROM (SELECT '{name}' AS table_name,
                     (SELECT count(*) FROM {RAW_TABLES[raw_name]}) AS bronze_rows,
                     (SELECT count(*) FROM ({STAR_TABLES[name]})) AS silver_rows)"""
    for name, raw_name in (
        ("dim_customer", "customers"),
        ("dim_customer_address", "customer_addresses"),
        ("dim_product", "product_variants"),
        ("dim_variant_attribute", "variant_attribute_values"),
        ("fact_order_items", "order_items"),
        ("fact_payments", "payments"),
        ("fact_cart_items", "cart_items"),
    )
)

REVENUE_TOTAL_QUERIES = {
    "fact_order_items": _build_total_query(
        "line_total", f"{FACT_ORDER_ITEMS} WHERE {VALID}"
    ),
    "daily_channel_revenue": _build_total_query("net_revenue", DAILY_CHANNEL_REVENUE),
    **{
        name: _build_total_query("net_revenue", GOLD_TABLES[name])
        for name in ("daily_sales_summary", "product_performance", "customer_summary")
    },
}
NET_REVENUE_PER_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, own AS net_revenue,
               (own - fact)::DECIMAL(18, 2) AS difference, own = fact AS ok
        FROM (SELECT {total_sql} AS own, {REVENUE_TOTAL_QUERIES["fact_order_items"]} AS fact)"""
    for name, total_sql in REVENUE_TOTAL_QUERIES.items()
)

EXPECTED_AND_ACTUAL_QUERIES = {
    "carts": (
        _build_total_query("1", f"SELECT DISTINCT cart_id FROM ({FACT_CART_ITEMS})"),
        _build_total_query("total_carts", CART_FUNNEL),
    ),
    "cart_items": (
        _build_total_query("qty", FACT_CART_ITEMS),
        _build_total_query("items_in_carts", CART_FUNNEL),
    ),
    "cart_value": (
        _build_total_query(CART_LINE_VALUE, FACT_CART_ITEMS),
        _build_total_query("cart_value", CART_FUNNEL),
    ),
    "payments": (
        _build_total_query("1", FACT_PAYMENTS),
        _build_total_query("total_payments", PAYMENT_SUMMARY),
    ),
    "payment_amount": (
        _build_total_query("amount", FACT_PAYMENTS),
        _build_total_query("total_amount", PAYMENT_SUMMARY),
    ),
    "cart_statuses": (
        _build_total_query("total_carts", CART_FUNNEL),
        _build_total_query(
            "active_carts + abandoned_carts + converted_carts + expired_carts",
            CART_FUNNEL,
        ),
    ),
    "payment_statuses": (
        _build_total_query("total_payments", PAYMENT_SUMMARY),
        _build_total_query(
            "success_payments + failed_payments + pending_payments + refunded_payments",
            PAYMENT_SUMMARY,
        ),
    ),
    "payment_status_amounts": (
        _build_total_query("total_amount", PAYMENT_SUMMARY),
        _build_total_query(
            "success_amount + failed_amount + pending_amount + refunded_amount",
            PAYMENT_SUMMARY,
        ),
    ),
}
CART_AND_PAYMENT_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT *, expected = actual AS ok
        FROM (SELECT '{name}' AS check_name, {expected_sql} AS expected, {actual_sql} AS actual)"""
    for name, (expected_sql, actual_sql) in EXPECTED_AND_ACTUAL_QUERIES.items()
)

PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    [
        *(_keys(table, key) for table, key in KEYS.items()),
        _keys("code_lists", "code_id"),
        _keys("product_tax_profiles", "product_id", "effective_from"),
        _keys("variant_attribute_values", "variant_id", "attribute_id"),
    ]
)
WAREHOUSE_KEY_CHECK_SQL = " UNION ALL ".join(
    _keys(name, *key_columns.split(), rows=f"({(STAR_TABLES | GOLD_TABLES)[name]})")
    for name, key_columns in (
        ("dim_customer", "customer_id"),
        ("dim_customer_address", "address_id"),
        ("dim_product", "variant_id"),
        ("dim_variant_attribute", "variant_id attribute_id"),
        ("fact_order_items", "order_item_id"),
        ("fact_payments", "payment_id"),
        ("fact_cart_items", "cart_item_id"),
        ("dim_date", "date_key"),
        ("daily_sales_summary", "date_key channel"),
        ("product_performance", "date_key variant_id"),
        ("customer_summary", "customer_id"),
        ("cart_funnel", "date_key channel"),
        ("payment_summary", "date_key channel payment_method"),
    )
)
CALENDAR_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}.date_key' AS relation, count(*) AS checked_rows, 0::BIGINT AS orphan_rows,
               0::BIGINT AS orphan_keys, true AS ok
        FROM ({GOLD_TABLES[name]})"""
    for name in (
        "daily_sales_summary",
        "product_performance",
        "cart_funnel",
        "payment_summary",
    )
)
ORDER_STATUSES = ("PLACED", "SHIPPED", "DELIVERED", "CANCELLED", "RETURNED")
CHANNELS = ("MOBILE_APP", "WEB", "MARKETPLACE", "KIOSK")
PAYMENT_METHODS = ("UPI", "CARD", "COD", "WALLET", "NETBANKING")
UNEXPECTED_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value,
               count(*) AS row_count
        FROM {current(table)} WHERE {column} NOT IN {accepted_values} GROUP BY 3"""
    for table, column, accepted_values in (
        ("shop_orders", "order_status", ORDER_STATUSES),
        ("shop_orders", "channel", CHANNELS),
        ("shop_orders", "payment_method", PAYMENT_METHODS),
        ("payments", "payment_status", ("SUCCESS", "FAILED", "PENDING", "REFUNDED")),
        ("payments", "payment_method", PAYMENT_METHODS),
        ("carts", "cart_status", ("ACTIVE", "ABANDONED", "CONVERTED", "EXPIRED")),
        ("carts", "channel", CHANNELS),
    )
)
FOREIGN_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{table}.{column}' AS relation, count(id) AS checked_rows,
               count(id) FILTER (orphan) AS orphan_rows,
               count(DISTINCT id) FILTER (orphan) AS orphan_keys, orphan_rows = 0 AS ok
        FROM (SELECT {column} AS id, {column} NOT IN (SELECT {KEYS[parent]} FROM {parent}) AS orphan
              FROM {current(table)})"""
    for table, column, parent in (
        ("order_items", "order_id", "shop_orders"),
        ("payments", "order_id", "shop_orders"),
        ("carts", "converted_order_id", "shop_orders"),
        ("cart_items", "cart_id", "carts"),
        ("order_items", "variant_id", "product_variants"),
        ("cart_items", "variant_id", "product_variants"),
        ("product_variants", "product_id", "products"),
        ("shop_orders", "customer_id", "customers"),
        ("carts", "customer_id", "customers"),
        ("customer_addresses", "customer_id", "customers"),
        ("shop_orders", "shipping_address_id", "customer_addresses"),
    )
)

ORDER_PAYMENT_MISMATCHES_SQL = f"""
    SELECT order_id,
           CASE WHEN count(o.order_id) = 0 THEN 'no_order'
               WHEN count(payment_id) = 0 THEN 'no_payment'
               WHEN count(payment_id) > 1 THEN 'several_payments' END AS problem,
           count(payment_id) AS payments, {money("amount")} AS amount
    FROM (SELECT DISTINCT order_id FROM ({FACT_ORDER_ITEMS})) AS o
    FULL JOIN ({FACT_PAYMENTS}) USING (order_id)
    GROUP BY 1 HAVING problem IS NOT NULL"""
UNLINKED_CARTS_SQL = f"""
    SELECT cart_id, if(converted_order_id IS NULL, 'no_order_id', 'unknown_order') AS problem,
           cart_created_at::DATE AS cart_date, channel, {money(CART_LINE_VALUE)} AS cart_value
    FROM ({FACT_CART_ITEMS}) ANTI JOIN shop_orders ON order_id = converted_order_id
    WHERE cart_status = 'CONVERTED' GROUP BY ALL"""
QUARANTINED_LINES_SQL = " UNION ALL ".join(
    f"SELECT order_item_id, '{rule}' AS rule, order_id, line_total FROM order_items WHERE {violation_condition}"
    for rule, violation_condition in (
        ("bad_qty", "qty < 1"),
        ("negative_total", "line_total < 0"),
        ("tax_parts", "gst_line_total <> cgst_line + sgst_line + igst_line"),
        ("total_parts", "line_total + discount_line <> line_taxable + gst_line_total"),
        ("unknown_order", "order_id NOT IN (SELECT order_id FROM shop_orders)"),
        (
            "unknown_variant",
            "variant_id NOT IN (SELECT variant_id FROM product_variants)",
        ),
    )
)
STANDARDISED_COLUMNS_SQL = ", ".join(
    f"""coalesce(nullif(nullif(translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), 'NULL'), 'UNKNOWN')"""
    for column in ("order_status", "channel", "payment_method")
)
CLEANED_LINES_SQL = f"""
    SELECT order_item_id, order_id, order_datetime, clean[1] AS order_status, clean[2] AS channel,
           clean[3] AS payment_method, customer_id,
           CASE WHEN customer_id IS NULL THEN 'guest'
                WHEN customer_id IN (SELECT customer_id FROM customers) THEN 'known'
                ELSE 'unknown' END AS customer_kind,
           coalesce(o.billing_address_id, shipping_address_id) AS billing_address_id,
           variant_id, qty, line_total,
           clean <> [o.order_status, o.channel, o.payment_method] AS standardised,
           o.billing_address_id IS NULL AS billing_filled
    FROM order_items
    JOIN (SELECT *, [{STANDARDISED_COLUMNS_SQL}] AS clean FROM {current("shop_orders")}) AS o
        USING (order_id)
    WHERE order_item_id NOT IN (SELECT order_item_id FROM ({QUARANTINED_LINES_SQL}))"""
