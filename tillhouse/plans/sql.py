"""DuckDB reference queries that give tests the expected results of warehouse runs."""

from __future__ import annotations

from tillhouse.bronze.sql import ID_WATERMARK_TABLES, TIMESTAMP_WATERMARK_TABLES, taken
from tillhouse.gold.sql import GOLD_TABLES
from tillhouse.silver.sql import FACT_ORDER_ITEMS, STAR_TABLES
from tillhouse.sources.sql import KEYS, RAW_TABLES, VALID, money, month

QUERIES_BY_LAYER = {
    "bronze": {name: f"FROM {relation}" for name, relation in RAW_TABLES.items()},
    "silver": STAR_TABLES,
    "gold": GOLD_TABLES,
}
DELIVERED = "order_status = 'DELIVERED'"
# Maps each updated table to its key columns and the column summed for its total.
UPDATED_TABLES = {
    "dim_customer_address": ("address_id", None),
    "dim_customer": ("customer_id", None),
    "dim_product": ("variant_id", None),
    "dim_variant_attribute": ("variant_id, attribute_id", None),
    "fact_order_items": ("order_item_id", "line_total"),
    "fact_payments": ("payment_id", "amount"),
    "fact_cart_items": ("cart_item_id", None),
    "dim_date": ("date_key", None),
    "daily_sales_summary": ("date_key, channel", "net_revenue"),
    "product_performance": ("date_key, variant_id", "net_revenue"),
    "customer_summary": ("customer_id", "net_revenue"),
    "cart_funnel": ("date_key, channel", "cart_value"),
    "payment_summary": ("date_key, channel, payment_method", "total_amount"),
}


def _build_post_load_query(extract_no: int, query: str) -> str:
    """Wrap ``query`` to run against the raw layer after loading extracts through ``extract_no``."""
    loaded_tables = {
        name: (
            taken(name)
            if name in ID_WATERMARK_TABLES + TIMESTAMP_WATERMARK_TABLES
            else name
        )
        for name in KEYS
    }
    ctes = ", ".join(
        f"{name} AS (FROM {relation} WHERE extract_no <= {extract_no})".replace(
            f"FROM {name} ", f"FROM main.{name} "
        )
        for name, relation in loaded_tables.items()
    )
    return f"(WITH {ctes} FROM ({query}))"


def _build_update_audit_query(layer: str, name: str) -> str:
    key_cols, amount_col = UPDATED_TABLES[name]
    old_query, new_query = (
        _build_post_load_query(extract_no, QUERIES_BY_LAYER[layer][name])
        for extract_no in (2, 3)
    )
    return f"""(
        WITH old AS MATERIALIZED {old_query},
        new AS MATERIALIZED ({new_query} {"UNION FROM old" if name == "dim_date" else ""})
        SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count,
               (SELECT count(*) FROM new ANTI JOIN old USING ({key_cols})) AS rows_added,
               (SELECT count(*) FROM old ANTI JOIN new USING ({key_cols})) AS rows_removed,
               (SELECT count(*) FROM (FROM new EXCEPT FROM old) SEMI JOIN old USING ({key_cols}))
                   AS rows_changed,
               {money(amount_col) if amount_col else "NULL::DECIMAL(18, 2)"} AS total,
               true AS equals_rebuild
        FROM new)"""


UPDATE_PER_TABLE_SQL = " UNION ALL ".join(
    _build_update_audit_query(layer, name)
    for layer in ("silver", "gold")
    for name in QUERIES_BY_LAYER[layer]
)
ROWS_PER_TABLE_SQL = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, count(*) AS row_count, true AS unchanged
        FROM ({query})"""
    for layer, tables in QUERIES_BY_LAYER.items()
    for name, query in tables.items()
)
RUN_LOG_AFTER_RESUME_SQL = f"""
    SELECT run_id, layer, if(failed, 'FAILED', 'SUCCESS') AS status, count(*) AS runs,
           sum(if(failed, 0, row_count))::BIGINT AS rows_written
    FROM (SELECT *, run_id = 'run_1' AND table_name = 'fact_cart_items' AS failed
          FROM ({ROWS_PER_TABLE_SQL})
          JOIN (VALUES ('run_1', 'bronze'), ('run_1', 'silver'), ('run_2', 'silver'),
                       ('run_2', 'gold')) AS started (run_id, layer) USING (layer))
    GROUP BY 1, 2, 3"""
REVENUE_RULE_COMPARISON_SQL = f"""
    SELECT {month("order_datetime")} AS month,
           count(DISTINCT order_id) FILTER ({VALID}) AS old_orders,
           count(DISTINCT order_id) FILTER ({DELIVERED}) AS new_orders,
           {money("line_total", VALID)} AS old_net_revenue,
           {money("line_total", DELIVERED)} AS new_net_revenue
    FROM ({FACT_ORDER_ITEMS}) GROUP BY 1"""
