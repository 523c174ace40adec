"""DuckDB reference queries that give the expected output of the bronze jobs in tests."""

from __future__ import annotations

from tillhouse.sources.sql import KEYS, RAW_TABLES, current

LINEAGE_COLUMNS = "'mysql' AS _source_system, 'run_' || extract_no AS _batch_id"
ID_WATERMARK_TABLES = (
    "order_items",
    "customers",
    "customer_addresses",
    "products",
    "product_variants",
)
TIMESTAMP_WATERMARK_TABLES = ("carts", "cart_items")


def rows_above_watermark_sql(
    table: str, watermark_expr: str, initial_watermark: str
) -> str:
    """Build a subquery for the rows above the maximum watermark of all earlier extracts."""
    return f"""(
        SELECT DISTINCT * FROM {table} AS t
        WHERE {watermark_expr} > greatest(
            {initial_watermark}, (SELECT max({watermark_expr}) FROM {table} WHERE extract_no < t.extract_no)))"""


def taken(table: str) -> str:
    if table in ID_WATERMARK_TABLES:
        return rows_above_watermark_sql(table, KEYS[table], "0")
    return rows_above_watermark_sql(
        table, f"[epoch_us(updated_at), {KEYS[table]}]", "[0, 0]"
    )


def latest_records_sql(relation: str, key: str, replace_clause: str = "") -> str:
    return f"""
        SELECT * EXCLUDE (extract_no) {replace_clause}, {LINEAGE_COLUMNS} FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY extract_no DESC) = 1"""


def _watermarks_sql(table: str) -> str:
    uses_timestamp = table in TIMESTAMP_WATERMARK_TABLES
    timestamp_expr = "epoch_us(updated_at)" if uses_timestamp else "0"
    watermark_expr = f"coalesce(max([{timestamp_expr}, {KEYS[table]}]) FILTER (extract_no <= run_no), [0, 0])"
    return f"""
        SELECT '{table}' AS table_name, run_no,
               '{"timestamp" if uses_timestamp else "id"}' AS watermark_type,
               count(*) FILTER (extract_no = run_no) AS rows_extracted, ({watermark_expr})[2] AS last_id,
               CASE WHEN {uses_timestamp} THEN make_timestamp(({watermark_expr})[1]) END AS last_timestamp
        FROM (VALUES (1), (2), (3)) AS runs (run_no) LEFT JOIN {taken(table)} ON true
        GROUP BY run_no"""


def resumed_backfill_batches_sql(
    batch_size: int | str = "greatest(10000, (count(*) + 7) // 8)",
) -> str:
    return " UNION ALL ".join(
        _batches_sql(table, batch_size) for table in ("order_items", "cart_items")
    )


def _batches_sql(table: str, batch_size: int | str) -> str:
    uses_timestamp = table in TIMESTAMP_WATERMARK_TABLES
    watermark_expr = (
        f"[{'epoch_us(updated_at)' if uses_timestamp else 0}, {KEYS[table]}]"
    )
    return f"""(
        WITH numbered AS (
            SELECT qty, {watermark_expr} AS mark,
                   1 + (row_number() OVER (ORDER BY {watermark_expr}) - 1)
                       // (SELECT DISTINCT {batch_size} FROM {current(table)}) AS n
            FROM {current(table)} WHERE {watermark_expr} > [0, 0]),
        batches AS (
            SELECT n, count(*) AS taken, max(mark) AS own_mark, max(n) OVER () // 2 + 1 AS stop,
                   coalesce(lag(max(mark)) OVER (ORDER BY n), [0, 0]) AS mark_before,
                   sum(count(*)) OVER (ORDER BY n) AS held, sum(sum(qty)) OVER (ORDER BY n) AS units
            FROM numbered GROUP BY n)
        SELECT '{table}' AS table_name, 'run_' || run AS run_id, n::INT AS batch_no,
               taken AS rows_extracted, if(n = stop AND run = 2, 0, taken) AS rows_inserted,
               saved[2] AS last_id, if({uses_timestamp}, make_timestamp(saved[1]), NULL) AS last_timestamp,
               held::BIGINT AS table_rows, units::BIGINT AS table_units
        FROM (SELECT *, if(n = stop AND run = 1, mark_before, own_mark) AS saved
              FROM batches, (VALUES (1), (2)) AS runs (run)
              WHERE if(run = 1, n <= stop, n >= stop)))"""


RESUMED_BACKFILL_BATCHES = resumed_backfill_batches_sql()
LOOKUP_TABLE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, 'mysql' AS _source_system, 'run_2' AS _batch_id,
               count(*) AS row_count FROM {relation} HAVING count(*) > 0"""
    for name, relation in RAW_TABLES.items()
    if name not in KEYS
)
RAW_ORDERS = latest_records_sql("shop_orders", "order_id")
RAW_PAYMENTS = latest_records_sql("payments", "payment_id")
RAW_ORDER_ITEMS = latest_records_sql(taken("order_items"), "order_item_id")
RAW_CUSTOMERS = f"""
    SELECT * EXCLUDE (reviewed_person_id) FROM ({latest_records_sql(taken("customers"), "customer_id")})"""
RAW_CUSTOMER_ADDRESSES = latest_records_sql(
    taken("customer_addresses"), "address_id", "REPLACE (is_default <> 0 AS is_default)"
)
RAW_CARTS = latest_records_sql(taken("carts"), "cart_id")
RAW_CART_ITEMS = latest_records_sql(taken("cart_items"), "cart_item_id")
RAW_CATALOG = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {KEYS[table]} AS row_id, product_id, {label_column} AS label,
               is_active <> 0 AS is_active, created_at, {LINEAGE_COLUMNS} FROM {taken(table)}"""
    for table, label_column in (
        ("products", "product_name"),
        ("product_variants", "sku"),
    )
)
WATERMARKS_PER_RUN = " UNION ALL ".join(
    map(_watermarks_sql, ID_WATERMARK_TABLES + TIMESTAMP_WATERMARK_TABLES)
)
INTERRUPTED_LOAD_ATTEMPTS = f"""
    SELECT run_id, status,
           count(*) FILTER (extract_no = pull) AS rows_extracted,
           count(*) FILTER (extract_no = pull AND run_id <> 'run_2_retry') AS rows_inserted,
           coalesce(max(order_item_id) FILTER (extract_no <= marked_pull), 0) AS last_id,
           count(*) FILTER (extract_no <= pull) AS table_rows
    FROM (VALUES ('run_1', 'SUCCESS', 1, 1), ('run_2', 'FAILED', 2, 1),
                 ('run_2_retry', 'SUCCESS', 2, 2), ('run_3', 'SUCCESS', 3, 3)
         ) AS attempts (run_id, status, pull, marked_pull)
    LEFT JOIN {taken("order_items")} ON true
    GROUP BY run_id, status"""
REPAIRED_CART_ITEMS = f"""
    SELECT cart_item_id, if(o.qty IS NULL, 'missing', 'stale') AS problem,
           o.qty AS old_qty, o.updated_at AS old_updated_at, n.qty, n.updated_at
    FROM (SELECT * EXCLUDE (extract_no) FROM {current("cart_items")}
          EXCEPT SELECT * EXCLUDE (_source_system, _batch_id) FROM ({RAW_CART_ITEMS})) AS n
    LEFT JOIN ({RAW_CART_ITEMS}) AS o USING (cart_item_id)"""
PAYMENTS_WITH_ADDED_LINEAGE = f"""
    SELECT payment_id, payment_status, amount, paid_at, _source_system,
           nullif(_batch_id, 'run_1') AS _batch_id
    FROM ({RAW_PAYMENTS})"""
