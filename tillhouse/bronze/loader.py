"""Load source tables into the bronze layer, using a strategy suited to how each table changes.

A load commits its rows before saving its high-water mark. If it fails in between, the next load
extracts the same rows again, which is safe because writes are idempotent.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from tillhouse.bronze.lineage import VERSION, with_lineage
from tillhouse.functions.dates import utc_now, timestamp_ntz_literal
from tillhouse.parallel import run_concurrently
from tillhouse.sources.tables import CODE_LIST_NAMES, TABLES, Source
from tillhouse.storage import merge
from tillhouse.storage.control import HighWaterMark, TableRun
from tillhouse.storage.table import DEFAULT_LAYOUT, Layout, Snapshot, Table
from tillhouse.storage.warehouse import BRONZE, Warehouse

UPDATED_AT_COLUMN = "updated_at"
EPOCH = datetime(1970, 1, 1)


class LoadStrategy(StrEnum):
    FULL_RELOAD = "full_reload"
    UPSERT = "upsert"
    ID_MARK = "id"
    TIME_MARK = "timestamp"


LOAD_STRATEGIES = {
    # Small lookup tables: a full reload is simplest and also captures deletes.
    **dict.fromkeys(CODE_LIST_NAMES, LoadStrategy.FULL_RELOAD),
    "product_tax_profiles": LoadStrategy.FULL_RELOAD,
    "variant_attribute_values": LoadStrategy.FULL_RELOAD,
    # Mutable tables with no update timestamp to use as a watermark.
    "shop_orders": LoadStrategy.UPSERT,
    "payments": LoadStrategy.UPSERT,
    # Append-only tables with monotonically increasing ids.
    "order_items": LoadStrategy.ID_MARK,
    "customers": LoadStrategy.ID_MARK,
    "customer_addresses": LoadStrategy.ID_MARK,
    "products": LoadStrategy.ID_MARK,
    "product_variants": LoadStrategy.ID_MARK,
    # Mutable tables. Many rows share an update time, so the watermark breaks ties on the full key.
    "carts": LoadStrategy.TIME_MARK,
    "cart_items": LoadStrategy.TIME_MARK,
    "inventory": LoadStrategy.TIME_MARK,
}


def get_tables_by_strategy(*strategies: LoadStrategy) -> list[str]:
    return [
        name for name, strategy in LOAD_STRATEGIES.items() if strategy in strategies
    ]


def load_tables(
    warehouse: Warehouse,
    source: Source,
    run_id: str,
    table_names: Sequence[str] | None = None,
) -> dict[str, TableRun]:
    """Load the given tables (default: all) concurrently. One failure does not stop the others."""
    tasks = {
        name: partial(load_table, warehouse, source, name, run_id)
        for name in table_names or source.table_names
    }
    return run_concurrently(warehouse.spark, tasks)


def load_table(
    warehouse: Warehouse, source: Source, name: str, run_id: str
) -> TableRun:
    """Extract and write the source rows above the saved watermark, then advance the watermark."""
    with warehouse.log.run(BRONZE, name, run_id) as run:
        run.mark = get_watermark(warehouse, name)
        if _uses_upsert(name):
            source_df = source.read_in_key_ranges(name, above_watermark(name, run.mark))
        else:
            source_df = source.read(name)
        watermark = store_rows(warehouse, source_df, run, shuffle=False)
        save_watermark(warehouse, name, watermark)
        run.mark = watermark
    return run


def store_rows(
    warehouse: Warehouse,
    df: DataFrame,
    run: TableRun,
    shuffle: bool = True,
    all_new: bool = False,
) -> HighWaterMark | None:
    """Write the rows above the run's watermark to its table and return the next watermark to save.

    Set ``all_new`` to skip the lookup of existing keys when every key is known to be new.
    """
    name = run.table_name
    table = warehouse.table(BRONZE, name)
    is_new = above_watermark(name, run.mark)
    df = with_lineage(cast_flags_to_boolean(name, df.where(is_new)), run.run_id)
    if table.current() and VERSION in table.version().schema.names:
        df = df.withColumn(VERSION, lit(None).cast("int"))
    staged = _stage(table, name, df, shuffle)
    run.rows_extracted = staged.rows
    if all_new and staged.files:
        merge.append(table, staged)
        run.rows_written = staged.rows
    else:
        run.rows_written = _publish(table, name, staged, is_new)
    run.table_rows = table.version().rows
    return _get_max_watermark(name, staged) or run.mark


def get_watermark(warehouse: Warehouse, name: str) -> HighWaterMark | None:
    return warehouse.load_state.seed(
        name, LOAD_STRATEGIES[name], _get_initial_watermark(name)
    )


def save_watermark(
    warehouse: Warehouse, name: str, watermark: HighWaterMark | None
) -> None:
    """Save the table's watermark. ``None`` makes the next load extract all rows regardless of age."""
    warehouse.load_state.save(name, LOAD_STRATEGIES[name], watermark, utc_now())


def reset_table(warehouse: Warehouse, name: str, run_id: str) -> None:
    """Clear the watermark and truncate the table to force a full reload on the next run.

    Use this to recover late-arriving rows below the watermark. The watermark is cleared first, so
    a failure between the steps only causes a longer load; the reverse order would leave a data gap.
    """
    with warehouse.log.run(BRONZE, name, run_id) as run:
        save_watermark(warehouse, name, None)
        run.table_rows = warehouse.table(BRONZE, name).truncate().rows


def above_watermark(name: str, watermark: HighWaterMark | None) -> Column:
    """Build ``(time, key...) > watermark``, expanded for Parquet and database predicate pushdown."""
    if watermark is None:
        return lit(True)
    values = (
        (timestamp_ntz_literal(watermark.time), *watermark.ids)
        if watermark.time
        else watermark.ids
    )
    *leading_pairs, (last_column, last_value) = zip(
        map(col, get_watermark_columns(name)), values, strict=True
    )
    condition = last_column > last_value
    for column, value in reversed(leading_pairs):
        condition = (column >= value) & ((column > value) | condition)
    return condition


def cast_flags_to_boolean(name: str, df: DataFrame) -> DataFrame:
    """Cast flag columns to boolean, preserving nulls. This is bronze's only value transformation."""
    return df.withColumns(
        {flag: col(flag).cast("boolean") for flag in TABLES[name].flags}
    )


def _get_initial_watermark(name: str) -> HighWaterMark | None:
    zero_ids = (0,) * len(TABLES[name].key)
    initial_watermarks = {
        LoadStrategy.ID_MARK: HighWaterMark(None, zero_ids),
        LoadStrategy.TIME_MARK: HighWaterMark(EPOCH, zero_ids),
    }
    return initial_watermarks.get(LOAD_STRATEGIES[name])


def get_watermark_columns(name: str) -> tuple[str, ...]:
    key_columns = TABLES[name].key
    columns_by_strategy = {
        LoadStrategy.ID_MARK: key_columns,
        LoadStrategy.TIME_MARK: (UPDATED_AT_COLUMN, *key_columns),
    }
    return columns_by_strategy.get(LOAD_STRATEGIES[name], ())


def _uses_upsert(name: str) -> bool:
    return LOAD_STRATEGIES[name] in (LoadStrategy.UPSERT, LoadStrategy.TIME_MARK)


def _stage(table: Table, name: str, df: DataFrame, shuffle: bool) -> Snapshot:
    """Stage the rows and compute their maximum watermark in a single pass over the source."""
    layout = Layout(sort_by=TABLES[name].key) if _uses_upsert(name) else DEFAULT_LAYOUT
    watermark_columns = get_watermark_columns(name)
    if not watermark_columns:
        return table.stage(df, layout, shuffle)
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    max_watermark = to_json(F.max(struct(*watermark_columns)), json_options)
    return table.stage(df, layout, shuffle, mark=max_watermark)


def _get_max_watermark(name: str, staged: Snapshot) -> HighWaterMark | None:
    if not staged.metrics.get("mark"):
        return None
    values = json.loads(staged.metrics["mark"])
    updated_at = values.get(UPDATED_AT_COLUMN)
    ids = tuple(values[column] for column in TABLES[name].key)
    return HighWaterMark(updated_at and datetime.fromisoformat(updated_at), ids)


def _publish(table: Table, name: str, staged: Snapshot, is_new: Column) -> int:
    """Commit the staged rows to the table and return the number of rows written."""
    strategy = LOAD_STRATEGIES[name]
    key_columns = TABLES[name].key
    if strategy is LoadStrategy.ID_MARK:
        return merge.insert_missing(table, staged, key_columns, within=is_new)
    if strategy is LoadStrategy.FULL_RELOAD:
        table.replace(staged)
    else:
        merge.upsert(table, staged, key_columns)
    return staged.rows
