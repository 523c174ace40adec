"""Resumable batched backfills. An interruption repeats one batch rather than the whole load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.bronze.loader import (
    above_watermark,
    get_watermark_columns,
    save_watermark,
    get_watermark,
    store_rows,
)
from tillhouse.operators.ordering import with_prefix_sums
from tillhouse.operators.ranges import key_ranges
from tillhouse.sources.tables import TABLES, Source
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import Snapshot, Table
from tillhouse.storage.warehouse import BRONZE, Warehouse

# Layer name for per-batch run log entries, which are written in addition to the run's own entry.
BATCH_LOG_TABLE = "bronze_batches"


def load_in_batches(
    warehouse: Warehouse,
    source: Source,
    name: str,
    run_id: str,
    batch_rows: int,
    additive: bool = False,
    **totals: Column,
) -> None:
    """Load the rows above the saved watermark in ascending batches of ``batch_rows``.

    Each batch is committed in full before the watermark advances to its maximum. After an
    interruption, the same call resumes at the batch whose watermark was not saved. Rows are ranked
    and checked against existing keys once per call.

    Each batch logs its number, its count of new keys and the table-level ``totals``. If those are
    ``additive`` (such as sums and counts), later batches read only the files they change.
    """
    watermark_columns = get_watermark_columns(name)
    table = warehouse.table(BRONZE, name)
    if not watermark_columns or batch_rows < 1:
        raise ValueError(
            "batches need a positive size and a table that is loaded by a mark"
        )
    with warehouse.log.run(BRONZE, name, run_id) as run, scratch_scope():
        run.mark = get_watermark(warehouse, name)
        is_pending = above_watermark(name, run.mark)
        loaded_count = table.read().where(~is_pending).count() if table.current() else 0
        pending_df = source.read(name).where(is_pending)
        # Ranking scans its input twice. Rereading files is fine, but avoid requerying a live database.
        pending_df = pending_df if pending_df.inputFiles() else materialize(pending_df)
        ranked_df, grand_totals = with_prefix_sums(
            pending_df, watermark_columns, {"_rank": lit(1)}
        )
        ranked_df, run.rows_extracted = materialize(ranked_df), grand_totals["_rank"]
        run.table_rows = table.version().rows if table.current() else 0
        overlapping_batches = _find_batches_with_existing_keys(
            table, ranked_df, TABLES[name].key, batch_rows
        )
        table_totals = None

        for offset in range(0, run.rows_extracted, batch_rows):
            with warehouse.log.run(BATCH_LOG_TABLE, name, run_id) as batch_run:
                batch_df = ranked_df.where(
                    col("_rank").between(offset, offset + batch_rows - 1)
                )
                batch_run.mark, previous_snapshot = run.mark, table.current()
                all_new = offset // batch_rows not in overlapping_batches
                watermark = store_rows(
                    warehouse, batch_df.drop("_rank"), batch_run, all_new=all_new
                )
                if additive and table_totals:
                    table_totals = _update_totals_incrementally(
                        table_totals, table, previous_snapshot, totals
                    )
                else:
                    table_totals = _compute_totals(table.read(), totals)
                batch_run.details = {
                    "batch_no": (loaded_count + offset) // batch_rows + 1,
                    "rows_inserted": batch_run.table_rows - run.table_rows,
                    **table_totals,
                }
                run.rows_written += batch_run.rows_written
                run.table_rows = batch_run.table_rows
                save_watermark(warehouse, name, watermark)
                run.mark = batch_run.mark = watermark


def _find_batches_with_existing_keys(
    table: Table, ranked_df: DataFrame, key_columns: Sequence[str], batch_rows: int
) -> set[int]:
    """Return the zero-based indexes of batches that contain a key already in the table.

    Batches cannot conflict with each other: a mutable source table has one row per key, and in
    append-only tables every id written is below the next batch's watermark.
    """
    if not (table.current() and table.version().rows):
        return set()
    existing_keys_df = (
        table.read()
        .where(key_ranges(ranked_df.select(*key_columns)))
        .select(*key_columns)
    )
    matched_df = ranked_df.join(existing_keys_df, list(key_columns), "left_semi")
    batches_df = matched_df.selectExpr(f"_rank DIV {batch_rows} AS batch").distinct()
    return {row.batch for row in batches_df.collect()}


def _compute_totals(
    df: DataFrame, totals: Mapping[str, Column]
) -> dict[str, float | None]:
    return dict(zip(totals, df.agg(*totals.values()).first())) if totals else {}


def _update_totals_incrementally(
    table_totals: Mapping[str, float | None],
    table: Table,
    previous_snapshot: Snapshot,
    totals: Mapping[str, Column],
) -> dict[str, float | None]:
    """Return ``table_totals`` adjusted for files removed and added since ``previous_snapshot``."""
    table_totals = dict(table_totals)
    removed_df, added_df = table.rewritten_since(previous_snapshot)
    for df, sign in ((removed_df, -1), (added_df, 1)):
        deltas = _compute_totals(df, totals) if df.inputFiles() else {}
        for name, value in deltas.items():
            if value is not None:
                table_totals[name] = (table_totals[name] or 0) + sign * value
    return table_totals
