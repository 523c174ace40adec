"""CDC streams that upsert each row's highest version into bronze, regardless of arrival order.

A stream and batch loads may alternate on the same table. Batch loads do not record row versions,
so a batch-loaded row is overwritten by the next version from the stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from tillhouse.bronze.lineage import VERSION, with_lineage
from tillhouse.functions.measures import amount_if
from tillhouse.functions.rules import has_payment_status
from tillhouse.operators.picking import get_latest_records
from tillhouse.operators.ranges import key_ranges
from tillhouse.schema import INT, fields
from tillhouse.sources.extracts import EXTRACT_NO_COLUMN
from tillhouse.sources.tables import TABLES
from tillhouse.storage import merge
from tillhouse.storage.table import Layout, Table
from tillhouse.storage.warehouse import BRONZE, Warehouse
from tillhouse.streaming import blocks


def start_change_stream(
    warehouse: Warehouse, name: str, changes: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the latest version of each row into bronze table ``name``."""
    process_batch = partial(apply_changes, warehouse, name)
    return blocks.start(warehouse, f"{BRONZE}_{name}", changes, process_batch, interval)


def apply_changes(
    warehouse: Warehouse, name: str, block: DataFrame, number: int
) -> None:
    """Upsert the micro-batch records that are newer than the stored ones."""
    run_id = blocks.run_id(number)
    key_columns = TABLES[name].key
    with warehouse.log.run(BRONZE, name, run_id) as run:
        table = warehouse.table(BRONZE, name)
        if table.current():
            table.add_columns(fields(**{VERSION: INT}), defaults={})
        updates = with_lineage(get_newer_records(table, block, key_columns), run_id)
        staged = table.stage(updates, Layout(sort_by=key_columns))
        run.rows_written, run.table_rows = (
            staged.rows,
            merge.upsert(table, staged, key_columns).rows,
        )


def get_newer_records(
    table: Table, block: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the batch's latest record per key, unless that version or a later one is stored."""
    latest = get_latest_records(
        block, key_columns, EXTRACT_NO_COLUMN
    ).withColumnRenamed(EXTRACT_NO_COLUMN, VERSION)
    if not table.current():
        return latest
    pruned = table.read().where(key_ranges(block.select(*key_columns)))
    stored_versions = pruned.select(*key_columns, col(VERSION).alias("_stored"))
    # Semi-join first so Spark can broadcast a small micro-batch instead of shuffling the table.
    matched_versions = stored_versions.join(latest, list(key_columns), "left_semi")
    is_newer = col("_stored").isNull() | (col(VERSION) > col("_stored"))
    return (
        latest.join(matched_versions, list(key_columns), "left")
        .where(is_newer)
        .drop("_stored")
    )


def compute_payment_positions(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum paid and refunded amounts per order, including payments that arrive before the order."""
    payment_totals = payments.groupBy("order_id").agg(
        count("*").alias("payments"),
        amount_if("amount", has_payment_status("SUCCESS")).alias("success_amount"),
        amount_if("amount", has_payment_status("REFUNDED")).alias("refunded_amount"),
    )
    headers = orders.select("order_id", "order_status", "grand_total")
    return headers.join(payment_totals, "order_id", "full").fillna(
        0, payment_totals.drop("order_id").columns
    )
