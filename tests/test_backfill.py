"""Tests for table scans and per-batch logging during a backfill."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.helpers import rows, values
from tillhouse.bronze.backfill import BATCH_LOG_TABLE, load_in_batches
from tillhouse.bronze.loader import load_table
from tillhouse.functions.measures import total
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import BRONZE


def read_batch_log(warehouse, *detail_fields: str) -> list[tuple]:
    """Return the requested detail fields for each batch, ordered by batch number."""
    batches = warehouse.log.read().where(col("layer") == BATCH_LOG_TABLE)
    log_rows = rows(
        batches, *(f"details.{name}" for name in ("batch_no", *detail_fields))
    )
    return [row[1:] for row in log_rows]


def test_batch_does_not_rescan_previous_batches(warehouse, shop, deliver, monkeypatch):
    scanned_files, original_scan = [], Table.scan

    def recording_scan(table, snapshot, only=None):
        scanned_files.extend(snapshot.files if only is None else only)
        return original_scan(table, snapshot, only)

    monkeypatch.setattr(Table, "scan", recording_scan)
    for line_id in range(1, 7):
        shop.add("cart_items", line_id, qty=line_id)
    extracts = deliver(shop)
    load_in_batches(
        warehouse, extracts, "cart_items", "a", 2, additive=True, units=total("qty")
    )
    assert sorted(scanned_files) == sorted(
        warehouse.table(BRONZE, "cart_items").version().files
    )
    assert read_batch_log(warehouse, "units") == [(3,), (10,), (21,)]


def test_later_batch_upserts_changed_row(warehouse, shop, deliver):
    shop.add("cart_items", 1, qty=10).add("cart_items", 2, qty=20)
    for day, line_id, qty in ((11, 3, None), (12, 1, 4), (12, 1, 4), (13, 4, 1)):
        shop.add(
            "cart_items", line_id, qty=qty, updated_at=f"2025-03-{day}", extract_no=2
        )
    extracts = deliver(shop)
    load_table(warehouse, extracts.pull(1), "cart_items", "a")
    load_in_batches(
        warehouse, extracts, "cart_items", "b", 1, additive=True, units=F.sum("qty")
    )
    stored_rows = rows(warehouse.read(BRONZE, "cart_items"), "cart_item_id", "qty")
    assert stored_rows == [(1, 4), (2, 20), (3, None), (4, 1)]
    assert read_batch_log(warehouse, "rows_inserted", "units") == [
        (1, 30),
        (0, 24),
        (1, 25),
    ]


def test_skips_null_ids_and_cross_batch_duplicates(warehouse, shop, deliver):
    for line_id in (None, 1, 1, 2, 3, 3):
        shop.add("order_items", line_id)
    extracts = deliver(shop)
    load_in_batches(
        warehouse, extracts, "order_items", "a", 2, additive=True, units=total("qty")
    )
    assert values(warehouse.read(BRONZE, "order_items"), "order_item_id") == [
        1,
        1,
        2,
        3,
    ]
    assert read_batch_log(warehouse, "rows_inserted", "units") == [
        (2, 2),
        (2, 4),
        (0, 4),
    ]


def test_non_additive_aggregates_are_computed_over_full_table(warehouse, shop, deliver):
    extracts = deliver(shop.add("order_items", 1, qty=5).add("order_items", 2, qty=3))
    load_in_batches(warehouse, extracts, "order_items", "a", 1, largest=F.max("qty"))
    assert read_batch_log(warehouse, "largest") == [(5,), (5,)]


def test_empty_source_produces_no_batches(warehouse, shop, deliver):
    extracts = deliver(shop)
    load_in_batches(
        warehouse, extracts, "cart_items", "a", 2, additive=True, units=total("qty")
    )
    assert rows(warehouse.log.read(), "layer", "status", "table_rows") == [
        (BRONZE, "SUCCESS", 0)
    ]
