from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from tests.helpers import (
    rows,
    find_scans,
    find_shuffles,
    spark_result,
    sql_result,
    values,
)
from tests.shop import Shop
from tillhouse.bronze.deliveries import (
    DeliverySource,
    ColumnReplacement,
    store_delivery,
)
from tillhouse.bronze.jobs import backfill_in_batches
from tillhouse.bronze.lineage import add_lineage_columns
from tillhouse.bronze.loader import load_table, load_tables, reset_table
from tillhouse.bronze.sql import resumed_backfill_batches_sql
from tillhouse.parallel import JobsFailedError
from tillhouse.schema import SchemaMismatchError
from tillhouse.sources.tables import INVENTORY, Source
from tillhouse.storage.control import HighWaterMark
from tillhouse.storage.faults import (
    InjectedFaultError,
    inject_table_open_failure,
    inject_watermark_write_failure,
)
from tillhouse.storage.warehouse import BRONZE


@dataclass
class SingleTableSource(Source):
    rows: DataFrame

    def read(self, name: str) -> DataFrame:
        return self.rows


def read_lineage(warehouse, table_name: str, key_column: str) -> list[tuple]:
    return rows(warehouse.table(BRONZE, table_name).read(), key_column, "_batch_id")


def test_rows_at_watermark_timestamp_load_if_id_is_higher(warehouse, shop, deliver):
    watermark_ts = "2025-03-10 00:00:00.000123"
    shop.add("carts", 5, updated_at=watermark_ts).add(
        "carts", 90, updated_at="2025-03-09"
    )
    for cart_id in (4, 5, 6):
        shop.add("carts", cart_id, updated_at=watermark_ts, extract_no=2)
    extracts = deliver(shop.add("carts", 1, updated_at="2025-03-11", extract_no=2))

    first_run = load_table(warehouse, extracts.pull(1), "carts", "a")
    second_run = load_table(warehouse, extracts.pull(2), "carts", "b")
    assert first_run.mark == HighWaterMark(datetime.fromisoformat(watermark_ts), (5,))
    assert second_run.mark == HighWaterMark(datetime(2025, 3, 11), (1,))
    assert read_lineage(warehouse, "carts", "cart_id") == [
        (1, "b"),
        (5, "a"),
        (6, "b"),
        (90, "a"),
    ]


def test_inventory_watermark_uses_composite_key(spark, warehouse):
    def load_inventory(on_hand: int, *keys: tuple[int, int]) -> None:
        inventory_rows = [(*key, on_hand, 0, datetime(2025, 3, 10)) for key in keys]
        source = SingleTableSource(
            spark.createDataFrame(inventory_rows, INVENTORY.schema)
        )
        load_table(warehouse, source, "inventory", "a")

    load_inventory(10, (2, 5))
    load_inventory(20, (1, 9), (2, 4), (2, 5), (2, 6), (3, 1))
    stored_rows = rows(
        warehouse.read(BRONZE, "inventory"), "warehouse_id", "variant_id", "on_hand"
    )
    assert stored_rows == [(2, 5, 10), (2, 6, 20), (3, 1, 20)]


def test_late_arriving_id_is_missed_until_backfill(warehouse, shop, deliver):
    extracts = deliver(shop.add("customers", 9).add("customers", 5, extract_no=2))
    load_table(warehouse, extracts.pull(1), "customers", "a")
    incremental_run = load_table(warehouse, extracts.pull(2), "customers", "b")
    assert (incremental_run.rows_extracted, incremental_run.mark) == (
        0,
        HighWaterMark(None, (9,)),
    )

    reset_table(warehouse, "customers", "reset")
    assert load_table(warehouse, extracts, "customers", "c").mark == HighWaterMark(
        None, (9,)
    )
    assert read_lineage(warehouse, "customers", "customer_id") == [(5, "c"), (9, "c")]


@pytest.mark.parametrize("name", ["order_items", "cart_items", "payments"])
def test_watermark_write_failure_causes_no_data_loss_or_duplicates(
    warehouse, shop, deliver, name
):
    extracts = deliver(shop.add(name, 1).add(name, 2, extract_no=2))
    load_table(warehouse, extracts.pull(1), name, "a")
    with pytest.raises(InjectedFaultError):
        load_table(
            inject_watermark_write_failure(warehouse), extracts.pull(2), name, "b"
        )

    load_table(warehouse, deliver(Shop().add(name, 3, extract_no=2)).pull(2), name, "c")
    assert [row[0] for row in rows(warehouse.read(BRONZE, name))] == [1, 2, 3]
    statuses = rows(warehouse.log.read(), "run_id", "status")
    assert statuses == [("a", "SUCCESS"), ("b", "FAILED"), ("c", "SUCCESS")]


def test_upsert_overwrites_with_nulls_and_counts_duplicates_once(
    warehouse, shop, deliver
):
    shop.add("payments", 1, gateway_ref="g1").add("payments", 2, gateway_ref="g2")
    extracts = deliver(
        shop.add("payments", 1, extract_no=2).add("payments", 1, extract_no=2)
    )
    for extract_no in (1, 2, 2):
        run = load_table(
            warehouse, extracts.pull(extract_no), "payments", f"run_{extract_no}"
        )
    stored_rows = rows(
        warehouse.table(BRONZE, "payments").read(), "gateway_ref", "_batch_id"
    )
    assert stored_rows == [(None, "run_2"), ("g2", "run_1")]
    assert (run.rows_extracted, run.table_rows) == (1, 2)


def test_casts_flags_to_boolean_and_preserves_nulls(warehouse, shop, deliver):
    for product_id, flag in enumerate((0, 1, -3, None), 1):
        shop.add("products", product_id, is_active=flag)
    load_table(warehouse, deliver(shop), "products", "a")
    stored_rows = rows(warehouse.read(BRONZE, "products"), "product_id", "is_active")
    assert stored_rows == [(1, False), (2, True), (3, True), (4, None)]


def test_table_failure_is_isolated_and_other_runs_are_recorded(
    warehouse, shop, deliver
):
    faulty_warehouse = inject_table_open_failure(warehouse, (BRONZE, "carts"))
    with pytest.raises(JobsFailedError) as exc_info:
        load_tables(
            faulty_warehouse,
            deliver(shop),
            "a",
            ["carts", "payments", "brands", "customers"],
        )
    assert list(exc_info.value.errors) == ["carts"]
    completed_loads = warehouse.load_state.read().where("last_run_at IS NOT NULL")
    assert rows(completed_loads, "table_name", "watermark_type") == [
        ("brands", "full_reload"),
        ("customers", "id"),
        ("payments", "upsert"),
    ]


def test_adding_lineage_twice_preserves_ingestion_timestamp(warehouse, shop, deliver):
    table = warehouse.table(BRONZE, "payments")
    table.overwrite(deliver(shop.add("payments", 1)).read("payments"))
    add_lineage_columns(table)
    [ingested_at] = values(table.read(), "_ingested_at")
    add_lineage_columns(table)
    assert ingested_at is not None
    stored_rows = rows(table.read(), "_ingested_at", "_source_system", "_batch_id")
    assert stored_rows == [(ingested_at, "mysql", None)]


@pytest.mark.parametrize("extracts", ["sample", "awkward"])
def test_interrupted_backfill_resumes_from_last_batch(spark, folders, extracts):
    row_count = spark.read.parquet(f"{folders[extracts]}/cart_items.parquet").count()
    result_df = backfill_in_batches(spark, folders[extracts], batch_rows=row_count // 5)
    assert spark_result(result_df) == sql_result(
        folders[extracts], resumed_backfill_batches_sql(row_count // 5)
    )


def test_unknown_columns_are_stored_but_require_mapping_to_read(
    spark, warehouse, shop, deliver
):
    payments = deliver(shop.add("payments", 1, amount=1).add("payments", 2)).read(
        "payments"
    )
    drifted_df = (
        payments.where("payment_id = 2").selectExpr("*", "250 AS cents").drop("amount")
    )
    for delivery_no, delivery in ((9, payments), (10, drifted_df)):
        store_delivery(warehouse, "payments", delivery_no, delivery, "a")
    with pytest.raises(
        SchemaMismatchError, match="delivery 10 .* amount is missing.* cents is int"
    ):
        DeliverySource(warehouse).read("payments")
    replacements = {
        "payments": {"cents": ColumnReplacement("amount", lambda cents: cents / 100)}
    }
    assert values(
        DeliverySource(warehouse, replacements).read("payments"), "amount"
    ) == [1, 2.5]


def test_history_load_shuffles_once_and_incremental_load_pushes_down_key_filter(
    warehouse, shop, deliver, written_plans
):
    shop.add("carts", 1).add("carts", 1, cart_status="EXPIRED", extract_no=2)
    load_table(warehouse, deliver(shop), "carts", "a")
    assert len(find_shuffles(written_plans, "cart_status")) == 1

    written_plans.clear()
    increment = Shop().add("carts", 700).add("carts", 701)
    increment.add("carts", 701, updated_at="2001-01-01", extract_no=2)
    load_table(warehouse, deliver(increment), "carts", "b")
    (scan,) = find_scans(written_plans, "/extracts/")
    assert "GreaterThanOrEqual(cart_id,700)" in scan
    stored_rows = rows(warehouse.read(BRONZE, "carts"), "cart_id", "cart_status")
    assert stored_rows == [(1, "EXPIRED"), (700, "ACTIVE")]


def test_extract_is_deduplicated_and_sorted_in_one_shuffle(
    warehouse, shop, deliver, written_plans
):
    shop.add("carts", 2).add("carts", 1).add("carts", 2).add("carts", 3, extract_no=2)
    load_table(warehouse, deliver(shop).pull(1), "carts", "a")
    assert [row.cart_id for row in warehouse.read(BRONZE, "carts").collect()] == [1, 2]
    assert len(find_shuffles(written_plans, "cart_status")) == 1
