from __future__ import annotations

import re
from datetime import date, datetime
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.helpers import explain_plan, rows, values
from tests.shop import Shop
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.reports.sales import last_days_by_channel
from tillhouse.serving import copies
from tillhouse.silver.star import DerivedStarSchema, StoredStar
from tillhouse.storage.catalog import get_registered_table
from tillhouse.storage.faults import InjectedFaultError
from tillhouse.storage.warehouse import SERVING

FACT = "fact_order_items"


@pytest.fixture
def star(shop, deliver):
    order_specs = [
        ("03-01", "WEB"),
        ("03-02", "KIOSK"),
        ("03-03", "WEB"),
        ("04-01", "WEB"),
    ]
    for order_id, (day, channel) in enumerate(order_specs, 1):
        shop.order(order_id, 10, 20, order_datetime=f"2025-{day}", channel=channel)
    return DerivedStarSchema(
        deliver(shop.account(1, "Tax/Payer", pan="AAAAA0000A", gstin="00AAAAA"))
    )


def read_stored_march_order_ids(warehouse) -> list[int]:
    [path] = (
        path for path in warehouse.read(SERVING, FACT).inputFiles() if "2025-03" in path
    )
    return pq.ParquetFile(unquote(urlparse(path).path)).read()["order_id"].to_pylist()


def test_publish_drops_tax_ids_and_registers_table_statistics(spark, warehouse, star):
    for run_id in "ab":
        report_df = copies.publish_serving_tables(
            warehouse, star, run_id, ["dim_customer", FACT]
        )
    assert rows(report_df, "copy_rows", "copy_max_time") == [
        (1, None),
        (8, datetime(2025, 4, 1)),
    ]
    database = f"{warehouse.catalog_prefix}{SERVING}"
    assert not {"pan", "gstin"} & set(spark.table(f"{database}.dim_customer").columns)
    backing_table = get_registered_table(warehouse, SERVING, FACT)
    stats_df = spark.sql(f"DESCRIBE EXTENDED {backing_table}").where(
        "col_name = 'Statistics'"
    )
    assert stats_df.first().data_type.endswith(" 8 rows")


def test_failed_reconciliation_raises_with_all_mismatches(
    warehouse, star, deliver, monkeypatch
):
    table_names = ["dim_customer", "fact_payments", FACT]
    copies.publish_serving_tables(warehouse, star, "a", table_names)
    deliver(
        Shop()
        .account(2, "One/More")
        .order(4, order_datetime="2025-04-01 05:30", extract_no=2)
    )
    monkeypatch.setattr(copies, "publish_copy", lambda *_: None)
    with pytest.raises(CheckFailedError) as exc_info:
        copies.publish_serving_tables(warehouse, star, "b", table_names)
    assert values(exc_info.value.mismatches, "table_name") == ["dim_customer", FACT]


def test_clustering_sorts_within_partitions_and_preserves_rows(warehouse, star):
    copies.publish_serving_tables(
        warehouse, star, "a", list(copies.FACT_CLUSTERING_SPECS)
    )
    rows_before = rows(warehouse.read(SERVING, FACT))
    assert read_stored_march_order_ids(warehouse) == [1, 1, 2, 2, 3, 3]

    copies.cluster_facts(warehouse, "b")
    assert read_stored_march_order_ids(warehouse) == [2, 2, 3, 3, 1, 1]
    assert rows(warehouse.read(SERVING, FACT)) == rows_before
    [(_, *counts, size_bytes)] = rows(copies.get_table_sizes(warehouse, [FACT]))
    assert counts == [8, 2, 2] and size_bytes > 0


def test_status_update_rewrites_one_partition_and_is_visible_to_sql_readers(
    spark, warehouse, star
):
    copies.publish_copy(warehouse, star, FACT, "a")
    table = warehouse.table(SERVING, FACT)
    view_name = f"{warehouse.catalog_prefix}{SERVING}.{FACT}"
    before = table.version()
    assert spark.table(view_name).count() == 8

    assert [
        copies.set_order_status(warehouse, 2, "RETURNED", run_id) for run_id in "bc"
    ] == [2, 0]
    after = table.version()
    assert after.number == before.number + 1
    assert (
        after.partitions()["month=2025-04-01"]
        == before.partitions()["month=2025-04-01"]
    )
    for fact_df in (table.read(), spark.table(view_name)):
        assert values(fact_df.where("order_status = 'RETURNED'"), "order_id") == [2, 2]
        assert fact_df.count() == 8


def test_last_days_report_prunes_month_partitions(warehouse, shop, deliver):
    for order_id, day in enumerate(("01-15", "02-21", "02-22", "03-01"), 1):
        shop.order(order_id, 10, order_datetime=f"2025-{day}")
    copies.publish_copy(warehouse, DerivedStarSchema(deliver(shop)), FACT, "a")
    report_df = last_days_by_channel(StoredStar(warehouse, SERVING), days=7)
    assert rows(report_df) == [("WEB", 20, 2)]
    assert re.search(
        r"PartitionFilters: .*month#\d+ >= 2025-02-01", explain_plan(report_df)
    )


def test_date_range_query_prunes_month_partitions(warehouse, star):
    copies.publish_copy(warehouse, star, FACT, "a")
    orders_df = StoredStar(warehouse, SERVING).orders_between(
        date(2025, 3, 2), date(2025, 3, 3)
    )
    assert values(orders_df, "order_id") == [2, 3]
    assert re.search(
        r"PartitionFilters: .*month#\d+ <= 2025-03-03", explain_plan(orders_df)
    )


def test_sql_readers_see_previous_version_if_any_catalog_step_fails(
    spark, warehouse, star, deliver, monkeypatch
):
    copies.publish_copy(warehouse, star, FACT, "a")
    deliver(Shop().order(9, 10))
    view_name = f"{warehouse.catalog_prefix}{SERVING}.{FACT}"
    original_sql = spark.sql
    for step in ("CREATE TABLE", "ALTER TABLE", "ANALYZE", "CREATE OR REPLACE VIEW"):

        def failing_sql(statement: str, step: str = step):
            if statement.startswith(step):
                raise InjectedFaultError(step)
            return original_sql(statement)

        with monkeypatch.context() as patch, pytest.raises(InjectedFaultError):
            patch.setattr(spark, "sql", failing_sql)
            copies.publish_copy(warehouse, star, FACT, "b")
        assert spark.table(view_name).count() == 8
    copies.publish_copy(warehouse, star, FACT, "c")
    assert spark.table(view_name).count() == 9
