from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, find_scans, get_shuffle_row_counts
from tillhouse.gold.layer import store_kpis
from tillhouse.incremental.updates import UPDATES, Increment
from tillhouse.operators.joins import filter_by_keys
from tillhouse.silver.star import DerivedStarSchema, store_star
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import GOLD, SILVER


def apply_update_twice(
    warehouse, extracts, layer: str, table_name: str, *columns
) -> list[tuple]:
    """Load extract 1 as batch 'old', apply extract 2 twice as 'new', and assert idempotency."""
    increment = Increment.of_pull(extracts, 2)
    store_tables = store_star if layer == SILVER else store_kpis
    store_tables(warehouse, DerivedStarSchema(increment.before), "old", [table_name])
    snapshots = []
    for _ in range(2):
        UPDATES[table_name](warehouse, increment, "new")
        snapshots.append(
            rows(warehouse.table(layer, table_name).read(), *columns, "_batch_id")
        )
    assert snapshots[0] == snapshots[1]
    return snapshots[0]


def test_late_arriving_address_with_lower_id_becomes_default(warehouse, shop, deliver):
    shop.account(5, "Moves/House", "old street").account(6, "Stays/Put", "same street")
    shop.add("customer_addresses", 1, customer_id=5, line1="late street", extract_no=2)
    shop.add("customer_addresses", 2, customer_id=99, extract_no=2)
    actual = apply_update_twice(
        warehouse, deliver(shop), SILVER, "dim_customer", "default_line1"
    )
    assert actual == [("late street", "new"), ("same street", "old")]


def test_cart_item_update_handles_late_changed_and_unknown_carts(
    warehouse, shop, deliver
):
    shop.add("carts", 1).add("carts", 2)
    for cart_item_id, cart_id in ((10, 1), (11, 1), (20, 2), (21, 2), (30, 3)):
        shop.add("cart_items", cart_item_id, cart_id=cart_id)
    shop.add("carts", 2, cart_status="EXPIRED", extract_no=2).add(
        "carts", 3, extract_no=2
    )
    shop.add("cart_items", 11, cart_id=99, extract_no=2)
    shop.add("cart_items", 21, cart_id=1, extract_no=2)
    columns = ("cart_item_id", "cart_status")
    assert apply_update_twice(
        warehouse, deliver(shop), SILVER, "fact_cart_items", *columns
    ) == [
        (10, "ACTIVE", "old"),
        (20, "EXPIRED", "new"),
        (21, "ACTIVE", "new"),
        (30, "ACTIVE", "new"),
    ]


def test_order_date_correction_recomputes_old_and_new_dates(warehouse, shop, deliver):
    for day in (1, 2, 3):
        shop.order(day, 10 * day, order_datetime=f"2025-03-0{day}")
    shop.order(1, order_datetime="2025-03-02", extract_no=2)
    shop.order(7, order_datetime="2025-03-03", extract_no=2)
    columns = (F.day("order_date"), "net_revenue")
    actual = apply_update_twice(
        warehouse, deliver(shop), GOLD, "daily_sales_summary", *columns
    )
    assert actual == [(2, 30, "new"), (3, 30, "old")]


def test_read_matching_filters_on_latest_versions_only(
    large_scale_spark, shop, deliver
):
    shop.add("cart_items", 1, cart_id=7).add("cart_items", 1, cart_id=8, extract_no=2)
    shop.add("cart_items", 2, cart_id=8)
    for _ in range(3_000):
        shop.add("cart_items", 2, cart_id=7, extract_no=2)
    extracts = Extracts(large_scale_spark, deliver(shop).folder)
    cart_keys_df = large_scale_spark.range(7, 8).toDF("cart_id")
    assert rows(
        extracts.read_matching("cart_items", cart_keys_df), "cart_item_id", "cart_id"
    ) == [(2, 7)]


@pytest.mark.parametrize(
    ("layer", "name", "key"),
    [
        (SILVER, "dim_customer", "customer_id"),
        (SILVER, "fact_cart_items", "cart_id"),
        (SILVER, "fact_order_items", "order_id"),
        (GOLD, "daily_sales_summary", "order_id"),
    ],
)
def test_change_filters_are_pushed_down_to_every_history_scan(
    warehouse, shop, deliver, written_plans, layer, name, key
):
    for record_id, extract_no in ((1, 1), (700, 2)):
        shop.order(record_id, 10, extract_no=extract_no).account(
            record_id, "A/B", extract_no=extract_no
        )
        shop.add("carts", record_id, extract_no=extract_no).add(
            "cart_items", record_id, cart_id=record_id
        )
    increment = Increment.of_pull(deliver(shop), 2)
    store_tables = store_star if layer == SILVER else store_kpis
    store_tables(warehouse, DerivedStarSchema(increment.before), "old", [name])
    written_plans.clear()
    UPDATES[name](warehouse, increment, "new")

    increment_filter = "GreaterThanOrEqual(extract_no,2)"
    history_scans = [
        scan
        for scan in find_scans(written_plans, "/extracts/")
        if increment_filter not in scan
    ]
    assert any(f"GreaterThanOrEqual({key},700)" in scan for scan in history_scans)
    assert all(
        ",700)" in scan or "(order_datetime,2025-03-10" in scan
        for scan in history_scans
    )


def test_filter_by_keys_shuffles_few_unmatched_rows(large_scale_spark):
    history_df = large_scale_spark.range(40_000).selectExpr(
        "id AS line_id", "id DIV 2 AS cart_id"
    )
    cart_keys_df = large_scale_spark.range(0, 20_000, 20).toDF("cart_id")
    filtered_df = filter_by_keys(
        history_df, cart_keys_df.union(cart_keys_df), spread_by="line_id"
    )
    assert rows(filtered_df) == [
        (line_id, line_id // 2) for line_id in range(40_000) if line_id % 40 < 2
    ]
    assert max(get_shuffle_row_counts(filtered_df)) < 6_000
