from __future__ import annotations

from tests.helpers import rows
from tillhouse.silver.history import (
    TRACKED_COLUMNS,
    filter_as_of_extract,
    write_order_history,
)
from tillhouse.sources.extracts import EXTRACT_NUMBERS


def test_scd2_history_records_tracked_changes_and_reconstructs_each_extract(
    warehouse, shop, deliver
):
    for extract_no, status in (
        (1, "PLACED"),
        (2, "ON_HOLD"),
        (2, "ON_HOLD"),
        (3, "PLACED"),
    ):
        shop.add("shop_orders", 1, order_status=status, extract_no=extract_no)
    shop.add("shop_orders", 2, customer_id=None)
    shop.add("shop_orders", 2, customer_id=None, payment_method="WALLET", extract_no=2)
    shop.add("shop_orders", 2, customer_id=7, extract_no=3).add(
        "shop_orders", 3, extract_no=2
    )
    extracts = deliver(shop)
    history = write_order_history(warehouse, extracts, "run")
    assert rows(history, "order_id", "version", "valid_from", "valid_to") == [
        (1, 1, 1, 2),
        (1, 2, 2, 3),
        (1, 3, 3, None),
        (2, 1, 1, 3),
        (2, 2, 3, None),
        (3, 1, 2, None),
    ]
    columns = ("order_id", *TRACKED_COLUMNS)
    for extract_no in EXTRACT_NUMBERS:
        snapshot = extracts.through(extract_no).read("shop_orders")
        assert rows(filter_as_of_extract(history, extract_no), *columns) == rows(
            snapshot, *columns
        )
