"""Test streaming queries across micro-batches, failures, restarts and replays."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import date_add, lit

from tests.helpers import rows, find_scans, values
from tests.shop import Shop
from tillhouse.bronze.loader import load_table
from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.silver.star import DerivedStarSchema, store_star
from tillhouse.storage import merge
from tillhouse.storage.faults import InjectedFaultError
from tillhouse.storage.scratch import get_shared_folder
from tillhouse.storage.warehouse import BRONZE, IDENTITY, ROLLUPS
from tillhouse.streaming import accounts, blocks, changes, feeds, summaries, windows
from tillhouse.streaming.blocks import await_streams

DAY = date(2025, 3, 10)


@pytest.fixture
def with_replay(monkeypatch):
    """Fail a stream after applying micro-batch 1 but before Spark commits it, then restart it."""
    original_start = blocks.start

    def failing_start(warehouse, name, stream_df, process_batch, *args, **kwargs):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InjectedFaultError("stopped on purpose")

        return original_start(
            warehouse, name, stream_df, process_then_fail, *args, **kwargs
        )

    def run_with_replay(start_stream):
        with monkeypatch.context() as patch:
            patch.setattr(blocks, "start", failing_start)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                await_streams(start_stream())
        await_streams(start_stream())

    return run_with_replay


def test_new_lines_and_backfill_are_applied_exactly_once(
    warehouse, deliver, with_replay
):
    extracts = deliver(Shop().order(1, 1).order(2, 1_000, order_status="CANCELLED"))
    for line_id, total in ((5, 10), (4, 20), (3, 40)):
        deliver(Shop().add("order_items", line_id, line_total=total, extract_no=2))
    summary = RevenueSummary(warehouse)
    backfill_df = extracts.pull(1).read("order_items")
    stream_df = extracts.after(1).stream("order_items", files_per_block=1)
    with_replay(
        lambda: summaries.start_new_lines_stream(
            summary, backfill_df, stream_df, extracts
        )
    )
    assert rows(summary.daily()) == [(DAY, "WEB", 71, 4, 4)]


@pytest.fixture
def follow_orders(warehouse, deliver):
    """Return a function that starts a stream of order updates.

    Order 1 changes channel, order 2 is returned, and order 3's latest version arrives first.
    The second and third micro-batches both contain duplicates.
    """
    first_batch = (
        Shop().order(1, 1, 1, channel="KIOSK").order(2, 10).order(3, 100, extract_no=3)
    )
    second_batch = (
        Shop().order(1, extract_no=2).order(3, order_status="CANCELLED", extract_no=2)
    )
    second_batch.order(2, order_status="RETURNED", extract_no=2).order(1, extract_no=2)
    third_batch = Shop().order(1, channel="KIOSK").order(2)
    for batch in (first_batch, second_batch, third_batch):
        extracts = deliver(batch)
    updates_df = extracts.stream("shop_orders", files_per_block=1)
    return lambda: summaries.start_order_updates_stream(
        RevenueSummary(warehouse), updates_df, extracts
    )


def test_latest_order_version_supersedes_older_regardless_of_arrival_order(
    warehouse, follow_orders, with_replay
):
    with_replay(follow_orders)
    assert rows(RevenueSummary(warehouse).daily()) == [(DAY, "WEB", 102, 3, 3)]


def test_stream_recovers_from_failure_between_summary_and_ledger_writes(
    warehouse, follow_orders, monkeypatch
):
    def failing_upsert(*_):
        raise InjectedFaultError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="purpose"
    ):
        patch.setattr(merge, "upsert", failing_upsert)
        await_streams(follow_orders())
    await_streams(follow_orders())
    assert rows(RevenueSummary(warehouse).daily()) == [(DAY, "WEB", 102, 3, 3)]


def test_order_spanning_micro_batches_is_counted_once(warehouse, deliver, with_replay):
    extracts = deliver(
        Shop().order(1, 5, customer_id=7).order(2, customer_id=7).order(3, 5)
    )
    deliver(Shop().add("order_items", 1, order_id=1).add("order_items", 2, order_id=2))
    summary = AudienceSummary(warehouse)
    lines_df = extracts.stream("order_items", files_per_block=1)
    with_replay(lambda: summaries.start_audience_stream(summary, lines_df, extracts))
    assert rows(summary.daily()) == [(DAY, 4, 3, 1)]


def test_change_stream_ignores_stale_and_duplicate_updates(
    warehouse, deliver, with_replay
):
    extracts = deliver(
        Shop().add("payments", 1, amount=3, extract_no=3).add("payments", 2)
    )
    deliver(
        Shop()
        .add("payments", 1, extract_no=2)
        .add("payments", 2, amount=2, extract_no=2)
    )
    deliver(Shop().add("payments", 2, amount=2, extract_no=2))
    updates_df = extracts.stream("payments", files_per_block=1)
    with_replay(lambda: changes.start_change_stream(warehouse, "payments", updates_df))

    payments_df = warehouse.table(BRONZE, "payments").read()
    assert rows(payments_df, "payment_id", "_batch_id") == [
        (1, "block_0"),
        (2, "block_1"),
    ]
    positions_df = changes.compute_payment_positions(
        extracts.read("shop_orders"), payments_df
    )
    assert rows(positions_df) == [(1, None, None, 2, 5, 0)]


def test_new_accounts_match_only_known_accounts_and_get_one_decision(
    warehouse, deliver, with_replay
):
    known_accounts = Shop().account(2, "Mira/Voss", "1 Elm Rd", phone="5550001234")
    extracts = deliver(known_accounts.account(3, "Other/Name", email="m@x.test"))
    contact = {"phone": "5550001234", "email": "m@x.test", "extract_no": 2}
    second_batch = Shop().account(10, "Mira/Voss", "1 Elm Road", **contact)
    deliver(second_batch.account(11, "New/Comer", email="n@x.test", extract_no=2))
    third_batch = Shop().account(12, "New/Comer", email="n@x.test", extract_no=3)
    deliver(third_batch.account(13, "Mina/Voss", "1 Elm Rd", extract_no=3))

    sources = (
        extracts.pull(1).read("customers"),
        extracts.after(1).stream("customers", files_per_block=1),
        extracts,
    )
    with_replay(lambda: accounts.start_account_matching_stream(warehouse, *sources))
    assert rows(warehouse.read(IDENTITY, accounts.DECISIONS_TABLE)) == [
        (10, 2, 100, "match"),
        (11, None, None, "new"),
        (12, None, None, "new"),
        (13, 2, 26 + 20 + 25, "review"),
    ]


@pytest.mark.parametrize(
    ("lateness", "lines_per_day"), [(None, [1, 3]), ("7 days", [1, 2])]
)
def test_windows_include_late_lines_unless_watermark_is_set(
    warehouse, deliver, lateness, lines_per_day
):
    for line_id, day_offset in enumerate((0, 0, 30, 0)):
        extracts = deliver(Shop().add("order_items", line_id, qty=day_offset))
        lines_df = extracts.stream("order_items").withColumns(
            {
                "order_datetime": date_add(lit(DAY), "qty").cast("timestamp_ntz"),
                "order_status": lit("PLACED"),
                "channel": lit("WEB"),
            }
        )
        await_streams(
            windows.start_windowed_revenue_stream(warehouse, lines_df, lateness)
        )
    assert (
        values(warehouse.read(ROLLUPS, windows.WINDOWED_REVENUE_TABLE), "lines")
        == lines_per_day
    )


@pytest.mark.parametrize(
    ("feed", "name"),
    [
        ("new_lines", feeds.REVENUE_BY_LINES),
        ("order_versions", feeds.REVENUE_BY_ORDERS),
        ("audience", feeds.AUDIENCE_TABLE),
    ],
)
def test_running_feed_counts_orders_whether_header_or_lines_arrive_first(
    warehouse, deliver, feed, name
):
    extracts = deliver(Shop().order(1, 1).order(3).add("order_items", 400, order_id=4))
    query = getattr(feeds.Feeds(warehouse, extracts, "0 seconds"), feed)()
    try:
        query.processAllAvailable()
        second_batch = Shop().order(2, 500, extract_no=2).order(4, extract_no=2)
        deliver(second_batch.add("order_items", 300, order_id=3, extract_no=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(values(warehouse.read(ROLLUPS, name), "lines")) == 4
    if feed != "audience":
        RevenueSummary(warehouse, name).verify(DerivedStarSchema(extracts))


def test_windowed_revenue_reflects_fact_table_rebuild(warehouse, deliver):
    second_batch = (
        Shop()
        .order(2, order_status="RETURNED", extract_no=2)
        .order(3, 100, extract_no=2)
    )
    for shop, expected_revenue in (
        (Shop().order(1, 1).order(2, 10), 11),
        (second_batch, 101),
    ):
        extracts = deliver(shop)
        store_star(warehouse, DerivedStarSchema(extracts), "a", ["fact_order_items"])
        await_streams(feeds.Feeds(warehouse, extracts).windowed_revenue())
        stored_df = warehouse.read(ROLLUPS, windows.WINDOWED_REVENUE_TABLE)
        assert rows(stored_df) == [(DAY, "WEB", expected_revenue, 2, 2)]


def test_batch_and_streaming_writes_can_alternate_on_same_table(warehouse, deliver):
    load_table(warehouse, deliver(Shop().order(1).order(2)), "shop_orders", "batch")
    extracts = deliver(Shop().order(1, channel="KIOSK", extract_no=2))
    await_streams(feeds.Feeds(warehouse, extracts).raw_orders())
    deliver(Shop().order(2, channel="MOBILE_APP", extract_no=3))
    load_table(warehouse, extracts.pull(3), "shop_orders", "batch")
    stored_df = warehouse.read(BRONZE, "shop_orders")
    assert rows(stored_df) == rows(extracts.read("shop_orders"))


def test_micro_batch_pushes_down_order_id_range_and_cleans_up_scratch_files(
    spark, warehouse, deliver, written_plans
):
    feed = feeds.Feeds(warehouse, deliver(Shop().order(1, 1).order(2, 1)))
    await_streams(feed.order_versions())
    deliver(Shop().order(700, 1, extract_no=2))
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(scratch_dir.iterdir())
    written_plans.clear()
    await_streams(feed.order_versions())
    pushed_filters = "GreaterThanOrEqual(order_id,700), LessThanOrEqual(order_id,700)"
    for table in ("order_items.parquet", "_ledger"):
        assert pushed_filters in find_scans(written_plans, table)[0]
    assert set(scratch_dir.iterdir()) == paths_before
