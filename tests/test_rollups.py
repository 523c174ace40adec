from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, sql_result, values
from tillhouse.rollups import jobs, revenue, sql
from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import (
    RevenueMismatchError,
    RevenueSummary,
    get_revenue_deltas,
)
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.streaming.jobs import daily_distinct_customers
from tillhouse.streaming.sql import EXACT_DAILY_AUDIENCE


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_rebuild_is_idempotent(warehouse, shop, deliver):
    summary = RevenueSummary(warehouse)
    star = DerivedStarSchema(deliver(shop.order(1, 10, 5)))
    summary.rebuild(star, "a")
    summary.rebuild(star, "b")
    assert rows(summary.daily()) == [(date(2025, 3, 10), "WEB", 15, 2, 2)]


def test_partial_aggregates_are_compacted_without_changing_totals(
    warehouse, shop, deliver, monkeypatch
):
    monkeypatch.setattr(revenue, "MAX_FILES", 2)
    summary = RevenueSummary(warehouse)
    star = DerivedStarSchema(deliver(shop.order(1, 10)))
    counts_and_totals = []
    for batch_id in range(3):
        summary.append(get_revenue_deltas(star), "a", last_block=batch_id)
        counts_and_totals.append(
            (summary.partial_rows().count(), *values(summary.monthly(), "net_revenue"))
        )
    assert counts_and_totals == [(1, 10), (2, 20), (1, 30)]
    assert summary.table.version().properties == {"last_block": 2}
    with pytest.raises(RevenueMismatchError, match="30.00.*10.00"):
        summary.verify(star)


def test_refresh_replaces_only_its_date_range_and_is_idempotent(
    warehouse, shop, deliver
):
    for day in range(1, 6):
        shop.order(day, day, order_datetime=f"2025-03-0{day} 23:59:59")
        shop.order(
            day, order_datetime=f"2025-03-0{day}", order_status="RETURNED", extract_no=2
        )
    extracts = deliver(
        shop.order(9, 90, order_datetime="2025-03-04 23:59:59", extract_no=2)
    )
    summary = RevenueSummary(warehouse)
    summary.rebuild(DerivedStarSchema(extracts.through(1)), "a")
    for _ in range(2):
        summary.refresh(
            DerivedStarSchema(extracts), date(2025, 3, 2), date(2025, 3, 4), "b"
        )
        assert rows(summary.daily(), F.day("day"), "net_revenue") == [
            (1, 1),
            (4, 90),
            (5, 5),
        ]
    assert (
        values(summary.differences_from(DerivedStarSchema(extracts)), "problem")
        == ["extra"] * 2
    )


def test_sketches_have_bounded_size_and_count_repeat_customers_once(spark, warehouse):
    summary = AudienceSummary(warehouse)
    for day, first_id in ((1, 0), (1, 100_000), (2, 150_000)):
        sales_df = spark.range(first_id, first_id + 200_000).selectExpr(
            "id AS order_id",
            "id AS customer_id",
            "1 AS lines",
            "'WEB' AS channel",
            "'PLACED' AS order_status",
            f"TIMESTAMP_NTZ '2025-03-0{day}' AS order_datetime",
        )
        summary.absorb(sales_df, "a")
    assert all(
        map(is_close, values(summary.daily(), "approx_orders"), (200_000, 300_000))
    )
    periods = rows(summary.active_customers())
    assert [period for period, _, _ in periods] == ["2025", "2025-03", "all"]
    assert all(
        line_count == 600_000 and is_close(customer_count, 350_000)
        for _, line_count, customer_count in periods
    )
    assert max(map(len, values(summary.table.read(), "customers"))) < 33_000


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (jobs.distinct_customers, sql.EXACT_CUSTOMERS_PER_PERIOD),
        (daily_distinct_customers, EXACT_DAILY_AUDIENCE),
    ],
    ids=["batch", "stream"],
)
@pytest.mark.parametrize("extracts", ["large_sample", "awkward", "empty"])
def test_estimates_are_close_to_exact_counts(spark, folders, extracts, job, exact_sql):
    folder = folders[extracts]
    _, exact_rows = sql_result(folder, exact_sql)
    for actual, expected in zip(
        rows(job(spark, folder)), sorted(exact_rows), strict=True
    ):
        assert actual[:2] == expected[:2] and all(
            map(is_close, actual[2:], expected[2:])
        )
