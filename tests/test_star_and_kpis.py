"""Test star schema and KPI rules on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import explain_plan, rows, values
from tests.shop import Shop
from tillhouse.gold import kpis
from tillhouse.gold.calendar import CALENDAR_TABLE, build_calendar, extend_calendar
from tillhouse.gold.layer import store_kpis
from tillhouse.reports import dashboard, jobs, orders, sales
from tillhouse.silver.star import DerivedStarSchema, store_star
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import GOLD, SILVER, Warehouse


def test_default_address_takes_all_fields_from_lowest_id_row(shop, deliver):
    shop.account(1, "No/Default").account(2, "Two/Defaults")
    shop.add("customer_addresses", 1, customer_id=1, is_default=0)
    shop.add("customer_addresses", 3, customer_id=2, line1="first", line2=None)
    shop.add("customer_addresses", 4, customer_id=2, line1="second", line2="floor 2")
    customers_df = DerivedStarSchema(deliver(shop)).table("dim_customer")
    assert rows(customers_df, "full_name", "default_line1", "default_line2") == [
        ("No Default", None, None),
        ("Two Defaults", "first", None),
    ]


@pytest.mark.parametrize(
    ("as_of", "rate"),
    [
        ("2019-12-31", None),
        ("2020-01-01", "0.05"),
        ("2021-01-01", "0.13"),
        ("2022-01-01", "0.05"),
    ],
)
def test_tax_rate_uses_latest_effective_profile(shop, deliver, as_of, rate):
    shop.add("products", 1).add("product_variants", 1)
    shop.add("product_tax_profiles", 1, gst_rate="0.05", effective_from="2020-01-01")
    override_period = {"effective_from": "2021-01-01", "effective_to": "2022-01-01"}
    shop.add("product_tax_profiles", 1, gst_rate="0.1250", **override_period)
    products_df = DerivedStarSchema(deliver(shop), date.fromisoformat(as_of)).table(
        "dim_product"
    )
    assert values(products_df, "gst_rate") == [rate and Decimal(rate)]


def test_payment_is_not_duplicated_by_order_lines_or_versions(shop, deliver):
    shop.order(1, 10, 20, 30).order(1, extract_no=2).add("payments", 1, amount=60)
    summary_df = kpis.payment_summary(DerivedStarSchema(deliver(shop)))
    assert rows(summary_df, "total_payments", "success_amount") == [(1, 60)]


def test_cancellation_only_day_has_zero_sales_and_no_daily_revenue_row(shop, deliver):
    star = DerivedStarSchema(deliver(shop.order(1, 10, 5, order_status="CANCELLED")))
    measures = ("total_orders", "net_revenue", "cancelled_orders", "cancelled_revenue")
    assert rows(kpis.daily_sales_summary(star), *measures) == [(0, 0, 1, 15)]
    assert rows(sales.daily_revenue(star)) == []


def test_guest_orders_count_in_sales_but_not_customer_summary(shop, deliver):
    star = DerivedStarSchema(
        deliver(shop.account(1, "Never/Bought").order(1, 10, customer_id=None))
    )
    assert rows(kpis.product_performance(star), "product_name", "net_revenue") == [
        (None, 10)
    ]
    assert rows(kpis.customer_summary(star), "net_revenue", "last_order_date") == [
        (0, None)
    ]


@pytest.mark.parametrize("zone", ["Asia/Kolkata", "America/Los_Angeles"])
def test_order_month_is_independent_of_session_time_zone(spark, shop, deliver, zone):
    shop.order(1, 1, order_datetime="2026-02-28 23:59:57").order(
        2, 2, order_datetime="2026-03-01"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    trend_df = sales.monthly_revenue_trend(
        DerivedStarSchema(Extracts(session, deliver(shop).folder))
    )
    assert rows(trend_df) == [(date(2026, 2, 1), 1, 1), (date(2026, 3, 1), 2, 1)]


def test_calendar_has_iso_weeks_and_leap_days(spark):
    calendar_df = build_calendar(spark, range(2020, 2022))
    assert calendar_df.count() == 366 + 365
    assert rows(calendar_df.where("date_key = 20210103")) == [
        (
            20210103,
            date(2021, 1, 3),
            2021,
            1,
            1,
            "January",
            "2021-01",
            53,
            3,
            7,
            "Sunday",
            True,
        )
    ]


def test_extend_calendar_inserts_only_missing_dates(warehouse, shop, deliver):
    star = DerivedStarSchema(deliver(shop.order(1, 10, order_datetime="2025-06-01")))
    assert [extend_calendar(warehouse, star, run_id) for run_id in "ab"] == [365, 0]
    deliver(Shop().add("payments", 1, paid_at="2023-12-31"))
    assert extend_calendar(warehouse, star, "c") == 365 + 366
    day_counts_df = (
        warehouse.table(GOLD, CALENDAR_TABLE)
        .read()
        .groupBy("year", "_batch_id")
        .count()
    )
    assert rows(day_counts_df) == [(2023, "c", 365), (2024, "c", 366), (2025, "a", 365)]


def test_average_order_value_is_ratio_of_totals(warehouse, shop, deliver):
    shop.order(1, "10.02", order_datetime="2025-01-01").order(2, 0).order(3, 0).order(
        4, 0
    )
    shop.order(5, 9, channel="KIOSK", order_status="RETURNED")
    store_kpis(
        warehouse, DerivedStarSchema(deliver(shop)), "a", ["daily_sales_summary"]
    )
    averages_df = dashboard.average_order_value_by_channel(warehouse)
    assert averages_df.collect() == [("WEB", Decimal("2.51")), ("KIOSK", None)]


def test_store_star_adds_load_timestamp_and_logs_run(warehouse, shop, deliver):
    store_star(
        warehouse,
        DerivedStarSchema(deliver(shop.order(1, 10, 20))),
        "a",
        ["fact_order_items"],
    )
    assert None not in values(
        warehouse.table(SILVER, "fact_order_items").read(), "_loaded_at"
    )
    assert rows(warehouse.log.summary()) == [("a", SILVER, "SUCCESS", 1, 2)]


def test_order_lookup_pushes_filter_down_to_both_scans(shop, deliver):
    lines_df = orders.order_lookup(
        DerivedStarSchema(deliver(shop.order(1, 9).order(2, 5, 5))), order_id=2
    )
    assert values(lines_df, "line_total") == [5, 5]
    assert explain_plan(lines_df).count("EqualTo(order_id,2)") == 2


def test_report_prunes_columns_and_joins_without_extra_shuffle(
    large_scale_spark, shop, deliver
):
    star = DerivedStarSchema(Extracts(large_scale_spark, deliver(shop).folder))
    plan = explain_plan(sales.revenue_by_channel(star))
    assert (
        "ReadSchema: struct<order_id:bigint,qty:int,line_total:decimal(12,2)>" in plan
    )
    assert plan.count("hashpartitioning(order_id") == 2


def test_monthly_revenue_calendar_covers_all_fact_tables(
    spark, warehouse, shop, deliver, monkeypatch
):
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    shop.order(1, 10).add("payments", 1, paid_at="2024-12-31")
    jobs.monthly_revenue_by_calendar(spark, deliver(shop).folder)
    assert set(values(warehouse.read(GOLD, CALENDAR_TABLE), "year")) == {2024, 2025}


def test_reports_avoid_unnecessary_table_scans(spark, folders, written_plans):
    assert "code_lists" not in explain_plan(
        jobs.top_products_by_revenue(spark, folders["sample"])
    )
    last_days_plan = explain_plan(jobs.last_7_days_by_channel(spark, folders["sample"]))
    assert "".join([last_days_plan, *written_plans]).count("order_items.parquet") == 1
