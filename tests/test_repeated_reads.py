"""Test table scan counts in full runs and check that reusing a scan does not change results."""

from __future__ import annotations

import pytest

from tests.helpers import rows, find_scans, spark_result, values
from tests.shop import Shop
from tillhouse.bronze.loader import load_tables
from tillhouse.gold.calendar import get_fact_year_range
from tillhouse.gold.layer import KPI_TABLES
from tillhouse.incremental.updates import LAYOUTS
from tillhouse.plans.audit import audit_update
from tillhouse.plans.run import (
    detect_changes_since,
    resume_warehouse,
    run_warehouse,
    versions,
)
from tillhouse.silver.star import (
    FACT_TIMESTAMP_COLUMNS,
    REPORTING_DAY,
    DerivedStarSchema,
    CachedStarSchema,
    store_star,
)
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import SILVER, Warehouse


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session that does not truncate file paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    """Build a warehouse with a duplicated guest order, an unpaid payment and an open cart."""
    shop = Shop().order(1, 10, 20).order(1).order(2, 5, customer_id=7).account(7, "A/B")
    shop.add("payments", 1, amount=30).add("carts", 1, created_at="2023-12-31").add(
        "cart_items", 1
    )
    extracts = Extracts(spark, shop.write(tmp_path_factory.mktemp("extracts")))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    run_warehouse(warehouse, extracts, "a", REPORTING_DAY)
    return warehouse


def test_audit_scans_stored_table_once_and_reuses_rebuilds(
    built, collected_plans, written_plans
):
    audit_df = audit_update(built, versions(built), REPORTING_DAY)
    plans = collected_plans + written_plans
    assert len(find_scans(plans, "/silver/fact_order_items/")) == 1
    assert len(find_scans(plans, "/bronze/order_items/")) == 3
    assert len(find_scans(plans, "/bronze/cart_items/")) == 2

    assert values(audit_df, "equals_rebuild") == [True] * 13
    assert set(rows(audit_df, "table_name", "row_count", "total")) >= {
        ("fact_order_items", 3, 35),
        ("customer_summary", 1, 5),
        ("dim_product", 0, None),
        ("dim_date", 365 + 366 + 365, None),
    }


def test_audit_detects_missing_calendar_years_for_bronze_only_rows(
    warehouse, shop, deliver
):
    run_warehouse(warehouse, deliver(shop.order(1, 10)), "a", REPORTING_DAY)
    late_batch = Shop().add(
        "payments", 1, order_id=9, paid_at="2027-01-01", extract_no=2
    )
    load_tables(warehouse, deliver(late_batch), "b", ["payments"])
    stale_df = audit_update(warehouse, versions(warehouse), REPORTING_DAY).where(
        "NOT equals_rebuild"
    )
    assert rows(stale_df, "table_name", "row_count", "total") == [
        ("dim_date", 365, None),
        ("fact_payments", 0, 0),
    ]


@pytest.mark.parametrize("extracts", ["awkward", "empty"])
def test_cached_order_totals_produce_identical_kpis(spark, folders, extracts):
    star = DerivedStarSchema.of_extracts(spark, folders[extracts])
    cached_star = CachedStarSchema(star)
    for build_kpi in KPI_TABLES.values():
        assert spark_result(build_kpi(cached_star)) == spark_result(build_kpi(star))
    assert spark_result(cached_star.orders("order_number")) == spark_result(
        star.orders("order_number")
    )


def test_rebuild_skips_fact_scans_for_calendar_and_aggregates_orders_once(
    built, collected_plans, written_plans
):
    versions_before = versions(built)
    resume_warehouse(built, SILVER, "b", REPORTING_DAY)
    plans = collected_plans + written_plans
    scan_counts = {
        name: len(find_scans(plans, f"/silver/{name}/"))
        for name in FACT_TIMESTAMP_COLUMNS
    }
    assert scan_counts == {
        "fact_cart_items": 1,
        "fact_order_items": 2,
        "fact_payments": 1,
    }
    assert (
        values(detect_changes_since(built, versions_before), "unchanged") == [True] * 32
    )


@pytest.mark.parametrize("extracts", ["awkward", "empty"])
def test_years_recorded_on_write_match_stored_facts(warehouse, folders, extracts):
    derived_star = DerivedStarSchema.of_extracts(warehouse.spark, folders[extracts])
    star = store_star(
        warehouse, derived_star, "a", list(FACT_TIMESTAMP_COLUMNS), LAYOUTS
    )
    stored_years = get_fact_year_range(star)
    assert get_fact_year_range(star, star.written_years) == stored_years

    partly_rebuilt = store_star(warehouse, derived_star, "b", ["fact_payments"])
    assert (
        get_fact_year_range(partly_rebuilt, partly_rebuilt.written_years)
        == stored_years
    )
