"""End-to-end warehouse tests, mostly run through the CLI."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial

import pytest

from tests.helpers import rows, spark_result, values
from tests.shop import Shop
from tillhouse import cli
from tillhouse.bronze.loader import load_tables
from tillhouse.functions.rules import order_is
from tillhouse.gold.kpis import daily_sales_summary
from tillhouse.gold.layer import rebuild_kpi
from tillhouse.parallel import JobsFailedError
from tillhouse.plans.audit import audit_update
from tillhouse.plans.run import detect_changes_since, update_warehouse, versions
from tillhouse.quality.suite import CHECKS, get_applicable_checks
from tillhouse.quality.validation import ACCEPTED, QUARANTINE
from tillhouse.quality.verdict import CheckFailedError
from tillhouse.reports.catalogue import DASHBOARD_REPORTS, STAR_REPORTS, run_report
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.silver.star import DerivedStarSchema, StoredStar
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.raw import RawLayer
from tillhouse.storage.csv import CsvExport
from tillhouse.storage.faults import InjectedFaultError, expecting_fault
from tillhouse.storage.warehouse import (
    BRONZE,
    GOLD,
    IDENTITY,
    QUALITY,
    SERVING,
    SILVER,
    Warehouse,
)
from tillhouse.streaming.feeds import REVENUE_BY_LINES


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Build a warehouse from the first extract and update it incrementally with the second."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    extract_args = ("--extracts", f"{data_dir}/sf0.001")
    command(
        warehouse,
        "--run-id",
        "first",
        "run",
        *extract_args,
        "--pull",
        "1",
        "--incremental",
    )
    command(
        warehouse,
        "--run-id",
        "second",
        "run",
        *extract_args,
        "--pull",
        "2",
        "--incremental",
    )
    return warehouse


def command(warehouse: Warehouse, *args: str) -> None:
    cli.main(["--warehouse", warehouse.root, *args])


def test_incremental_run_matches_full_rebuild(built):
    log_entry = (
        built.log.read()
        .where("run_id = 'second' AND table_name = 'fact_cart_items'")
        .first()
    )
    assert 0 < log_entry.rows_written < log_entry.table_rows / 2
    versions_before = versions(built)
    command(built, "resume", "silver")
    assert (
        values(detect_changes_since(built, versions_before), "unchanged") == [True] * 32
    )


def test_update_processes_rows_loaded_by_interrupted_run(built, data_dir):
    third_extract = Extracts(built.spark, f"{data_dir}/sf0.001").pull(3)
    load_tables(built, third_extract, "stopped_after_loading", ["cart_items"])
    update_warehouse(built, third_extract, "third", date.today())
    rebuilt_df = DerivedStarSchema(RawLayer(built)).table("fact_cart_items")
    assert rows(built.read(SILVER, "fact_cart_items")) == rows(rebuilt_df)


def test_update_applies_changed_code_list_labels_and_new_tax_date(
    spark, warehouse, tmp_path
):
    def make_extracts(label: str) -> Extracts:
        shop = Shop().order(1, 10).add("products", 1).add("product_variants", 1)
        shop.add(
            "product_tax_profiles", 1, gst_rate="0.05", effective_from="2025-06-01"
        )
        shop.add("variant_attribute_values", 1, attribute_id=2, attribute_value_id=3)
        for code_id, name in enumerate(("brands", "attributes", "attribute_values"), 1):
            shop.add("code_lists", code_id, list_name=name, label=label)
        return Extracts(spark, shop.write(tmp_path / label))

    update_warehouse(warehouse, make_extracts("old"), "a", date(2025, 5, 31))
    versions_before = versions(warehouse)
    update_warehouse(warehouse, make_extracts("new"), "b", date(2025, 6, 1))
    audit_df = audit_update(warehouse, versions_before, date(2025, 6, 1))
    assert values(audit_df, "equals_rebuild") == [True] * 13
    changed_tables = values(
        audit_df.where("rows_added + rows_removed + rows_changed > 0"), "table_name"
    )
    assert changed_tables == [
        "dim_product",
        "dim_variant_attribute",
        "product_performance",
    ]


def test_table_change_is_detected_and_can_be_rolled_back(built):
    name = "daily_sales_summary"
    versions_before = versions(built)
    build_shipped_summary = partial(
        daily_sales_summary, StoredStar(built), partial(order_is, "SHIPPED")
    )
    rebuild_kpi(built, name, build_shipped_summary, "new_rule")
    assert values(
        detect_changes_since(built, versions_before).where("NOT unchanged"),
        "table_name",
    ) == [name]
    command(
        built,
        "history",
        GOLD,
        name,
        "--restore",
        str(versions_before[GOLD, name].number),
    )
    assert detect_changes_since(built, versions_before).where("NOT unchanged").isEmpty()


def test_reports_match_across_bronze_silver_and_serving_layers(built):
    command(built, "serve")
    stars = (
        DerivedStarSchema(RawLayer(built)),
        StoredStar(built),
        StoredStar(built, SERVING),
    )

    def results_match(report) -> bool:
        first, *others = (spark_result(report(star)) for star in stars)
        return bool(first[1]) and others == [first, first]

    with ThreadPoolExecutor(6) as pool:
        matches_by_report = dict(
            zip(STAR_REPORTS, pool.map(results_match, STAR_REPORTS.values()))
        )
    assert matches_by_report == dict.fromkeys(STAR_REPORTS, True)
    assert not any(
        run_report(StoredStar(built), name).isEmpty() for name in DASHBOARD_REPORTS
    )


def test_strict_mode_runs_all_checks_and_fails_only_on_data_quality_issues(built):
    command(built, "check", "--only", "net_revenue")
    assert "revenue_summary" not in get_applicable_checks(StoredStar(built))
    command(built, "rollup")
    with pytest.raises(JobsFailedError) as exc_info:
        command(built, "check", "--strict")
    errors = exc_info.value.errors
    assert all(isinstance(error, CheckFailedError) for error in errors.values())
    assert "net_revenue" in errors
    assert not {"primary_keys", "calendar_coverage", "revenue_summary"} & errors.keys()
    assert {
        name for name in CHECKS if built.table(QUALITY, name).version().rows
    } == errors.keys()


def test_parameterized_report_can_be_printed_or_exported(built, tmp_path, capsys):
    report_args = ("report", "top_customers_by_revenue", "--set", "top", "3")
    command(built, *report_args)
    assert "lifetime_revenue" in capsys.readouterr().out
    command(built, *report_args, "--csv", str(tmp_path))
    assert CsvExport(built.spark, str(tmp_path)).read().count() == 3


def test_golden_records_cover_every_account(built):
    command(built, "resolve")
    account_totals = rows(
        built.read(IDENTITY, "golden_records").groupBy().sum("accounts")
    )
    assert account_totals == [(built.read(SILVER, "dim_customer").count(),)]


def test_verdicts_file_is_applied_to_reviewed_crosswalk(built, tmp_path):
    command(built, "master")
    first_id, second_id, *_ = sorted(
        set(values(built.read(IDENTITY, "master_records"), "entity_id"))
    )
    (tmp_path / "verdicts.csv").write_text(
        f"left_id,right_id,verdict\n{first_id},{second_id},true\n"
    )
    command(built, "review", "--verdicts", str(tmp_path / "verdicts.csv"))
    reassigned_df = built.read(IDENTITY, "reviewed_crosswalk").where(
        "entity_id != auto_entity_id"
    )
    assert set(rows(reassigned_df, "auto_entity_id", "entity_id")) == {
        (second_id, first_id)
    }


def test_each_raw_order_line_is_either_accepted_or_quarantined(built):
    command(built, "screen")
    output_dfs = [
        built.read(QUALITY, name).select("order_item_id")
        for name in (ACCEPTED, QUARANTINE)
    ]
    raw_df = built.read(BRONZE, "order_items")
    assert rows(output_dfs[0].union(output_dfs[1].distinct())) == rows(
        raw_df, "order_item_id"
    )


def test_fingerprints_are_exported_with_header(built, tmp_path):
    command(built, "export", "fingerprints", str(tmp_path))
    headers = {
        file.read_text().splitlines()[0] for file in tmp_path.glob("current/*.csv")
    }
    assert headers == {"result_name,row_count,fingerprint"}


def test_stream_rerun_without_new_data_is_noop(built, data_dir):
    summary = RevenueSummary(built, REVENUE_BY_LINES)
    version_numbers = []
    for _ in range(2):
        command(built, "stream", "new_lines", "--extracts", f"{data_dir}/sf0.001")
        version_numbers.append(summary.table.last_number())
    assert version_numbers == [2, 2]


def test_fault_injection_does_not_suppress_real_failures():
    with pytest.raises(JobsFailedError), expecting_fault():
        raise JobsFailedError({"a": InjectedFaultError(), "b": OSError("disk full")})
