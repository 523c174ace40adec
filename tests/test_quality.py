from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import rows, values
from tillhouse.gold.calendar import CALENDAR_TABLE
from tillhouse.gold.layer import store_kpis
from tillhouse.quality import jobs, keys, outliers, validation
from tillhouse.quality.verdict import CheckFailedError, enforce_check
from tillhouse.rollups.jobs import twin_check
from tillhouse.schema import SchemaMismatchError
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.warehouse import GOLD, QUALITY


def test_strict_check_persists_all_mismatches_before_raising(spark, warehouse):
    report_df = spark.range(200).selectExpr(
        "id", "CASE WHEN id > 0 THEN id >= 120 END AS ok"
    )
    with pytest.raises(CheckFailedError, match="totals found 120 mismatches"):
        enforce_check(warehouse, "totals", report_df, "a")
    assert values(warehouse.read(QUALITY, "totals"), "id") == list(range(120))

    enforce_check(warehouse, "totals", report_df.where("ok"), "b")
    assert warehouse.read(QUALITY, "totals").isEmpty()
    assert rows(warehouse.log.read(), "run_id", "status") == [
        ("a", "FAILED"),
        ("b", "SUCCESS"),
    ]


def test_strict_jobs_pass_on_valid_data_and_raise_on_mismatches(spark, shop, deliver):
    folder = deliver(
        shop.order(1, 10).order(2, 20, extract_no=3).add("payments", 1)
    ).folder
    assert (
        values(jobs.check_primary_keys(spark, folder, strict=True), "ok") == [True] * 12
    )
    with pytest.raises(CheckFailedError, match="no_payment") as exc_info:
        jobs.check_order_payments(spark, folder, strict=True)
    assert values(exc_info.value.mismatches, "order_id") == [2]
    with pytest.raises(CheckFailedError, match="different"):
        twin_check(spark, folder, strict=True)


def test_primary_key_check_distinguishes_null_duplicate_and_conflicting_keys(spark):
    records = [
        (1, 1, None),
        (1, 1, None),
        (2, 1, None),
        (2, 1, ""),
        (3, None, "x"),
        (4, 1, "x"),
    ]
    df = spark.createDataFrame(records, "a int, b int, value string")
    assert rows(keys.primary_keys({"t": (df, ["a", "b"])})) == [
        ("t", 6, 4, 1, 2, 1, False)
    ]


def test_calendar_coverage_detects_missing_date(warehouse, shop, deliver):
    store_kpis(
        warehouse, DerivedStarSchema(deliver(shop.order(1, 10))), "a", keys.DATED_KPIS
    )
    warehouse.table(GOLD, CALENDAR_TABLE).truncate()
    violations_df = keys.calendar_coverage(warehouse).where("NOT ok")
    assert rows(violations_df, "relation", "orphan_rows") == [
        ("daily_sales_summary.date_key", 1),
        ("product_performance.date_key", 1),
    ]


def test_order_lines_are_accepted_or_quarantined_with_all_failure_reasons(
    warehouse, shop, deliver
):
    shop.order(1).order(1, extract_no=2).add("product_variants", 1)
    shop.add(
        "order_items", 1, line_taxable=10, igst_line=2, gst_line_total=2, line_total=12
    )
    shop.add("order_items", 2, qty=0, line_total="-0.01", order_id=9)
    shop.add("order_items", 3, qty=-1)
    validation.validate_order_lines(warehouse, deliver(shop), "a")

    assert values(warehouse.read(QUALITY, validation.ACCEPTED), "order_item_id") == [1]
    quarantine_df = warehouse.read(QUALITY, validation.QUARANTINE)
    assert values(quarantine_df, "order_item_id") == [2, 2, 2, 2, 3]
    assert warehouse.log.read().first().details == {
        "accepted": 1,
        "bad_qty": 2,
        "negative_total": 1,
        "tax_parts": 0,
        "total_parts": 1,
        "unknown_order": 1,
        "unknown_variant": 0,
    }


def test_order_line_validation_raises_on_schema_mismatch(spark, shop, deliver):
    folder = deliver(shop.order(1, 10)).folder
    [parquet_path] = Path(folder, "order_items.parquet").iterdir()
    pq.write_table(
        pq.read_table(parquet_path).rename_columns({"qty": "quantity"}), parquet_path
    )
    with pytest.raises(SchemaMismatchError, match="qty is missing.*quantity is int"):
        jobs.validate_order_lines(spark, folder)


@pytest.mark.parametrize("extracts", ["large_sample", "awkward", "empty"])
def test_outliers_match_payments_above_approximate_percentile(spark, folders, extracts):
    summary = rows(jobs.find_payment_amount_outliers(spark, folders[extracts]))
    payments = rows(
        Extracts(spark, folders[extracts]).read("payments"), "payment_method", "amount"
    )
    assert [row[0] for row in summary] == sorted({method for method, _ in payments})
    for method, count, threshold, flagged_count, flagged_amount in summary:
        amounts = [
            amount for payment_method, amount in payments if payment_method == method
        ]
        outlier_amounts = [amount for amount in amounts if amount > threshold]
        assert (count, flagged_count, flagged_amount) == (
            len(amounts),
            len(outlier_amounts),
            sum(outlier_amounts),
        )
        assert (
            len(outlier_amounts) <= 0.011 * count
            and amounts.index(threshold) <= 0.991 * count
        )


def test_flagged_payments_are_stored_with_the_threshold_they_exceed(
    warehouse, shop, deliver
):
    for payment_id in range(1, 150):
        shop.add("payments", payment_id, amount="9999999999.98")
    payments_df = deliver(shop.add("payments", 150, amount="9999999999.99")).read(
        "payments"
    )
    outliers.flag_large_payments(warehouse, payments_df, "a")
    flagged_df = warehouse.read(QUALITY, outliers.FLAGGED_PAYMENTS_TABLE)
    assert rows(flagged_df, "payment_id", "threshold") == [
        (150, Decimal("9999999999.98"))
    ]


def test_row_counts_include_rows_older_than_initial_watermark(spark, shop, deliver):
    shop.add("carts", 1).add("cart_items", 1).add(
        "cart_items", 2, updated_at="1969-12-31"
    )
    counts_df = jobs.reconcile_row_counts(spark, deliver(shop).folder)
    assert max(values(counts_df, "bronze_rows")) == 2


def test_cleaned_fact_excludes_quarantined_lines(spark, shop, deliver):
    shop.order(1, 0, -5, order_status=" cancelled ", channel="null", customer_id=9)
    cleaned_df = jobs.cleaned_order_lines(
        spark, deliver(shop.add("product_variants", 1)).folder
    )
    assert rows(
        cleaned_df.drop("order_id", "order_datetime", "variant_id", "qty", "line_total")
    ) == [(100, "CANCELLED", "UNKNOWN", "CARD", 9, "unknown", 1, True, True)]
