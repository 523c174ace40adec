"""Compare each self-contained job's rows, types and ordering with its reference SQL query."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import explain_plan, spark_result, sql_result
from tillhouse.bronze import jobs as bronze
from tillhouse.bronze import sql as bronze_sql
from tillhouse.gold import jobs as gold
from tillhouse.gold import sql as gold_sql
from tillhouse.identity import jobs as identity
from tillhouse.identity import sql as identity_sql
from tillhouse.incremental import jobs as incremental
from tillhouse.incremental import sql as incremental_sql
from tillhouse.plans import jobs as plans
from tillhouse.plans import sql as plans_sql
from tillhouse.quality import jobs as quality
from tillhouse.quality import sql as quality_sql
from tillhouse.reports import jobs as reports
from tillhouse.reports import sql as reports_sql
from tillhouse.rollups import jobs as rollups
from tillhouse.rollups import sql as rollups_sql
from tillhouse.serving import jobs as serving
from tillhouse.serving import sql as serving_sql
from tillhouse.silver import jobs as silver
from tillhouse.silver import sql as silver_sql
from tillhouse.streaming import jobs as streaming
from tillhouse.streaming import sql as streaming_sql

EXPECTED_SQL = {
    bronze.lookup_tables_reload: bronze_sql.LOOKUP_TABLE_COUNTS,
    bronze.orders_upsert: bronze_sql.RAW_ORDERS,
    bronze.payments_upsert: bronze_sql.RAW_PAYMENTS,
    bronze.order_items_load: bronze_sql.RAW_ORDER_ITEMS,
    bronze.customers_load: bronze_sql.RAW_CUSTOMERS,
    bronze.customer_addresses_load: bronze_sql.RAW_CUSTOMER_ADDRESSES,
    bronze.catalog_load: bronze_sql.RAW_CATALOG,
    bronze.carts_load: bronze_sql.RAW_CARTS,
    bronze.cart_items_load: bronze_sql.RAW_CART_ITEMS,
    bronze.load_all: bronze_sql.WATERMARKS_PER_RUN,
    bronze.restart_after_stop: bronze_sql.INTERRUPTED_LOAD_ATTEMPTS,
    bronze.reset_and_backfill: bronze_sql.REPAIRED_CART_ITEMS,
    bronze.lineage_migration: bronze_sql.PAYMENTS_WITH_ADDED_LINEAGE,
    plans.full_run: plans_sql.ROWS_PER_TABLE_SQL,
    plans.resume_after_failure: plans_sql.RUN_LOG_AFTER_RESUME_SQL,
    plans.replay_new_rule: plans_sql.REVENUE_RULE_COMPARISON_SQL,
    serving.copy_load: serving_sql.COPY_COMPARISON,
    serving.clustered_layout: serving_sql.SEGMENTS,
    serving.csv_export: serving_sql.EXPORTED_CUSTOMERS,
    serving.order_status_update: serving_sql.TOTALS_AFTER_A_RETURN,
    serving.result_fingerprints: serving_sql.RESULT_FINGERPRINTS,
    silver.dim_customer_address: silver_sql.DIM_CUSTOMER_ADDRESS,
    silver.dim_customer: silver_sql.DIM_CUSTOMER,
    silver.dim_product: silver_sql.DIM_PRODUCT,
    silver.dim_variant_attribute: silver_sql.DIM_VARIANT_ATTRIBUTE,
    silver.fact_order_items: silver_sql.FACT_ORDER_ITEMS,
    silver.fact_payments: silver_sql.FACT_PAYMENTS,
    silver.fact_cart_items: silver_sql.FACT_CART_ITEMS,
    silver.order_history: silver_sql.ORDER_HISTORY,
    silver.order_status_transitions: silver_sql.ORDER_STATUS_TRANSITIONS,
    gold.dim_date: gold_sql.DIM_DATE,
    gold.daily_sales_summary: gold_sql.DAILY_SALES_SUMMARY,
    gold.product_performance: gold_sql.PRODUCT_PERFORMANCE,
    gold.customer_summary: gold_sql.CUSTOMER_SUMMARY,
    gold.cart_funnel: gold_sql.CART_FUNNEL,
    gold.payment_summary: gold_sql.PAYMENT_SUMMARY,
    reports.cohort_retention: reports_sql.COHORT_RETENTION,
    reports.revenue_by_channel: reports_sql.REVENUE_BY_CHANNEL,
    reports.monthly_revenue_trend: reports_sql.MONTHLY_REVENUE_TREND,
    reports.top_products_by_revenue: reports_sql.TOP_PRODUCTS_BY_REVENUE,
    reports.category_revenue_by_month: reports_sql.CATEGORY_REVENUE_BY_MONTH,
    reports.cart_funnel_by_channel: reports_sql.CART_FUNNEL_BY_CHANNEL,
    reports.abandoned_cart_value_by_month: reports_sql.ABANDONED_CART_VALUE_BY_MONTH,
    reports.payment_status_by_method: reports_sql.PAYMENT_STATUS_BY_METHOD,
    reports.active_customers_by_month: reports_sql.ACTIVE_CUSTOMERS_BY_MONTH,
    reports.top_customers_by_revenue: reports_sql.TOP_CUSTOMERS_BY_REVENUE,
    reports.order_lookup: reports_sql.ORDER_LOOKUP,
    reports.last_7_days_by_channel: reports_sql.LAST_7_DAYS_BY_CHANNEL,
    reports.daily_revenue: reports_sql.DAILY_REVENUE,
    reports.daily_revenue_by_channel: reports_sql.DAILY_REVENUE_BY_CHANNEL,
    reports.monthly_revenue_and_units: reports_sql.MONTHLY_REVENUE_AND_UNITS,
    reports.cart_lines_by_status: reports_sql.CART_LINES_BY_STATUS,
    reports.average_order_value_by_channel: reports_sql.AVERAGE_ORDER_VALUE_BY_CHANNEL,
    reports.monthly_revenue_by_calendar: reports_sql.MONTHLY_REVENUE_BY_CALENDAR,
    reports.cart_conversion_by_channel: reports_sql.CART_CONVERSION_BY_CHANNEL,
    reports.top_categories_by_revenue: reports_sql.TOP_CATEGORIES_BY_REVENUE,
    reports.payment_success_rates: reports_sql.PAYMENT_SUCCESS_RATES,
    reports.customer_value_by_city: reports_sql.CUSTOMER_VALUE_BY_CITY,
    reports.sales_by_variant_attribute: reports_sql.SALES_BY_VARIANT_ATTRIBUTE,
    reports.sales_by_geography: reports_sql.SALES_BY_GEOGRAPHY,
    reports.cart_to_order_bridge: reports_sql.CART_TO_ORDER_BRIDGE,
    reports.tax_rate_at_order_date: reports_sql.TAX_RATE_AT_ORDER_DATE,
    rollups.daily_channel_revenue: rollups_sql.DAILY_CHANNEL_REVENUE,
    rollups.monthly_revenue: rollups_sql.MONTHLY_REVENUE,
    rollups.range_refresh: rollups_sql.PARTLY_REFRESHED_SUMMARY,
    rollups.twin_check: rollups_sql.STALE_SUMMARY_DIFFERENCES,
    incremental.dim_customer: incremental_sql.UPDATED_DIM_CUSTOMER,
    incremental.fact_cart_items: incremental_sql.UPDATED_FACT_CART_ITEMS,
    incremental.daily_sales: incremental_sql.UPDATED_DAILY_SALES_SQL,
    streaming.insert_rollup: streaming_sql.STREAMED_REVENUE,
    streaming.continuous_rollup: streaming_sql.STREAMED_REVENUE,
    streaming.order_payment_changes: streaming_sql.PAYMENT_POSITIONS,
    streaming.windowed_revenue: streaming_sql.STREAMED_REVENUE,
    quality.reconcile_row_counts: quality_sql.ROW_COUNTS_SQL,
    quality.reconcile_raw_layer: quality_sql.RAW_RECONCILIATION_SQL,
    quality.reconcile_net_revenue: quality_sql.NET_REVENUE_PER_TABLE_SQL,
    quality.reconcile_cart_payment_totals: quality_sql.CART_AND_PAYMENT_TOTALS_SQL,
    quality.check_primary_keys: quality_sql.PRIMARY_KEY_CHECK_SQL,
    quality.check_foreign_keys: quality_sql.FOREIGN_KEY_CHECK_SQL,
    quality.check_warehouse_keys: quality_sql.WAREHOUSE_KEY_CHECK_SQL,
    quality.check_calendar_coverage: quality_sql.CALENDAR_COVERAGE_SQL,
    quality.check_value_domains: quality_sql.UNEXPECTED_VALUES_SQL,
    quality.check_order_payments: quality_sql.ORDER_PAYMENT_MISMATCHES_SQL,
    quality.check_unlinked_carts: quality_sql.UNLINKED_CARTS_SQL,
    quality.validate_order_lines: quality_sql.QUARANTINED_LINES_SQL,
    identity.standardise_customers: identity_sql.PROFILES,
    identity.exact_matches: identity_sql.EXACT_MATCHES,
    identity.candidate_pairs: identity_sql.CANDIDATE_PAIRS,
    identity.scored_pairs: identity_sql.SCORED_PAIRS,
    identity.entity_links: identity_sql.CROSSWALK,
    identity.golden_records: identity_sql.GOLDEN_RECORDS,
    identity.single_customer_view: identity_sql.SINGLE_CUSTOMER_VIEW,
    identity.match_quality: identity_sql.MATCH_QUALITY,
    streaming.account_matching: streaming_sql.ARRIVAL_DECISIONS,
    identity.product_duplicates: identity_sql.CANONICAL_PRODUCTS,
    bronze.backfill_in_batches: bronze_sql.RESUMED_BACKFILL_BATCHES,
    plans.incremental_run: plans_sql.UPDATE_PER_TABLE_SQL,
    quality.cleaned_order_lines: quality_sql.CLEANED_LINES_SQL,
    identity.candidate_blocks: identity_sql.CANDIDATE_BLOCKS,
    identity.reviewed_entities: identity_sql.REVIEWED_CROSSWALK,
    identity.trusted_master_records: identity_sql.MASTER_RECORDS,
    identity.incremental_entities: identity_sql.ENTITY_CHANGES,
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df) -> None:
    plan = explain_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def checked_write(writer, *arguments, write=DataFrameWriter.parquet, **options) -> None:
    assert_scalable(writer._df)
    write(writer, *arguments, **options)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def started(request, spark, large_scale_spark, folders):
    """Run the selected jobs concurrently for speed; yield the extracts folder and job futures."""
    session = large_scale_spark if request.param == "awkward" else spark
    folder = folders[request.param]

    def run_job(job):
        result_df = job(session, folder)
        return result_df, spark_result(result_df)

    callspecs = [
        item.callspec for item in request.session.items if item.module is request.module
    ]
    jobs = [
        spec.params["job"]
        for spec in callspecs
        if spec.params["started"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        # Most jobs return a stored table, so their transformations appear in the write plans.
        if session is large_scale_spark:
            patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield folder, {job: pool.submit(run_job, job) for job in jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: f"{job.__module__}.{job.__name__}"
)
def test_job_output_matches_reference_sql(started, job):
    folder, futures = started
    expected_types, expected_rows = sql_result(folder, EXPECTED_SQL[job])
    result_df, (actual_types, actual_rows) = futures[job].result()
    assert actual_types == expected_types
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == ({}, {})
    if re.search(r"ORDER BY [^()]*$", EXPECTED_SQL[job]):
        assert list(actual_rows) == list(expected_rows)
    assert_scalable(result_df)
