"""Standalone quality checks on an extract folder. With ``strict``, any mismatch fails the job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.jobs import replay_extracts
from tillhouse.bronze.loader import load_tables, save_watermark
from tillhouse.gold.calendar import extend_calendar
from tillhouse.gold.jobs import build_kpi_warehouse
from tillhouse.gold.layer import store_kpis
from tillhouse.parallel import run_concurrently
from tillhouse.quality import (
    assumptions,
    domains,
    keys,
    outliers,
    reconciliation,
    validation,
)
from tillhouse.quality.cleaning import CLEANED_ORDER_ITEMS_TABLE, clean_order_lines
from tillhouse.quality.verdict import enforce_check
from tillhouse.rollups.revenue import RevenueSummary
from tillhouse.silver.jobs import build_temp_star_schema
from tillhouse.silver.star import (
    REPORTING_DAY,
    STAR_INPUTS,
    STAR_TABLES,
    DerivedStarSchema,
    store_star,
)
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.tables import EXTRACT_TABLES
from tillhouse.storage.warehouse import FIRST_RUN_ID, QUALITY, SILVER, Warehouse


def reconcile_raw_layer(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Load every extract into the raw layer and report which tables differ from the source."""
    report_df = reconciliation.raw_layer(
        Extracts(spark, folder), RawLayer(replay_extracts(spark, folder))
    )
    return _enforce_if_strict("raw_layer", report_df, strict)


def reconcile_row_counts(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write the raw layer and the star schema, and report how many rows each join dropped."""
    warehouse = Warehouse.temporary(spark)
    for name in STAR_INPUTS:
        save_watermark(warehouse, name, None)
    load_tables(warehouse, Extracts(spark, folder), FIRST_RUN_ID, STAR_INPUTS)
    star = store_star(
        warehouse, DerivedStarSchema(RawLayer(warehouse), REPORTING_DAY), FIRST_RUN_ID
    )
    return _enforce_if_strict("row_counts", reconciliation.row_counts(star), strict)


def reconcile_net_revenue(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write every table that holds net revenue and reconcile its total with the order lines."""
    star = build_temp_star_schema(
        spark, folder, "fact_order_items", "dim_product", "dim_customer"
    )
    warehouse = star.warehouse
    build_tasks = {
        "kpis": partial(
            store_kpis, warehouse, star, FIRST_RUN_ID, reconciliation.REVENUE_KPIS
        ),
        "rollup": partial(
            RevenueSummary(warehouse).rebuild, star, FIRST_RUN_ID, verify=False
        ),
    }
    run_concurrently(spark, build_tasks)
    return _enforce_if_strict("net_revenue", reconciliation.net_revenue(star), strict)


def reconcile_cart_payment_totals(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write the cart funnel and payment summary, and reconcile their totals with the fact tables."""
    star = build_temp_star_schema(
        spark, folder, "fact_cart_items", "fact_order_items", "fact_payments"
    )
    store_kpis(star.warehouse, star, FIRST_RUN_ID, ["cart_funnel", "payment_summary"])
    report_df = reconciliation.cart_and_payment_totals(star)
    return _enforce_if_strict("cart_and_payment_totals", report_df, strict)


def check_primary_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count null, duplicate and conflicting keys in each extract table, across all row versions."""
    extracts = Extracts(spark, folder)
    tables = {
        table.name: (extracts.delivered(table.name), table.key)
        for table in EXTRACT_TABLES
    }
    return _enforce_if_strict("primary_keys", keys.primary_keys(tables), strict)


def check_foreign_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Count the current rows that reference a missing parent, per foreign key."""
    return _enforce_if_strict(
        "foreign_keys", keys.check_shop_foreign_keys(Extracts(spark, folder)), strict
    )


def check_warehouse_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write all star schema and KPI tables, and check each for null and duplicate keys."""
    star = build_temp_star_schema(spark, folder, *STAR_TABLES)
    extend_calendar(star.warehouse, star, FIRST_RUN_ID)
    store_kpis(star.warehouse, star, FIRST_RUN_ID)
    return _enforce_if_strict(
        "primary_keys", keys.check_warehouse_primary_keys(star.warehouse), strict
    )


def check_calendar_coverage(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Write the date-keyed KPI tables and count rows whose date is missing from the calendar."""
    report_df = keys.calendar_coverage(
        build_kpi_warehouse(spark, folder, *keys.DATED_KPIS)
    )
    return _enforce_if_strict("calendar_coverage", report_df, strict)


def check_value_domains(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report unexpected statuses, channels and payment methods, with a row count for each."""
    return _enforce_if_strict(
        "unexpected_values",
        domains.find_unexpected_values(Extracts(spark, folder)),
        strict,
    )


def check_order_payments(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report orders with zero or multiple payments, and payments with no matching order."""
    report_df = assumptions.order_payments(DerivedStarSchema.of_extracts(spark, folder))
    return _enforce_if_strict("order_payments", report_df, strict)


def check_unlinked_carts(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report converted carts whose order ID is null or matches no order."""
    report_df = assumptions.unlinked_carts(DerivedStarSchema.of_extracts(spark, folder))
    return _enforce_if_strict("unlinked_carts", report_df, strict)


def validate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the order lines and return the quarantined rows."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    extracts.require_declared_schema("order_items")
    validation.validate_order_lines(warehouse, extracts, FIRST_RUN_ID)
    quarantine_df = warehouse.read(QUALITY, validation.QUARANTINE)
    return quarantine_df.select("order_item_id", "rule", "order_id", "line_total")


def cleaned_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the valid order lines, with values standardised and billing IDs filled."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    for name in ("order_items", "shop_orders", "product_variants", "customers"):
        extracts.require_declared_schema(name)
    clean_order_lines(warehouse, extracts, FIRST_RUN_ID)
    return warehouse.read(SILVER, CLEANED_ORDER_ITEMS_TABLE)


def find_payment_amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 99th percentile amount per payment method and a summary of payments above it."""
    payments_df = DerivedStarSchema.of_extracts(spark, folder).table("fact_payments")
    return outliers.flag_large_payments(
        Warehouse.temporary(spark), payments_df, FIRST_RUN_ID
    )


def _enforce_if_strict(
    check_name: str, report_df: DataFrame, strict: bool
) -> DataFrame:
    if strict:
        enforce_check(
            Warehouse.temporary(report_df.sparkSession),
            check_name,
            report_df,
            FIRST_RUN_ID,
        )
    return report_df
