"""Standalone summary jobs. Each writes its summary to a temporary warehouse."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_of
from tillhouse.quality.verdict import enforce_check
from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import (
    HEADER,
    GROUP_KEYS,
    MEASURES,
    RevenueSummary,
    to_revenue_deltas,
)
from tillhouse.silver.facts import compute_order_totals
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.sources.extracts import EXTRACT_NUMBERS, Extracts
from tillhouse.storage.scratch import materialize_if_needed
from tillhouse.storage.warehouse import FIRST_RUN_ID, Warehouse, written_by


def daily_channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write net revenue, units and line count by day and channel, and return the stored summary."""
    summary = RevenueSummary(Warehouse.temporary(spark))
    summary.rebuild(DerivedStarSchema.of_extracts(spark, folder), FIRST_RUN_ID)
    return summary.daily()


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally load each extract's order lines into the summary, then roll it up by month."""
    summary = RevenueSummary(Warehouse.temporary(spark))
    extracts = Extracts(spark, folder)
    orders = materialize_if_needed(
        extracts.read("shop_orders").select("order_id", "order_status", *HEADER)
    )
    for extract_no in EXTRACT_NUMBERS:
        sales = compute_order_totals(
            extracts.pull(extract_no).read("order_items"), orders, *HEADER
        )
        summary.append(to_revenue_deltas(sales), f"run_{extract_no}")
    return summary.monthly()


def range_refresh(spark: SparkSession, folder: str, days: int = 180) -> DataFrame:
    """Build a summary without the last extract, then refresh only the trailing ``days`` days."""
    extracts = Extracts(spark, folder)
    summary = _build_stale_summary(extracts)
    [end_date] = (
        extracts.read("shop_orders").agg(F.max(day_of("order_datetime"))).first()
    )
    if end_date:
        summary.refresh(
            DerivedStarSchema(extracts),
            end_date - timedelta(days - 1),
            end_date,
            "refresh",
        )
    return summary.table.read().select(
        *GROUP_KEYS, *MEASURES, written_by("refresh").alias("refreshed")
    )


def twin_check(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Reconcile a summary built without the last extract against the current order lines.

    Return the mismatches. If ``strict`` is set, any mismatch fails the job.
    """
    extracts = Extracts(spark, folder)
    summary = _build_stale_summary(extracts)
    mismatches = summary.differences_from(DerivedStarSchema(extracts))
    if strict:
        enforce_check(summary.warehouse, "revenue_summary", mismatches, FIRST_RUN_ID)
    return mismatches


def distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily HLL sketches and use them to estimate distinct customers by period."""
    summary = AudienceSummary(Warehouse.temporary(spark))
    summary.rebuild(DerivedStarSchema.of_extracts(spark, folder), FIRST_RUN_ID)
    return summary.active_customers()


def _build_stale_summary(extracts: Extracts) -> RevenueSummary:
    summary = RevenueSummary(Warehouse.temporary(extracts.spark))
    summary.rebuild(
        DerivedStarSchema(extracts.through(EXTRACT_NUMBERS[-2])),
        FIRST_RUN_ID,
        verify=False,
    )
    return summary
