"""End-to-end jobs on a temporary warehouse: rerun, incremental update, recovery and rule change."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.loader import load_tables
from tillhouse.functions.dates import month_start
from tillhouse.functions.measures import sum_money, total
from tillhouse.functions.rules import DELIVERED, is_valid_order, order_is
from tillhouse.gold.kpis import RevenueRule, daily_sales_summary
from tillhouse.gold.layer import rebuild_kpi
from tillhouse.plans.audit import audit_update
from tillhouse.plans.run import (
    detect_changes_since,
    resume_warehouse,
    run_warehouse,
    update_warehouse,
    versions,
)
from tillhouse.silver.jobs import build_temp_star_schema
from tillhouse.silver.star import REPORTING_DAY
from tillhouse.sources.extracts import Extracts
from tillhouse.storage.faults import expecting_fault, inject_table_open_failure
from tillhouse.storage.warehouse import FIRST_RUN_ID, GOLD, SILVER, Warehouse


def full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build all three layers twice and report, per table, whether the rerun was idempotent."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    run_warehouse(warehouse, extracts, "run_1", REPORTING_DAY)
    previous_versions = versions(warehouse)
    run_warehouse(warehouse, extracts, "run_2", REPORTING_DAY)
    return detect_changes_since(warehouse, previous_versions)


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build all tables from two extracts, apply the third incrementally, and audit that update."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    load_tables(warehouse, extracts.pull(1), "run_1")
    update_warehouse(warehouse, extracts.pull(2), "run_2", REPORTING_DAY)
    previous_versions = versions(warehouse)
    update_warehouse(warehouse, extracts.pull(3), "run_3", REPORTING_DAY)
    return audit_update(warehouse, previous_versions, REPORTING_DAY)


def resume_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Inject a failure in ``fact_cart_items``, resume from silver, and summarise the run log."""
    warehouse = Warehouse.temporary(spark)
    faulty_warehouse = inject_table_open_failure(warehouse, (SILVER, "fact_cart_items"))
    with expecting_fault():
        run_warehouse(faulty_warehouse, Extracts(spark, folder), "run_1", REPORTING_DAY)
    resume_warehouse(warehouse, SILVER, "run_2", REPORTING_DAY)
    return warehouse.log.summary()


def replay_new_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly orders and revenue before and after restricting them to delivered orders.

    The daily sales table is rebuilt from the stored fact table alone, and both versions are read
    back. ``Table.restore`` can roll back to the old version.
    """
    star = build_temp_star_schema(spark, folder, "fact_order_items")
    warehouse = star.warehouse
    name = "daily_sales_summary"

    def rebuild_with_rule(rule: RevenueRule, run_id: str) -> int:
        return rebuild_kpi(
            warehouse, name, partial(daily_sales_summary, star, rule), run_id
        ).number

    def aggregate_by_month(version: int, prefix: str) -> DataFrame:
        return (
            warehouse.read(GOLD, name, version)
            .groupBy(month_start("order_date").alias("month"))
            .agg(
                total("total_orders").alias(f"{prefix}_orders"),
                sum_money("net_revenue").alias(f"{prefix}_net_revenue"),
            )
        )

    old_version = rebuild_with_rule(is_valid_order, FIRST_RUN_ID)
    new_version = rebuild_with_rule(partial(order_is, DELIVERED), "new_rule")
    return (
        aggregate_by_month(old_version, "old")
        .join(aggregate_by_month(new_version, "new"), "month")
        .select(
            "month", "old_orders", "new_orders", "old_net_revenue", "new_net_revenue"
        )
    )
