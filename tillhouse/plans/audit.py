"""Audit an update's changes to each star schema and KPI table, and compare with a full rebuild."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.functions.measures import sum_money
from tillhouse.gold.calendar import (
    CALENDAR_TABLE,
    build_calendar,
    years_between,
    get_fact_year_range,
)
from tillhouse.gold.layer import KPI_TABLES
from tillhouse.operators.compare import (
    diff_by_key,
    compute_row_hashes,
    check_rows_equal,
)
from tillhouse.parallel import run_concurrently
from tillhouse.plans.run import Versions
from tillhouse.quality.keys import WAREHOUSE_KEYS
from tillhouse.schema import BIGINT, BOOLEAN, TEXT, TOTAL, fields, create_literal_df
from tillhouse.silver.star import (
    DerivedStarSchema,
    CachedStarSchema,
    build_year_range_aggs,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.warehouse import GOLD, Warehouse, business_columns

# A table's total is the sum of whichever of these columns it contains.
MONEY_COLUMNS = ("line_total", "amount", "net_revenue", "cart_value", "total_amount")
AUDIT_SCHEMA = fields(
    layer=TEXT,
    table_name=TEXT,
    row_count=BIGINT,
    rows_added=BIGINT,
    rows_removed=BIGINT,
    rows_changed=BIGINT,
    total=TOTAL,
    equals_rebuild=BOOLEAN,
)


def audit_update(
    warehouse: Warehouse, previous_versions: Versions, as_of: date
) -> DataFrame:
    """Report each table's row count, total, and keys added, removed or changed by an update.

    To compute ``equals_rebuild``, each table is recomputed from the raw layer without being
    written. The comparison pass also computes the row count, the total and, for fact tables, the
    year range. The calendar is audited last, and recomputes the fact tables only if one of them
    differs from its rebuild.
    """
    star = CachedStarSchema(DerivedStarSchema(RawLayer(warehouse), as_of))
    year_ranges = {}

    def recompute_table(name: str) -> DataFrame:
        if name != CALENDAR_TABLE:
            return KPI_TABLES[name](star) if name in KPI_TABLES else star.table(name)
        years = [
            *range(*previous_versions[GOLD, name].properties["years"]),
            *get_fact_year_range(star, year_ranges),
        ]
        calendar_years = years_between(
            min(years, default=None), max(years, default=None)
        )
        return build_calendar(warehouse.spark, calendar_years)

    def audit_table(layer: str, name: str) -> tuple:
        stored = warehouse.read(layer, name)
        table = warehouse.table(layer, name)
        key_cols = WAREHOUSE_KEYS[layer, name]
        rewritten = table.rewritten_since(previous_versions[layer, name])
        old_hashes, new_hashes = (
            compute_row_hashes(business_columns(df), key_cols) for df in rewritten
        )
        diff_counts = dict(
            diff_by_key(old_hashes, new_hashes, key_cols)
            .groupBy("problem")
            .count()
            .collect()
        )
        counts = (
            diff_counts.get(diff_type, 0)
            for diff_type in ("extra", "missing", "different")
        )
        money_aggs = {
            "total": sum_money(column)
            for column in MONEY_COLUMNS
            if column in stored.columns
        }
        year_aggs = build_year_range_aggs(name)
        metrics = (
            check_rows_equal(stored, recompute_table(name), **money_aggs, **year_aggs)
            .first()
            .asDict()
        )
        if year_aggs and metrics["same"]:
            year_ranges[name] = {bound: metrics[bound] for bound in year_aggs}
        return (
            layer,
            name,
            metrics["first_rows"],
            *counts,
            metrics.get("total"),
            metrics["same"],
        )

    jobs = {
        table: partial(audit_table, *table)
        for table in WAREHOUSE_KEYS
        if table != (GOLD, CALENDAR_TABLE)
    }
    with scratch_scope():
        audits = run_concurrently(warehouse.spark, jobs)
        audits[GOLD, CALENDAR_TABLE] = audit_table(GOLD, CALENDAR_TABLE)
    return create_literal_df(
        warehouse.spark, AUDIT_SCHEMA, map(audits.get, WAREHOUSE_KEYS)
    )
