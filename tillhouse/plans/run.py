"""Orchestrate a warehouse run: raw layer, star schema, calendar and KPI tables.

Tables within a phase are built concurrently. If one fails, the rest of that phase still finishes
but no later phase starts, so downstream tables are never built on incomplete data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.bronze.loader import load_tables
from tillhouse.gold.calendar import CALENDAR_TABLE, extend_calendar
from tillhouse.gold.layer import KPI_TABLES, store_kpis
from tillhouse.incremental.kpis import KPI_INPUTS, StarSubset, update_kpi
from tillhouse.incremental.updates import LAYOUTS, UPDATES, Increment
from tillhouse.operators.compare import check_rows_equal, union_all
from tillhouse.parallel import run_concurrently
from tillhouse.silver.star import (
    STAR_TABLES,
    DerivedStarSchema,
    CachedStarSchema,
    StarSchema,
    StoredStar,
    store_star,
)
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.tables import RAW_TABLE_NAMES, Source
from tillhouse.storage.files import Journal
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import Layout, Snapshot
from tillhouse.storage.warehouse import (
    BRONZE,
    GOLD,
    SILVER,
    Warehouse,
    business_columns,
)

TABLES_BY_LAYER = {
    BRONZE: RAW_TABLE_NAMES,
    SILVER: tuple(STAR_TABLES),
    GOLD: (CALENDAR_TABLE, *KPI_TABLES),
}

# Table snapshots, keyed by (layer, table name).
Versions = Mapping[tuple[str, str], Snapshot]


def run_warehouse(
    warehouse: Warehouse, source: Source, run_id: str, as_of: date
) -> None:
    """Load the source and rebuild all tables, using product tax rates effective on ``as_of``."""
    load_tables(warehouse, source, run_id)
    resume_warehouse(warehouse, SILVER, run_id, as_of)


def resume_warehouse(
    warehouse: Warehouse,
    layer: str,
    run_id: str,
    as_of: date,
    layouts: Mapping[str, Layout] | None = None,
) -> None:
    """Rebuild ``layer`` and downstream layers from stored tables, without reading the source."""
    if layer not in (SILVER, GOLD):
        raise ValueError(f"a run resumes at {SILVER} or {GOLD}, not at {layer}")
    if layer == SILVER:
        derived = DerivedStarSchema(RawLayer(warehouse), as_of)
        star = store_star(warehouse, derived, run_id, layouts=layouts)
    else:
        star = StoredStar(warehouse)
    extend_calendar(warehouse, star, run_id, star.written_years)
    with scratch_scope():
        store_kpis(warehouse, CachedStarSchema(star), run_id)


def rebuild_tables(
    warehouse: Warehouse,
    star: StarSchema,
    run_id: str,
    table_names: Sequence[str],
    kpi_names: Sequence[str],
) -> None:
    """Write the given ``star`` tables and, only if all succeed, rebuild the given KPI tables."""
    store_kpis(
        warehouse, store_star(warehouse, star, run_id, table_names), run_id, kpi_names
    )


def update_warehouse(
    warehouse: Warehouse, source: Source, run_id: str, as_of: date
) -> None:
    """Like ``run_warehouse``, but update each table incrementally from the loaded changes.

    This is only correct if the last update completed and no table has been written since.
    Otherwise, and on the first run, fall back to a full rebuild with layouts for future updates.
    """
    journal = Journal(warehouse.spark, f"{warehouse.root}/control/updates")
    last_update = journal.read() or {}
    start_versions = _get_table_versions(warehouse)
    load_tables(warehouse, source, run_id)
    raw = RawLayer(warehouse)
    if last_update.get("versions") == start_versions and "as_of" in last_update:
        previous_raw = RawLayer(warehouse, versions=start_versions[BRONZE])
        previous_as_of = last_update["as_of"]
        sources = (previous_raw, raw.written_by(run_id), raw)
        with scratch_scope():
            _apply_increment(
                warehouse,
                Increment(*sources, date.fromisoformat(previous_as_of), as_of),
                run_id,
            )
    else:
        resume_warehouse(warehouse, SILVER, run_id, as_of, LAYOUTS)
    journal.write(
        {"run_id": run_id, "as_of": as_of, "versions": _get_table_versions(warehouse)}
    )


def versions(warehouse: Warehouse) -> Versions:
    return {
        (layer, name): warehouse.table(layer, name).version()
        for layer, names in TABLES_BY_LAYER.items()
        for name in names
    }


def detect_changes_since(
    warehouse: Warehouse, previous_versions: Versions
) -> DataFrame:
    """Report each table's ``row_count`` and whether it is ``unchanged``, ignoring load times."""

    def compare_to_snapshot(layer: str, name: str, snapshot: Snapshot) -> DataFrame:
        table = warehouse.table(layer, name)
        return check_rows_equal(
            *map(business_columns, table.rewritten_since(snapshot))
        ).select(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            lit(table.version().rows).cast("bigint").alias("row_count"),
            col("same").alias("unchanged"),
        )

    return union_all(
        compare_to_snapshot(*table, snapshot)
        for table, snapshot in previous_versions.items()
    )


def _apply_increment(warehouse: Warehouse, increment: Increment, run_id: str) -> None:
    def update_star_table(name: str) -> DataFrame | None:
        update_result = UPDATES[name](warehouse, increment, run_id)
        return materialize(update_result.changes()) if name in KPI_INPUTS else None

    spark = warehouse.spark
    changes = run_concurrently(
        spark, {name: partial(update_star_table, name) for name in STAR_TABLES}
    )
    extend_calendar(warehouse, StarSubset(warehouse, tables=changes), run_id)
    kpi_jobs = {
        name: partial(update_kpi, warehouse, name, changes, run_id)
        for name in KPI_TABLES
    }
    run_concurrently(spark, kpi_jobs)


def _get_table_versions(warehouse: Warehouse) -> dict[str, dict[str, int]]:
    return {
        layer: {name: warehouse.table(layer, name).last_number() for name in names}
        for layer, names in TABLES_BY_LAYER.items()
    }
