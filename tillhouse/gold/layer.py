"""Write the KPI tables, extending the calendar to cover each table's dates before publishing it."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.gold import kpis
from tillhouse.gold.calendar import add_missing_years, years_between
from tillhouse.parallel import run_concurrently
from tillhouse.silver.star import StarSchema
from tillhouse.storage.table import Snapshot
from tillhouse.storage.warehouse import GOLD, Warehouse, add_audit_columns

KPI_TABLES: dict[str, Callable[[StarSchema], DataFrame]] = {
    "cart_funnel": kpis.cart_funnel,
    "product_performance": kpis.product_performance,
    "daily_sales_summary": kpis.daily_sales_summary,
    "customer_summary": kpis.customer_summary,
    "payment_summary": kpis.payment_summary,
}


def store_kpis(
    warehouse: Warehouse,
    star: StarSchema,
    run_id: str,
    names: Sequence[str] = tuple(KPI_TABLES),
) -> None:
    """Rebuild the named KPI tables concurrently. A failure in one does not stop the others."""
    tasks = {
        name: partial(
            rebuild_kpi, warehouse, name, partial(KPI_TABLES[name], star), run_id
        )
        for name in names
    }
    run_concurrently(warehouse.spark, tasks)


def rebuild_kpi(
    warehouse: Warehouse, name: str, build: Callable[[], DataFrame], run_id: str
) -> Snapshot:
    """Fully refresh a KPI table in one logged run. The previous version remains readable."""
    with warehouse.log.run(GOLD, name, run_id) as run:
        snapshot = warehouse.table(GOLD, name).replace(
            stage_kpi(warehouse, name, build(), run_id)
        )
        run.rows_written = run.table_rows = snapshot.rows
    return snapshot


def stage_kpi(warehouse: Warehouse, name: str, df: DataFrame, run_id: str) -> Snapshot:
    """Stage rows for a KPI table and extend the calendar to cover their years."""
    table = warehouse.table(GOLD, name)
    df = add_audit_columns(df, run_id)
    if "date_key" not in df.columns:
        return table.stage(df)
    year = expr("date_key DIV 10000")
    staged = table.stage(df, first=F.min(year), last=F.max(year))
    add_missing_years(warehouse, years_between(**staged.metrics), run_id)
    return staged
