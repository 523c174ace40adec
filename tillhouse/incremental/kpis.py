"""Incrementally update the KPI tables from changed rows in the star schema.

A changed row affects both its previous and its current aggregation group. These groups are
recomputed by running the full-rebuild logic on a star schema subset containing only their rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.functions.dates import day_of
from tillhouse.gold.layer import KPI_TABLES, stage_kpi
from tillhouse.operators.compare import union_all
from tillhouse.operators.joins import semi_join, filter_by_keys
from tillhouse.operators.ranges import build_date_filter
from tillhouse.silver.star import StoredStar
from tillhouse.storage import merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import GOLD, Warehouse

ORDER_LINES = "fact_order_items"
CART_LINES = "fact_cart_items"
PAYMENTS = "fact_payments"
KPI_INPUTS = (ORDER_LINES, CART_LINES, PAYMENTS, "dim_product", "dim_customer")

# Star schema tables, keyed by name.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class StarSubset(StoredStar):
    """A star schema backed by the given DataFrames."""

    tables: Tables = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


def update_kpi(warehouse: Warehouse, name: str, changes: Tables, run_id: str) -> None:
    """Rebuild a KPI table's groups affected by ``changes`` (old and new rows of ``KPI_INPUTS``)."""
    with warehouse.log.run(GOLD, name, run_id) as run:
        keys, tables = REFRESH_SCOPES[name](StoredStar(warehouse), changes)
        kpi_df = KPI_TABLES[name](StarSubset(warehouse, tables=tables))
        staged = stage_kpi(warehouse, name, kpi_df, run_id)
        version = merge.upsert_by_keys(warehouse.table(GOLD, name), staged, keys)
        run.rows_written, run.table_rows = staged.rows, version.rows


def _affected_sales_days(star: StoredStar, changes: Tables) -> tuple[DataFrame, Tables]:
    days = _keys(["order_date"], _with_order_date(changes[ORDER_LINES]))
    return days, {ORDER_LINES: _get_order_lines_for_keys(star, days)}


def _affected_variant_days(
    star: StoredStar, changes: Tables
) -> tuple[DataFrame, Tables]:
    variant_ids = _keys(["variant_id"], changes["dim_product"])
    stored_kpis = star.warehouse.read(GOLD, "product_performance")
    stale_kpis = filter_by_keys(stored_kpis, variant_ids, spread_by="order_date")
    keys = _keys(
        ["order_date", "variant_id"], _with_order_date(changes[ORDER_LINES]), stale_kpis
    )
    products = filter_by_keys(
        star.table("dim_product"), _keys(["variant_id"], keys), spread_by="sku"
    )
    return keys, {
        ORDER_LINES: _get_order_lines_for_keys(star, keys),
        "dim_product": products,
    }


def _affected_customers(star: StoredStar, changes: Tables) -> tuple[DataFrame, Tables]:
    customer_ids = _keys(["customer_id"], changes[ORDER_LINES], changes["dim_customer"])
    return customer_ids, {
        ORDER_LINES: filter_by_keys(
            star.table(ORDER_LINES), customer_ids, spread_by="order_item_id"
        ),
        "dim_customer": filter_by_keys(
            star.table("dim_customer"), customer_ids, spread_by="customer_id"
        ),
    }


def _affected_cart_days(star: StoredStar, changes: Tables) -> tuple[DataFrame, Tables]:
    cart_date = day_of("cart_created_at")
    days = _keys(["cart_date"], changes[CART_LINES].withColumn("cart_date", cart_date))
    candidate_lines = star.table(CART_LINES).where(
        build_date_filter(days, "cart_created_at")
    )
    lines = semi_join(
        candidate_lines.withColumn("cart_date", cart_date),
        days,
        spread_by="cart_item_id",
    )
    return days, {CART_LINES: lines}


def _affected_payment_days(
    star: StoredStar, changes: Tables
) -> tuple[DataFrame, Tables]:
    payment_order_ids = _keys(["order_id"], changes[PAYMENTS])
    payment_order_lines = filter_by_keys(
        star.table(ORDER_LINES), payment_order_ids, spread_by="order_item_id"
    )
    days = _keys(
        ["order_date"],
        _with_order_date(changes[ORDER_LINES]),
        _with_order_date(payment_order_lines),
    )
    lines = _get_order_lines_for_keys(star, days)
    payments = filter_by_keys(
        star.table(PAYMENTS), _keys(["order_id"], lines), spread_by="payment_id"
    )
    return days, {ORDER_LINES: lines, PAYMENTS: payments}


# Per KPI table, a function returning its affected keys and the rows needed to recompute them.
REFRESH_SCOPES = {
    "daily_sales_summary": _affected_sales_days,
    "product_performance": _affected_variant_days,
    "customer_summary": _affected_customers,
    "cart_funnel": _affected_cart_days,
    "payment_summary": _affected_payment_days,
}


def _keys(columns: list[str], *tables: DataFrame) -> DataFrame:
    return materialize(union_all(df.select(*columns) for df in tables).distinct())


def _with_order_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_date", day_of("order_datetime"))


def _get_order_lines_for_keys(star: StoredStar, keys: DataFrame) -> DataFrame:
    candidate_lines = star.table(ORDER_LINES).where(
        build_date_filter(keys, "order_datetime")
    )
    return semi_join(_with_order_date(candidate_lines), keys, spread_by="order_item_id")
