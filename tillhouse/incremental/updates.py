"""Incremental updates that find the affected keys, then rebuild and replace their rows.

Each update produces the same rows as a full rebuild and publishes one new table version. Affected
rows are recomputed rather than adjusted by deltas, so applying an increment is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import day_of
from tillhouse.gold.kpis import aggregate_daily_sales
from tillhouse.gold.layer import stage_kpi
from tillhouse.operators.compare import find_changed_rows, union_all
from tillhouse.operators.joins import is_effective_on, semi_join
from tillhouse.operators.picking import get_latest_records
from tillhouse.operators.ranges import build_date_filter
from tillhouse.silver.dimensions import dim_customer, dim_product, dim_variant_attribute
from tillhouse.silver.facts import compute_order_totals
from tillhouse.silver.star import REPORTING_DAY, STAR_TABLES
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.tables import TABLES, Source
from tillhouse.storage import merge
from tillhouse.storage.control import TableRun
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Layout
from tillhouse.storage.warehouse import (
    GOLD,
    SILVER,
    Warehouse,
    business_columns,
    add_audit_columns,
)

# IDs increase over time and most changes hit recent rows, so sorting by key limits file rewrites.
LAYOUTS = {
    name: Layout(sort_by=TABLES[grain].key)
    for name, (_, (grain, *_)) in STAR_TABLES.items()
}


@dataclass(frozen=True)
class Increment:
    """Source snapshots ``before`` and ``after`` an extract, plus its new or changed rows.

    ``as_of_before`` and ``as_of`` are the previous and current dates for product tax lookups.
    """

    before: Source
    changes: Source
    after: Source
    as_of_before: date = REPORTING_DAY
    as_of: date = REPORTING_DAY

    @classmethod
    def of_pull(cls, extracts: Extracts, extract_no: int) -> Increment:
        return cls(
            extracts.through(extract_no - 1),
            extracts.pull(extract_no),
            extracts.through(extract_no),
        )

    def touched(self, column: str, *tables: str) -> DataFrame:
        """Return the distinct values of ``column`` across the changed rows of ``tables``."""
        return _distinct_values(column, *map(self.changes.read, tables))

    def differing(self, name: str) -> DataFrame:
        """Return rows present in only one snapshot, for a table always extracted in full."""
        return find_changed_rows(self.before.read(name), self.after.read(name))

    def relabelled(self, name: str, column: str, code_list: str) -> DataFrame:
        """Return the table's rows whose ``column`` references a changed code list entry."""
        codes = (
            self.differing(code_list).select(col("code_id").alias(column)).distinct()
        )
        return self.after.read_matching(name, codes)


@dataclass(frozen=True)
class RowChanges:
    """The rows an update removed from a star schema table (in batches) and the rows it added."""

    removed: Sequence[DataFrame]
    added: DataFrame

    def changes(self) -> DataFrame:
        """Return the old and new rows, excluding those whose business columns are unchanged."""
        added = business_columns(self.added)
        removed = (materialize(business_columns(batch)) for batch in self.removed)
        return find_changed_rows(union_all([added.limit(0), *removed]), added)


def update_dim_customer(
    warehouse: Warehouse, increment: Increment, run_id: str
) -> RowChanges:
    """Rebuild the customers who have a new account or a new address."""
    with warehouse.log.run(SILVER, "dim_customer", run_id) as run:
        input_tables = ("customers", "customer_addresses")
        customer_ids = increment.touched("customer_id", *input_tables)
        rebuilt = dim_customer(
            *(
                increment.after.read_matching(name, customer_ids)
                for name in input_tables
            )
        )
        return _replace_rows(warehouse, run, rebuilt, customer_ids)


def update_dim_product(
    warehouse: Warehouse, increment: Increment, run_id: str
) -> RowChanges:
    """Rebuild new products and those whose variants, category name, brand name or tax changed."""
    with warehouse.log.run(SILVER, "dim_product", run_id) as run:
        after = increment.after
        snapshots = (
            (increment.before, increment.as_of_before),
            (after, increment.as_of),
        )
        effective_taxes = (
            source.read("product_tax_profiles").where(is_effective_on(lit(as_of)))
            for source, as_of in snapshots
        )
        product_ids = _distinct_values(
            "product_id",
            *map(increment.changes.read, ("products", "product_variants")),
            increment.relabelled("products", "category_id", "categories"),
            increment.relabelled("products", "brand_id", "brands"),
            find_changed_rows(*effective_taxes),
        )
        variants, products, tax_profiles = (
            after.read_matching(name, product_ids)
            for name in ("product_variants", "products", "product_tax_profiles")
        )
        code_lists = map(after.read, ("categories", "brands"))
        rebuilt = dim_product(
            variants, products, *code_lists, tax_profiles, increment.as_of
        )
        return _replace_rows(warehouse, run, rebuilt, product_ids)


def update_dim_variant_attribute(
    warehouse: Warehouse, increment: Increment, run_id: str
) -> RowChanges:
    """Rebuild variants whose attributes or their values were added, removed, changed or renamed."""
    with warehouse.log.run(SILVER, "dim_variant_attribute", run_id) as run:
        bridge_table = "variant_attribute_values"
        variant_ids = _distinct_values(
            "variant_id",
            increment.differing(bridge_table),
            increment.relabelled(bridge_table, "attribute_id", "attributes"),
            increment.relabelled(
                bridge_table, "attribute_value_id", "attribute_values"
            ),
        )
        code_lists = map(increment.after.read, ("attributes", "attribute_values"))
        rebuilt = dim_variant_attribute(
            increment.after.read_matching(bridge_table, variant_ids), *code_lists
        )
        return _replace_rows(warehouse, run, rebuilt, variant_ids)


def update_copy(
    name: str, warehouse: Warehouse, increment: Increment, run_id: str
) -> RowChanges:
    """Rebuild the changed rows of a table derived row by row from a single source table."""
    build, (source_table,) = STAR_TABLES[name]
    with warehouse.log.run(SILVER, name, run_id) as run:
        changed = increment.changes.read(source_table)
        return _replace_rows(
            warehouse, run, build(changed), changed.select(*TABLES[source_table].key)
        )


def update_line_fact(
    name: str, warehouse: Warehouse, increment: Increment, run_id: str
) -> RowChanges:
    """Rebuild the order or cart lines that changed or whose header changed.

    This adds earlier lines with a late-arriving header and removes lines that are now orphaned.
    """
    build, (line_table, header_table) = STAR_TABLES[name]
    (line_key,), (header_key,) = TABLES[line_table].key, TABLES[header_table].key
    with warehouse.log.run(SILVER, name, run_id) as run:
        changed = increment.changes.read(line_table)
        existing = increment.before.read_matching(
            line_table, increment.touched(header_key, header_table)
        )
        combined = changed.withColumn("_is_new", lit(True)).unionByName(
            existing, allowMissingColumns=True
        )
        lines = materialize(get_latest_records(combined, [line_key], "_is_new"))
        headers = increment.after.read_matching(
            header_table, lines.select(header_key).distinct()
        )
        return _replace_rows(
            warehouse, run, build(lines, headers), lines.select(line_key)
        )


def update_daily_sales(warehouse: Warehouse, increment: Increment, run_id: str) -> None:
    """Recompute the dates on which an affected order has lines before or after the increment.

    Both are needed because a timestamp correction can move an order to a different date.
    """
    name = "daily_sales_summary"
    with warehouse.log.run(GOLD, name, run_id) as run:
        days = _get_affected_dates(increment)
        candidate_orders = increment.after.read_where(
            "shop_orders", build_date_filter(days, "order_datetime")
        )
        orders = materialize(
            semi_join(
                _select_order_headers(candidate_orders), days, spread_by="order_id"
            )
        )
        items = increment.after.read_matching("order_items", orders.select("order_id"))
        sales = aggregate_daily_sales(
            compute_order_totals(items, orders, "order_datetime", "channel")
        )
        staged = stage_kpi(warehouse, name, sales, run_id)
        version = merge.upsert_by_keys(warehouse.table(GOLD, name), staged, days)
        run.rows_written, run.table_rows = staged.rows, version.rows


UPDATES = {
    "dim_customer": update_dim_customer,
    "dim_customer_address": partial(update_copy, "dim_customer_address"),
    "dim_product": update_dim_product,
    "dim_variant_attribute": update_dim_variant_attribute,
    "fact_cart_items": partial(update_line_fact, "fact_cart_items"),
    "fact_order_items": partial(update_line_fact, "fact_order_items"),
    "fact_payments": partial(update_copy, "fact_payments"),
    "daily_sales_summary": update_daily_sales,
}


def _replace_rows(
    warehouse: Warehouse, run: TableRun, df: DataFrame, keys: DataFrame
) -> RowChanges:
    table = warehouse.table(SILVER, run.table_name)
    staged = table.stage(add_audit_columns(df, run.run_id), LAYOUTS[run.table_name])
    rewrite_plan = merge.plan_rewrite_by_keys(table, keys)
    run.rows_written, run.table_rows = (
        staged.rows,
        merge.apply_rewrite(table, staged, rewrite_plan).rows,
    )
    return RowChanges(rewrite_plan.outdated, table.scan(staged))


def _distinct_values(column: str, *tables: DataFrame) -> DataFrame:
    return materialize(union_all(df.select(column) for df in tables).distinct())


def _get_affected_dates(increment: Increment) -> DataFrame:
    """Return dates on which affected orders had or have lines, scanning each table history once."""
    order_ids = increment.touched("order_id", "shop_orders", "order_items")

    def read_order_state(read: Callable[[str], DataFrame], prefix: str) -> DataFrame:
        days = read("shop_orders").select(
            "order_id", day_of("order_datetime").alias(f"{prefix}_day")
        )
        lines = read("order_items").select(
            "order_id", lit(True).alias(f"{prefix}_lines")
        )
        return days.unionByName(lines, allowMissingColumns=True)

    old_state = read_order_state(
        partial(increment.before.read_matching, keys=order_ids), "old"
    )
    combined = old_state.unionByName(
        read_order_state(increment.changes.read, "new"), allowMissingColumns=True
    )
    orders = combined.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    old_date_expr = "if(old_lines, old_day, NULL)"
    new_date_expr = "if(old_lines OR new_lines, nvl(new_day, old_day), NULL)"
    days = orders.selectExpr(
        f"explode(array({old_date_expr}, {new_date_expr})) AS order_date"
    )
    return _distinct_values("order_date", days.dropna())


def _select_order_headers(orders: DataFrame) -> DataFrame:
    order_date = day_of("order_datetime").alias("order_date")
    return orders.select(
        "order_id", "order_status", "order_datetime", "channel", order_date
    )
