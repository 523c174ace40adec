"""Read interface for the star schema, either derived on demand or backed by stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    lit,
    make_dt_interval,
    year,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.rules import cart_line_value
from tillhouse.operators.joins import lookup_join
from tillhouse.parallel import compute_once, run_concurrently
from tillhouse.silver import dimensions, facts
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.raw import RawLayer
from tillhouse.sources.tables import Source
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import DEFAULT_LAYOUT, Layout, Snapshot
from tillhouse.storage.warehouse import SILVER, Warehouse

# Each table's builder and raw input tables. The first input determines the table's grain.
STAR_TABLES = {
    "fact_cart_items": (facts.fact_cart_items, ("cart_items", "carts")),
    "fact_order_items": (facts.fact_order_items, ("order_items", "shop_orders")),
    "fact_payments": (facts.fact_payments, ("payments",)),
    "dim_customer": (dimensions.dim_customer, ("customers", "customer_addresses")),
    "dim_customer_address": (dimensions.dim_customer_address, ("customer_addresses",)),
    "dim_product": (
        dimensions.dim_product,
        (
            "product_variants",
            "products",
            "categories",
            "brands",
            "product_tax_profiles",
        ),
    ),
    "dim_variant_attribute": (
        dimensions.dim_variant_attribute,
        ("variant_attribute_values", "attributes", "attribute_values"),
    ),
}
STAR_INPUTS = tuple(
    dict.fromkeys(name for _, inputs in STAR_TABLES.values() for name in inputs)
)
# Timestamp columns of each fact table. The calendar must cover all of them.
FACT_TIMESTAMP_COLUMNS = {
    "fact_cart_items": ("cart_created_at", "cart_updated_at", "abandoned_at"),
    "fact_order_items": ("order_datetime",),
    "fact_payments": ("paid_at",),
}
# Partition column for the line-item facts in the serving layer.
MONTH = "month"
# The self-contained jobs look up tax as of a fixed date to keep their results reproducible.
REPORTING_DAY = date(2026, 1, 31)

# Results of the ``build_year_range_aggs`` aggregates, keyed by fact table name.
YearRanges = Mapping[str, Mapping[str, int | None]]


class StarSchema(Protocol):
    # The underlying raw tables, for the few columns not included in the star schema.
    source: Source

    def table(self, name: str) -> DataFrame:
        """Return the named table, which must be one of ``STAR_TABLES``."""

    def orders(self, *header_cols: str) -> DataFrame:
        """Return one row per non-empty order with its ID, status, ``header_cols`` and totals."""

    def carts(self, *header_cols: str) -> DataFrame:
        """Return one row per non-empty cart with its ID, status, ``header_cols`` and totals."""

    def order_sums(self, *header_cols: str) -> DataFrame:
        """Like ``orders``, but may return multiple rows per order. For additive aggregates only."""

    def cart_sums(self, *header_cols: str) -> DataFrame:
        """Like ``carts``, but may return multiple rows per cart. For additive aggregates only."""

    def orders_between(
        self, start_date: date, end_date: date, *header_cols: str
    ) -> DataFrame:
        """Return ``orders`` in the inclusive date range, without reading other orders' lines."""

    def latest_orders(self, days: int, *header_cols: str) -> DataFrame:
        """Return ``orders`` within ``days`` days of the latest order, with ``order_datetime``."""

    def product_names(self) -> DataFrame:
        """Return ``variant_id`` and ``product_name`` from the product dimension."""
        return self.table("dim_product").select("variant_id", "product_name")


@dataclass(frozen=True)
class DerivedStarSchema(StarSchema):
    """Computes tables from the source on demand without persisting them."""

    source: Source
    as_of: date = field(default_factory=date.today)

    @classmethod
    def of_extracts(cls, spark: SparkSession, folder: str) -> DerivedStarSchema:
        return cls(Extracts(spark, folder), REPORTING_DAY)

    def table(self, name: str) -> DataFrame:
        builder, inputs = STAR_TABLES[name]
        kwargs = {"as_of": self.as_of} if builder is dimensions.dim_product else {}
        return builder(*map(self.source.read, inputs), **kwargs)

    def orders(self, *header_cols: str) -> DataFrame:
        read = self.source.read
        return facts.compute_order_totals(
            read("order_items"), read("shop_orders"), *header_cols
        )

    def carts(self, *header_cols: str) -> DataFrame:
        read = self.source.read
        return facts.compute_cart_totals(
            read("cart_items"), read("carts"), *header_cols
        )

    order_sums = orders
    cart_sums = carts

    def orders_between(
        self, start_date: date, end_date: date, *header_cols: str
    ) -> DataFrame:
        orders_in_range = self.source.read_where(
            "shop_orders", _order_date_between(start_date, end_date)
        )
        orders = materialize(
            orders_in_range.select("order_id", "order_status", *header_cols)
        )
        lines = self.source.read_matching("order_items", orders.select("order_id"))
        return facts.compute_order_totals(lines, orders, *header_cols)

    def latest_orders(self, days: int, *header_cols: str) -> DataFrame:
        return _filter_last_n_days(
            materialize(self.orders("order_datetime", *header_cols)), days
        )

    def product_names(self) -> DataFrame:
        variants, products = map(self.source.read, ("product_variants", "products"))
        name_lookup = products.select("product_id", "product_name")
        joined = lookup_join(
            variants, name_lookup, ["product_id"], spread_by="variant_id"
        )
        return joined.select("variant_id", "product_name")


@dataclass(frozen=True)
class StoredStar(StarSchema):
    """Reads tables from a warehouse layer, falling back to Silver for those with no serving copy.

    ``written_years`` holds each fact table's year range as written by ``store_star``. It does not
    reflect later updates.
    """

    warehouse: Warehouse
    layer: str = SILVER
    written_years: YearRanges = field(default_factory=dict, compare=False, kw_only=True)

    @property
    def source(self) -> Source:
        return RawLayer(self.warehouse)

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(self._layer_of(name), name)

    def orders(self, *header_cols: str) -> DataFrame:
        lines = self.table("fact_order_items")
        return facts.sum_order_lines(lines, "order_id", "order_status", *header_cols)

    def carts(self, *header_cols: str) -> DataFrame:
        lines = self.table("fact_cart_items")
        return facts.sum_cart_lines(lines, "cart_id", "cart_status", *header_cols)

    def order_sums(self, *header_cols: str) -> DataFrame:
        measures = (lit(1).alias("lines"), "qty", *facts.ORDER_AMOUNT_COLUMNS)
        return self.table("fact_order_items").select(
            "order_id", "order_status", *header_cols, *measures
        )

    def cart_sums(self, *header_cols: str) -> DataFrame:
        measures = (lit(1).alias("lines"), "qty", cart_line_value().alias("value"))
        return self.table("fact_cart_items").select(
            "cart_id", "cart_status", *header_cols, *measures
        )

    def orders_between(
        self, start_date: date, end_date: date, *header_cols: str
    ) -> DataFrame:
        lines = self.table("fact_order_items").where(
            _order_date_between(start_date, end_date)
        )
        if MONTH in lines.columns:
            lines = lines.where(col(MONTH).between(start_date.replace(day=1), end_date))
        return facts.sum_order_lines(lines, "order_id", "order_status", *header_cols)

    def latest_orders(self, days: int, *header_cols: str) -> DataFrame:
        name = "fact_order_items"
        lines = self.table(name)
        partitions = (
            self.warehouse.table(self._layer_of(name), name).version().partitions()
        )
        if latest_month := max(partitions, default="").removeprefix(f"{MONTH}="):
            start_date = date.fromisoformat(latest_month) - timedelta(days)
            lines = lines.where(col(MONTH) >= start_date.replace(day=1))
        lines = _filter_last_n_days(lines, days)
        return facts.sum_order_lines(
            lines, "order_id", "order_status", "order_datetime", *header_cols
        )

    def _layer_of(self, name: str) -> str:
        has_serving_copy = (
            self.layer != SILVER
            and self.warehouse.table(self.layer, name).last_number()
        )
        return self.layer if has_serving_copy else SILVER


class CachedStarSchema:
    """Wraps a star schema to cache work shared by multiple consumers.

    Each table's plan is built once, so skewed key detection also runs once. Order totals are
    materialized in the first caller's scratch scope. Everything else is delegated to the wrapped
    star schema.
    """

    def __init__(self, star: StarSchema):
        header_cols = [
            name for name in facts.ORDER_HEADER_COLUMNS if name != "order_status"
        ]
        self._star = star
        self._tables = {
            name: compute_once(partial(star.table, name)) for name in STAR_TABLES
        }
        self._orders = compute_once(lambda: materialize(star.orders(*header_cols)))

    def table(self, name: str) -> DataFrame:
        return self._tables[name]()

    def orders(self, *header_cols: str) -> DataFrame:
        if not set(header_cols) <= set(facts.ORDER_HEADER_COLUMNS):
            return self._star.orders(*header_cols)
        measures = ("lines", "qty", *facts.ORDER_AMOUNT_COLUMNS)
        return self._orders().select(
            "order_id", "order_status", *header_cols, *measures
        )

    def __getattr__(self, name: str):
        return getattr(self._star, name)


def build_year_range_aggs(name: str) -> dict[str, Column]:
    """Return aggregates for a fact table's ``first`` and ``last`` year; empty for other tables."""
    if name not in FACT_TIMESTAMP_COLUMNS:
        return {}
    bounds = array(
        *(
            agg_fn(time_col)
            for time_col in FACT_TIMESTAMP_COLUMNS[name]
            for agg_fn in (F.min, F.max)
        )
    )
    return {"first": year(array_min(bounds)), "last": year(array_max(bounds))}


def store_star(
    warehouse: Warehouse,
    star: StarSchema,
    run_id: str,
    names: Sequence[str] = tuple(STAR_TABLES),
    layouts: Mapping[str, Layout] | None = None,
) -> StoredStar:
    """Rebuild the given Silver tables concurrently. A failure in one does not stop the others.

    Sorting requires a shuffle, so tables without a layout are written unsorted.
    """

    def rebuild_table(name: str) -> Snapshot:
        builder = partial(star.table, name)
        layout = (layouts or {}).get(name, DEFAULT_LAYOUT)
        return warehouse.rebuild(
            SILVER, name, builder, run_id, layout, **build_year_range_aggs(name)
        )

    snapshots = run_concurrently(
        warehouse.spark, {name: partial(rebuild_table, name) for name in names}
    )
    year_ranges = {
        name: snapshots[name].metrics
        for name in names
        if name in FACT_TIMESTAMP_COLUMNS
    }
    return StoredStar(warehouse, written_years=year_ranges)


def _order_date_between(start_date: date, end_date: date) -> Column:
    return day_of("order_datetime").between(start_date, end_date)


def _filter_last_n_days(df: DataFrame, days: int) -> DataFrame:
    cutoff = df.select(F.max("order_datetime") - make_dt_interval(lit(days))).scalar()
    return df.where(col("order_datetime") >= cutoff)
