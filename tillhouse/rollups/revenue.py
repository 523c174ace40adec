"""Dashboard summary of net revenue, units and line count for valid orders, by day and channel.

The table may hold several partial aggregates per day and channel, which are summed on read.
New sales can therefore be appended, and sales are retracted by appending negated measures.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.dates import day_of, month_start
from tillhouse.functions.measures import sum_money, total
from tillhouse.functions.rules import is_valid_order
from tillhouse.operators.compare import diff_by_key
from tillhouse.parallel import run_concurrently
from tillhouse.silver.star import StarSchema
from tillhouse.storage import merge
from tillhouse.storage.table import Snapshot
from tillhouse.storage.warehouse import ROLLUPS, Warehouse, add_audit_columns

GROUP_KEYS = ("day", "channel")
HEADER = ("order_datetime", "channel")
MEASURES = ("net_revenue", "units", "lines")
# An append triggers compaction of the partial aggregates when the file count exceeds this.
MAX_FILES = 32


class RevenueMismatchError(RuntimeError):
    """Raised when the summary's total revenue does not match the order lines."""


def to_revenue_deltas(sales: DataFrame) -> DataFrame:
    """Convert valid sales to additive deltas for the summary.

    ``sales`` holds order lines or pre-aggregated lines and must include the order header columns.
    """
    return sales.where(is_valid_order()).select(
        day_of("order_datetime").alias("day"),
        "channel",
        col("line_total").alias("net_revenue"),
        col("qty").alias("units"),
        "lines",
    )


def to_revenue_retractions(sales: DataFrame) -> DataFrame:
    """Return negated deltas that reverse ``to_revenue_deltas`` for the same sales."""
    return to_revenue_deltas(sales).withColumns({name: -col(name) for name in MEASURES})


def get_revenue_deltas(star: StarSchema) -> DataFrame:
    return to_revenue_deltas(star.order_sums(*HEADER))


def daily_channel_revenue(star: StarSchema) -> DataFrame:
    """Compute the summary rows directly from the order lines."""
    return _sum_measures(get_revenue_deltas(star), *GROUP_KEYS)


def aggregate_by_month(rows: DataFrame) -> DataFrame:
    """Aggregate revenue deltas by month, omitting months with no valid lines."""
    return (
        _sum_measures(rows, month_start("day").alias("month"))
        .where("lines > 0")
        .orderBy("month")
    )


class RevenueSummary:
    NAME = "daily_channel_revenue"

    def __init__(self, warehouse: Warehouse, name: str = NAME):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.table(ROLLUPS, name)

    def partial_rows(self) -> DataFrame:
        return self.warehouse.read(ROLLUPS, self.name)

    def daily(self) -> DataFrame:
        """Return one row for each day and channel with at least one valid line."""
        return _sum_measures(self.partial_rows(), *GROUP_KEYS).where("lines > 0")

    def monthly(self) -> DataFrame:
        return aggregate_by_month(self.partial_rows())

    def rebuild(self, star: StarSchema, run_id: str, verify: bool = True) -> None:
        """Fully rebuild the summary, keeping the existing version if revenue verification fails."""
        with self.warehouse.log.run(ROLLUPS, self.name, run_id) as run:
            staged = self._stage(get_revenue_deltas(star), run_id)
            if verify:
                self.verify(star, staged)
            run.rows_written = run.table_rows = self.table.replace(staged).rows

    def refresh(
        self, star: StarSchema, start_date: date, end_date: date, run_id: str
    ) -> None:
        """Recompute and overwrite only the days from ``start_date`` to ``end_date``, inclusive."""
        with self.warehouse.log.run(ROLLUPS, self.name, run_id) as run:
            in_range = col("day").between(start_date, end_date)
            sales = star.orders_between(start_date, end_date, *HEADER)
            staged = self._stage(to_revenue_deltas(sales), run_id)
            run.table_rows = merge.replace_where(self.table, staged, in_range).rows
            run.rows_written = staged.rows

    def append(self, rows: DataFrame, run_id: str, **properties: object) -> None:
        """Append revenue deltas or retractions, saving ``properties`` in the same commit."""
        with self.warehouse.log.run(ROLLUPS, self.name, run_id) as run:
            staged = self._stage(rows, run_id)
            version = merge.append(self.table, staged, **properties)
            run.rows_written, run.table_rows = staged.rows, version.rows
        if len(version.files) > MAX_FILES:
            self.merge_partial_rows(run_id)

    def merge_partial_rows(self, run_id: str) -> None:
        """Compact the table to one row per day and channel without changing query results."""
        base_version = self.table.version()
        staged = self.table.stage(add_audit_columns(self.daily(), run_id))
        self.table.amend(base_version, [staged], base_version.files, base_version.rows)

    def verify(self, star: StarSchema, rows: Snapshot | None = None) -> None:
        """Reconcile total revenue in the summary, or staged ``rows``, with the valid order lines.

        Raise ``RevenueMismatchError`` if the totals differ.
        """

        def sum_revenue(df: DataFrame, column: str) -> Decimal:
            return df.agg(total(column)).first()[0]

        summary = self.table.scan(rows or self.table.version())
        valid_lines = star.order_sums().where(is_valid_order())
        totals = run_concurrently(
            self.warehouse.spark,
            {
                "summary": partial(sum_revenue, summary, "net_revenue"),
                "lines": partial(sum_revenue, valid_lines, "line_total"),
            },
        )
        if totals["summary"] != totals["lines"]:
            raise RevenueMismatchError(
                f"{self.name}: {totals['summary']}, lines: {totals['lines']}"
            )

    def differences_from(self, star: StarSchema) -> DataFrame:
        """Diff the summary against the order lines, returning missing, extra and different rows."""
        comparison_columns = [
            col(f"{side}.{measure}").alias(f"{prefix}_{measure}")
            for measure in MEASURES
            for prefix, side in (("stored", "actual"), ("raw", "expected"))
        ]
        mismatches = diff_by_key(daily_channel_revenue(star), self.daily(), GROUP_KEYS)
        return mismatches.select(*GROUP_KEYS, "problem", *comparison_columns)

    def _stage(self, rows: DataFrame, run_id: str) -> Snapshot:
        return self.table.stage(
            add_audit_columns(_sum_measures(rows, *GROUP_KEYS), run_id)
        )


def _sum_measures(rows: DataFrame, *key: Column | str) -> DataFrame:
    return rows.groupBy(*key).agg(
        sum_money("net_revenue").alias("net_revenue"),
        total("units").alias("units"),
        total("lines").alias("lines"),
    )
