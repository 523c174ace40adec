"""Mergeable sketches of distinct orders and customers by day and channel.

Distinct counts are not additive, since a customer can buy on multiple days. HyperLogLog (HLL)
sketches can be merged, and their size is bounded regardless of cardinality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from tillhouse.functions.dates import day_of
from tillhouse.functions.measures import total
from tillhouse.functions.rules import is_valid_order
from tillhouse.operators.ranges import key_ranges
from tillhouse.silver.star import StarSchema
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Layout
from tillhouse.storage.warehouse import (
    ROLLUPS,
    Warehouse,
    business_columns,
    add_audit_columns,
)

GROUP_KEYS = ("day", "channel")
HEADER_COLUMNS = ("order_datetime", "channel", "customer_id")
# 2^15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
HLL_LG_CONFIG_K = 15
DAILY_LAYOUT = Layout(sort_by=GROUP_KEYS)


def build_hll_sketches(sales: DataFrame) -> DataFrame:
    """Aggregate valid sales into line counts and HLL sketches by day and channel.

    ``sales`` holds order lines or pre-aggregated lines and must include ``HEADER_COLUMNS``.
    """
    return (
        sales.where(is_valid_order())
        .groupBy(day_of("order_datetime").alias("day"), "channel")
        .agg(
            total("lines").alias("lines"),
            hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        )
    )


class AudienceSummary:
    NAME = "daily_audience"

    def __init__(self, warehouse: Warehouse, name: str = NAME):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.table(ROLLUPS, name)

    def rebuild(self, star: StarSchema, run_id: str) -> None:
        self.warehouse.rebuild(
            ROLLUPS,
            self.name,
            lambda: build_hll_sketches(star.order_sums(*HEADER_COLUMNS)),
            run_id,
            DAILY_LAYOUT,
        )

    def absorb(self, sales: DataFrame, run_id: str, **properties: object) -> None:
        """Merge new sales into the stored sketches, saving ``properties`` in the same commit.

        Only files containing an affected day are rewritten.
        """
        with self.warehouse.log.run(ROLLUPS, self.name, run_id) as run:
            sketches, base_version = (
                materialize(build_hll_sketches(sales)),
                self.table.current(),
            )
            affected_files, dropped_row_count = {}, 0
            if base_version:
                day_filter = key_ranges(sketches.select("day"))
                affected_files = self.table.files_holding(
                    base_version, lambda df: df.where(day_filter)
                )
                existing = business_columns(
                    self.table.scan(base_version, affected_files)
                )
                sketches, dropped_row_count = (
                    sketches.unionByName(existing),
                    existing.count(),
                )
            union_exprs = (
                hll_union_agg(name).alias(name) for name in ("orders", "customers")
            )
            sketches = sketches.groupBy(*GROUP_KEYS).agg(
                total("lines").alias("lines"), *union_exprs
            )
            staged = self.table.stage(add_audit_columns(sketches, run_id), DAILY_LAYOUT)
            version = self.table.amend(
                base_version, [staged], affected_files, dropped_row_count, **properties
            )
            run.rows_written, run.table_rows = staged.rows, version.rows

    def daily(self) -> DataFrame:
        """Return the valid line count and approximate distinct orders and customers by day."""
        return (
            self._rows()
            .groupBy("day")
            .agg(
                total("lines").alias("lines"),
                _estimate_distinct_count("orders").alias("approx_orders"),
                _estimate_distinct_count("customers").alias("approx_customers"),
            )
        )

    def active_customers(self) -> DataFrame:
        """Estimate distinct customers by month ('YYYY-MM'), year ('YYYY') and overall ('all')."""
        month = date_format("day", "yyyy-MM")
        year = date_format("day", "yyyy")
        return (
            self._rows()
            .withColumn("period", explode(array(month, year, lit("all"))))
            .groupBy("period")
            .agg(
                total("lines").alias("lines"),
                _estimate_distinct_count("customers").alias("active_customers"),
            )
        )

    def _rows(self) -> DataFrame:
        return self.warehouse.read(ROLLUPS, self.name)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
