"""Serving copies of the star schema, optimized for analyst queries and registered in the catalog."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_start
from tillhouse.operators.compare import union_all
from tillhouse.parallel import run_concurrently
from tillhouse.quality.verdict import enforce_check
from tillhouse.schema import (
    BIGINT,
    INT,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    fields,
    create_literal_df,
)
from tillhouse.silver import dimensions, facts
from tillhouse.silver.star import MONTH, StarSchema, StoredStar
from tillhouse.storage import catalog, merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import DEFAULT_LAYOUT, Layout
from tillhouse.storage.warehouse import (
    SERVING,
    Warehouse,
    build_audit_columns,
    add_audit_columns,
)

TAX_ID_COLUMNS = ("pan", "gstin")
TABLE_SIZES_SCHEMA = fields(
    table_name=TEXT, row_count=BIGINT, partitions=INT, files=INT, size_bytes=BIGINT
)


@dataclass(frozen=True)
class ServingTableSpec:
    """A serving table's schema and the columns to compute optimizer statistics for."""

    schema: StructType
    analyzed: tuple[str, ...]


@dataclass(frozen=True)
class FactClusteringSpec:
    """The time, segment and ID columns used to partition and sort a large fact table."""

    time: str
    segment: str
    parent_id: str
    line_id: str

    def by_time(self) -> Layout:
        return Layout((MONTH,), (self.time, self.parent_id, self.line_id))

    def by_segment(self) -> Layout:
        return Layout((MONTH,), (self.segment, f"-{self.time}", self.line_id))


SERVING_TABLES = {
    "fact_cart_items": ServingTableSpec(
        facts.FACT_CART_ITEMS, ("cart_id", "variant_id", "cart_status")
    ),
    "fact_order_items": ServingTableSpec(
        facts.FACT_ORDER_ITEMS, ("order_id", "variant_id", "order_status")
    ),
    "fact_payments": ServingTableSpec(
        facts.FACT_PAYMENTS, ("order_id", "payment_status")
    ),
    "dim_customer": ServingTableSpec(
        StructType(
            [f for f in dimensions.DIM_CUSTOMER if f.name not in TAX_ID_COLUMNS]
        ),
        ("customer_id",),
    ),
    "dim_product": ServingTableSpec(dimensions.DIM_PRODUCT, ("variant_id",)),
}
FACT_CLUSTERING_SPECS = {
    "fact_cart_items": FactClusteringSpec(
        "cart_created_at", "cart_status", "cart_id", "cart_item_id"
    ),
    "fact_order_items": FactClusteringSpec(
        "order_datetime", "channel", "order_id", "order_item_id"
    ),
}


def publish_serving_tables(
    warehouse: Warehouse,
    star: StarSchema,
    run_id: str,
    names: Sequence[str] = tuple(SERVING_TABLES),
) -> DataFrame:
    """Overwrite the serving tables and return a reconciliation report. A mismatch fails the run."""
    tasks = {
        name: partial(publish_copy, warehouse, star, name, run_id) for name in names
    }
    run_concurrently(warehouse.spark, tasks)
    report = materialize(reconcile_serving_tables(warehouse, star, names))
    enforce_check(warehouse, "serving_copies", report, run_id)
    return report


def publish_copy(
    warehouse: Warehouse,
    star: StarSchema,
    name: str,
    run_id: str,
    layout_of: Callable[[FactClusteringSpec], Layout] = FactClusteringSpec.by_time,
) -> None:
    """Overwrite one serving table, compact it, refresh its statistics and log its size."""
    with warehouse.log.run(SERVING, name, run_id) as run:
        df, layout = (
            conform_to_schema(star.table(name), SERVING_TABLES[name].schema),
            DEFAULT_LAYOUT,
        )
        if spec := FACT_CLUSTERING_SPECS.get(name):
            df, layout = df.withColumn(MONTH, month_start(spec.time)), layout_of(spec)
        table = warehouse.table(SERVING, name)
        table.overwrite(add_audit_columns(df, run_id), layout)
        version = merge.compact(table)
        catalog.register(warehouse, SERVING, name, SERVING_TABLES[name].analyzed)
        run.rows_written = run.table_rows = version.rows
        run.details = {"files": len(version.files), "size_bytes": version.size_bytes}


def cluster_facts(
    warehouse: Warehouse, run_id: str, star: StarSchema | None = None
) -> None:
    """Rewrite both line-item facts, clustered by segment within each month, newest rows first.

    This lets a segment filter skip most of a monthly partition. Reads from ``star`` if given,
    otherwise from the existing serving tables.
    """
    star = star or StoredStar(warehouse, SERVING)
    tasks = {
        name: partial(
            publish_copy, warehouse, star, name, run_id, FactClusteringSpec.by_segment
        )
        for name in FACT_CLUSTERING_SPECS
    }
    run_concurrently(warehouse.spark, tasks)


def segments(warehouse: Warehouse) -> DataFrame:
    """Return row counts, units and time ranges by month and segment for both line-item facts."""
    return union_all(
        warehouse.read(SERVING, name)
        .groupBy(
            lit(name).alias("table_name"), MONTH, col(spec.segment).alias("segment")
        )
        .agg(
            count("*").alias("row_count"),
            F.sum("qty").alias("units"),
            F.min(spec.time).alias("min_time"),
            F.max(spec.time).alias("max_time"),
        )
        for name, spec in FACT_CLUSTERING_SPECS.items()
    )


def get_table_sizes(
    warehouse: Warehouse, names: Sequence[str] = tuple(SERVING_TABLES)
) -> DataFrame:
    """Return row, partition, file and byte counts for each serving table's current version."""
    versions = {name: warehouse.table(SERVING, name).version() for name in names}
    sizes = (
        (
            name,
            version.rows,
            len(version.partitions()),
            len(version.files),
            version.size_bytes,
        )
        for name, version in versions.items()
    )
    return create_literal_df(warehouse.spark, TABLE_SIZES_SCHEMA, sizes)


def reconcile_serving_tables(
    warehouse: Warehouse, star: StarSchema, names: Sequence[str] = tuple(SERVING_TABLES)
) -> DataFrame:
    """Compare row counts and max timestamps between ``star`` and the serving tables.

    The timestamp comparison detects time zone shifts.
    """

    def compute_star_metrics(prefix: str, star_schema: StarSchema) -> DataFrame:
        def compute_table_metrics(name: str) -> DataFrame:
            max_time = (
                F.max(FACT_CLUSTERING_SPECS[name].time)
                if name in FACT_CLUSTERING_SPECS
                else lit(None).cast(TIMESTAMP)
            )
            metrics = star_schema.table(name).select(lit(name), count("*"), max_time)
            return metrics.toDF("table_name", f"{prefix}_rows", f"{prefix}_max_time")

        return union_all(map(compute_table_metrics, names))

    serving_metrics = compute_star_metrics("copy", StoredStar(warehouse, SERVING))
    return (
        compute_star_metrics("source", star)
        .join(serving_metrics, "table_name")
        .selectExpr(
            "table_name",
            "source_rows",
            "copy_rows",
            "source_max_time",
            "copy_max_time",
            "source_rows = copy_rows AND source_max_time <=> copy_max_time AS ok",
        )
    )


def set_order_status(
    warehouse: Warehouse, order_id: int, status: str, run_id: str
) -> int:
    """Atomically update the status on all lines of an order and return the updated row count.

    Only files containing the order are rewritten. The update is idempotent.
    """
    name = "fact_order_items"
    with warehouse.log.run(SERVING, name, run_id) as run:
        table = warehouse.table(SERVING, name)
        needs_update = (col("order_id") == order_id) & ~col("order_status").eqNullSafe(
            status
        )
        assignments = {"order_status": lit(status), **build_audit_columns(run_id)}
        run.rows_written = merge.update(table, needs_update, assignments)
        catalog.sync_partition_locations(warehouse, SERVING, name)
        run.table_rows = table.version().rows
    return run.rows_written
