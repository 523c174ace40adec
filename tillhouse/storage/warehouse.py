"""A warehouse: one root folder containing the tables of every layer and the control tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import utc_now, timestamp_ntz_literal
from tillhouse.storage.control import LoadState, RunLog
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.table import DEFAULT_LAYOUT, Layout, Snapshot, Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
ROLLUPS = "rollups"
SERVING = "serving"
QUALITY = "quality"
IDENTITY = "identity"

# The run id of a self-contained job that loads only once.
FIRST_RUN_ID = "run_1"
# These account for most of the bytes written per run. Smaller tables keep the default compression,
# since Spark uses file size to decide whether to broadcast them.
HIGH_COMPRESSION_TABLES = ((SILVER, "fact_cart_items"), (SILVER, "fact_order_items"))


class Warehouse:
    """``catalog_prefix`` namespaces the databases of warehouses that share a Spark catalog."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix
        self.log = RunLog(spark, f"{self.root}/control/run_log")
        self.load_state = LoadState(spark, f"{self.root}/control/load_state")
        self._open = cache(partial(Table, spark))

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, removed on application exit."""
        root = create_scratch_folder(spark)
        return cls(spark, root, catalog_prefix=f"scratch_{root[-12:]}_")

    def table(self, layer: str, name: str) -> Table:
        return self._open(
            f"{self.root}/{layer}/{name}", (layer, name) in HIGH_COMPRESSION_TABLES
        )

    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        """Read a table's business columns, excluding lineage and audit columns."""
        return business_columns(self.table(layer, name).read(version))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of a stream."""
        return f"{self.root}/control/streams/{stream_name}"

    def rebuild(
        self,
        layer: str,
        name: str,
        build: Callable[[], DataFrame],
        run_id: str,
        layout: Layout = DEFAULT_LAYOUT,
        **metrics: Column,
    ) -> Snapshot:
        """Overwrite a table with the result of ``build`` plus audit columns, as one logged run.

        The aggregate ``metrics`` are collected during the write and returned in the snapshot.
        """
        with self.log.run(layer, name, run_id) as run:
            snapshot = self.table(layer, name).overwrite(
                add_audit_columns(build(), run_id), layout, **metrics
            )
            run.rows_written = run.table_rows = snapshot.rows
        return snapshot


def build_audit_columns(run_id: str) -> dict[str, Column]:
    """Build the audit columns that record each derived row's load time and run id."""
    return {"_loaded_at": timestamp_ntz_literal(utc_now()), "_batch_id": lit(run_id)}


def add_audit_columns(rows: DataFrame, run_id: str) -> DataFrame:
    return rows.withColumns(build_audit_columns(run_id))


def written_by(run_id: str) -> Column:
    return col("_batch_id").eqNullSafe(run_id)


def business_columns(rows: DataFrame) -> DataFrame:
    """Drop the warehouse's metadata columns, whose names begin with an underscore."""
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))
