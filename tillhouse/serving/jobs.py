"""Self-contained serving jobs. Each publishes from the extracts into a temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.measures import sum_money
from tillhouse.functions.rules import RETURNED
from tillhouse.reports.orders import get_default_order_id
from tillhouse.serving import copies, exports
from tillhouse.silver.jobs import build_temp_star_schema
from tillhouse.silver.star import MONTH, DerivedStarSchema, StoredStar
from tillhouse.storage.csv import CsvExport
from tillhouse.storage.scratch import create_scratch_folder
from tillhouse.storage.warehouse import FIRST_RUN_ID, SERVING, Warehouse


def copy_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the five serving tables and reconcile each against its source."""
    star = build_temp_star_schema(spark, folder, *copies.SERVING_TABLES)
    return copies.publish_serving_tables(star.warehouse, star, FIRST_RUN_ID)


def clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster both line-item facts by month and segment, and return per-segment statistics."""
    star = build_temp_star_schema(spark, folder, *copies.FACT_CLUSTERING_SPECS)
    copies.cluster_facts(star.warehouse, FIRST_RUN_ID, star)
    return copies.segments(star.warehouse)


def order_status_update(
    spark: SparkSession,
    folder: str,
    order_id: int | None = None,
    status: str = RETURNED,
) -> DataFrame:
    """Update one order's status in the serving fact table and return totals by month and status."""
    warehouse = Warehouse.temporary(spark)
    table_name = "fact_order_items"
    copies.publish_copy(
        warehouse,
        DerivedStarSchema.of_extracts(spark, folder),
        table_name,
        FIRST_RUN_ID,
    )
    if order_id is None:
        order_id = get_default_order_id(StoredStar(warehouse, SERVING))
    if order_id is not None:
        copies.set_order_status(warehouse, order_id, status, "correction")
    return (
        warehouse.read(SERVING, table_name)
        .groupBy(MONTH, "order_status")
        .agg(
            count("*").alias("lines"),
            sum_money("line_total").alias("revenue"),
            count_if(col("order_id") == order_id).alias("updated_lines"),
        )
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export customers to CSV and read the files back."""
    export = CsvExport(spark, create_scratch_folder(spark))
    exports.export_customers(DerivedStarSchema.of_extracts(spark, folder), export)
    return export.read()


def result_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Export row counts and fingerprints for four revenue reports and read the export back."""
    export = CsvExport(spark, create_scratch_folder(spark))
    exports.export_fingerprints(DerivedStarSchema.of_extracts(spark, folder), export)
    return export.read()
