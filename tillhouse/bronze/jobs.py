"""Self-contained bronze jobs. Each replays a folder of extracts into a temporary warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, substring_index, when

from tillhouse.bronze.backfill import BATCH_LOG_TABLE, load_in_batches
from tillhouse.bronze.lineage import add_lineage_columns
from tillhouse.bronze.loader import (
    LoadStrategy,
    above_watermark,
    load_table,
    load_tables,
    reset_table,
    get_watermark,
    get_tables_by_strategy,
)
from tillhouse.functions.measures import total
from tillhouse.operators.compare import diff_by_key, union_all
from tillhouse.parallel import run_concurrently
from tillhouse.sources.extracts import EXTRACT_NUMBERS, Extracts
from tillhouse.storage.faults import expecting_fault, inject_watermark_write_failure
from tillhouse.storage.table import Layout
from tillhouse.storage.warehouse import BRONZE, Warehouse

MIN_BATCH_ROWS, MAX_BATCHES = 10_000, 8


def lookup_tables_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the ten lookup tables twice and count rows by lineage. Only the last load remains."""
    warehouse = Warehouse.temporary(spark)
    table_names = get_tables_by_strategy(LoadStrategy.FULL_RELOAD)
    for run_id in ("run_1", "run_2"):
        load_tables(warehouse, Extracts(spark, folder), run_id, table_names)
    lineage_df = union_all(
        _read_bronze_table(warehouse, name).select(
            lit(name).alias("table_name"), "_source_system", "_batch_id"
        )
        for name in table_names
    )
    return lineage_df.groupBy(*lineage_df.columns).agg(count("*").alias("row_count"))


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze order headers after upserting each extract by order_id."""
    return _load_and_read_table(spark, folder, "shop_orders")


def payments_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze payments after upserting each extract by payment_id."""
    return _load_and_read_table(spark, folder, "payments")


def order_items_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze order lines after appending each extract's rows above the id watermark."""
    return _load_and_read_table(spark, folder, "order_items")


def customers_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze customers after appending each extract's rows above the id watermark."""
    return _load_and_read_table(spark, folder, "customers")


def customer_addresses_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze addresses after appending each extract's rows above the id watermark."""
    return _load_and_read_table(spark, folder, "customer_addresses")


def carts_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze carts after upserting each extract's rows above the (time, id) watermark."""
    return _load_and_read_table(spark, folder, "carts")


def cart_items_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return bronze cart lines after upserting each extract's rows above the (time, id) watermark."""
    return _load_and_read_table(spark, folder, "cart_items")


def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of bronze products and variants, each loaded with its own id watermark."""
    warehouse = replay_extracts(spark, folder, ["products", "product_variants"])

    def read_catalog_entries(name: str, id_column: str, label_column: str) -> DataFrame:
        return _read_bronze_table(warehouse, name).select(
            lit(name).alias("table_name"),
            col(id_column).alias("row_id"),
            "product_id",
            col(label_column).alias("label"),
            "is_active",
            "created_at",
            "_source_system",
            "_batch_id",
        )

    products_df = read_catalog_entries("products", "product_id", "product_name")
    return products_df.unionByName(
        read_catalog_entries("product_variants", "variant_id", "sku")
    )


def load_all(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract into bronze and return the watermark history from the control tables."""
    warehouse = replay_extracts(spark, folder)
    strategies_df = warehouse.load_state.read().select("table_name", "watermark_type")
    watermarked_runs_df = warehouse.log.read().where(col("mark").isNotNull())
    return watermarked_runs_df.join(strategies_df, "table_name").select(
        "table_name",
        substring_index("run_id", "_", -1).cast("int").alias("run_no"),
        "watermark_type",
        "rows_extracted",
        col("mark.ids")[0].alias("last_id"),
        col("mark.time").alias("last_timestamp"),
    )


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Inject a failure between the data and watermark writes, retry, and return the run log."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    load_table(warehouse, extracts.pull(1), "order_items", "run_1")
    with expecting_fault():
        load_table(
            inject_watermark_write_failure(warehouse),
            extracts.pull(2),
            "order_items",
            "run_2",
        )
    restarted_warehouse = Warehouse(spark, warehouse.root)
    load_table(restarted_warehouse, extracts.pull(2), "order_items", "run_2_retry")
    load_table(restarted_warehouse, extracts.pull(3), "order_items", "run_3")
    return restarted_warehouse.log.read().select(
        "run_id",
        "status",
        "rows_extracted",
        col("rows_written").alias("rows_inserted"),
        col("mark.ids")[0].alias("last_id"),
        "table_rows",
    )


def reset_and_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the cart lines and return those that incremental loads had missed or left stale."""
    name = "cart_items"
    warehouse = replay_extracts(spark, folder, [name])
    before_df = warehouse.read(BRONZE, name)
    reset_table(warehouse, name, "reset")
    load_table(warehouse, Extracts(spark, folder), name, "backfill")
    return diff_by_key(
        warehouse.read(BRONZE, name), before_df, ["cart_item_id"]
    ).select(
        "cart_item_id",
        when(col("problem") == "missing", "missing")
        .otherwise("stale")
        .alias("problem"),
        col("actual.qty").alias("old_qty"),
        col("actual.updated_at").alias("old_updated_at"),
        "expected.qty",
        "expected.updated_at",
    )


def backfill_in_batches(
    spark: SparkSession, folder: str, batch_rows: int | None = None
) -> DataFrame:
    """Fail the order and cart line backfills halfway, resume them, and return the batch log."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)

    def fail_and_resume(name: str) -> None:
        is_pending = above_watermark(name, get_watermark(warehouse, name))
        row_count, pending_count = (
            extracts.read(name).agg(count("*"), count_if(is_pending)).first()
        )
        batch_size = batch_rows or max(MIN_BATCH_ROWS, ceil(row_count / MAX_BATCHES))
        run_backfill = partial(
            load_in_batches,
            batch_rows=batch_size,
            additive=True,
            table_units=total("qty"),
        )
        faulty_warehouse = inject_watermark_write_failure(
            warehouse, after=ceil(pending_count / batch_size) // 2
        )
        with expecting_fault():
            run_backfill(faulty_warehouse, extracts, name, "run_1")
        run_backfill(Warehouse(spark, warehouse.root), extracts, name, "run_2")

    run_concurrently(
        spark,
        {
            name: partial(fail_and_resume, name)
            for name in ("order_items", "cart_items")
        },
    )
    return (
        warehouse.log.read()
        .where(col("layer") == BATCH_LOG_TABLE)
        .selectExpr(
            "table_name",
            "run_id",
            "int(details.batch_no) AS batch_no",
            "rows_extracted",
            "bigint(details.rows_inserted) AS rows_inserted",
            "mark.ids[0] AS last_id",
            "mark.time AS last_timestamp",
            "table_rows",
            "bigint(details.table_units) AS table_units",
        )
    )


def lineage_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Write the first payments extract without lineage, add the columns, then load the rest."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    first_number, *remaining_numbers = EXTRACT_NUMBERS
    table = warehouse.table(BRONZE, "payments")
    table.overwrite(
        extracts.pull(first_number).read("payments"), Layout(sort_by=("payment_id",))
    )
    add_lineage_columns(table)
    for extract_number in remaining_numbers:
        load_table(
            warehouse,
            extracts.pull(extract_number),
            "payments",
            f"run_{extract_number}",
        )
    return table.read().select(
        "payment_id",
        "payment_status",
        "amount",
        "paid_at",
        "_source_system",
        "_batch_id",
    )


def replay_extracts(
    spark: SparkSession, folder: str, table_names: Sequence[str] | None = None
) -> Warehouse:
    """Load the given tables (default: all) from each extract in order into a temporary warehouse."""
    warehouse = Warehouse.temporary(spark)
    for extract_number in EXTRACT_NUMBERS:
        load_tables(
            warehouse,
            Extracts(spark, folder).pull(extract_number),
            f"run_{extract_number}",
            table_names,
        )
    return warehouse


def _load_and_read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _read_bronze_table(replay_extracts(spark, folder, [name]), name)


def _read_bronze_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a bronze table without its ingestion timestamp, which differs between reruns."""
    return warehouse.table(BRONZE, name).read().drop("_ingested_at")
