"""SCD Type 2 history, complementing the star schema, which holds only the current state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from tillhouse.functions.measures import sum_money
from tillhouse.sources.extracts import EXTRACT_NO_COLUMN, Extracts
from tillhouse.storage.table import Layout
from tillhouse.storage.warehouse import SILVER, Warehouse

ORDER_HISTORY = "order_history"
TRACKED_COLUMNS = (
    "order_status",
    "channel",
    "customer_id",
    "order_datetime",
    "grand_total",
)


def build_scd2_history(
    df: DataFrame, key_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and range of extracts over which ``tracked_cols`` are unchanged.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current version.
    Only a change in a tracked column starts a new version, and the comparison is null-safe.
    Redelivered rows are deduplicated before the shuffle, leaving at most one per key and extract.
    """
    window = Window.partitionBy(key_col).orderBy(EXTRACT_NO_COLUMN)
    tracked_values = struct(*tracked_cols)
    deduped = df.select(key_col, EXTRACT_NO_COLUMN, *tracked_cols).distinct()
    flagged = deduped.withColumn(
        "_same", tracked_values.eqNullSafe(lag(tracked_values).over(window))
    )
    return flagged.where("NOT _same").select(
        key_col,
        row_number().over(window).alias("version"),
        *tracked_cols,
        col(EXTRACT_NO_COLUMN).alias("valid_from"),
        lead(EXTRACT_NO_COLUMN).over(window).alias("valid_to"),
    )


def filter_as_of_extract(history: DataFrame, extract_no: int) -> DataFrame:
    """Return the SCD2 versions that were current as of the given extract."""
    valid_to = col("valid_to")
    return history.where(
        (col("valid_from") <= extract_no)
        & (valid_to.isNull() | (valid_to > extract_no))
    )


def write_order_history(
    warehouse: Warehouse, extracts: Extracts, run_id: str
) -> DataFrame:
    """Rebuild the SCD2 history of all order headers in one logged run and return it."""

    def build_history() -> DataFrame:
        return build_scd2_history(
            extracts.delivered("shop_orders"), "order_id", TRACKED_COLUMNS
        )

    layout = Layout(sort_by=("order_id", "version"))
    warehouse.rebuild(SILVER, ORDER_HISTORY, build_history, run_id, layout)
    return warehouse.read(SILVER, ORDER_HISTORY)


def compute_status_transitions(extracts: Extracts) -> DataFrame:
    """Return the order count and post-transition value for each extract and status transition.

    New orders have a null ``from_status``. The result explains restatements of past daily revenue.
    """
    columns = ("order_id", EXTRACT_NO_COLUMN, "order_status", "grand_total")
    previous_status = lag("order_status").over(
        Window.partitionBy("order_id").orderBy(EXTRACT_NO_COLUMN)
    )
    return (
        extracts.delivered("shop_orders")
        .select(*columns)
        .distinct()
        .withColumn("from_status", previous_status)
        .where("from_status IS DISTINCT FROM order_status")
        .groupBy(
            EXTRACT_NO_COLUMN, "from_status", col("order_status").alias("to_status")
        )
        .agg(count("*").alias("orders"), sum_money("grand_total").alias("order_value"))
    )
