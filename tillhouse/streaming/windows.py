"""Daily revenue as an event-time aggregate over order lines denormalized with their header."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.measures import sum_money, net_revenue, total, sum_units
from tillhouse.functions.rules import is_valid_order
from tillhouse.rollups.revenue import GROUP_KEYS, MEASURES
from tillhouse.schema import (
    BIGINT,
    ID,
    TEXT,
    TIMESTAMP,
    TOTAL,
    conform_to_schema,
    fields,
    create_literal_df,
)
from tillhouse.storage import merge
from tillhouse.storage.files import Folder
from tillhouse.storage.warehouse import ROLLUPS, SILVER, Warehouse, add_audit_columns
from tillhouse.streaming import blocks

WINDOWED_REVENUE_TABLE = "windowed_channel_revenue"
LINE_SCHEMA = fields(
    order_item_id=ID, order_datetime=TIMESTAMP, order_status=TEXT, channel=TEXT
)
MEASURES_SCHEMA = fields(line_total=TOTAL, qty=BIGINT, lines=BIGINT)
LINE_CHANGE_SCHEMA = StructType([*LINE_SCHEMA, *MEASURES_SCHEMA])


class LineChangeFeed:
    """An append-only change feed of the order-line fact table, readable as a file stream.

    An updated or deleted line is retracted by a row with negated measures.
    """

    NAME = "order_line_feed"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.path = f"{warehouse.root}/{SILVER}/{self.NAME}"
        if not Folder(warehouse.spark, f"{warehouse.root}/{SILVER}").holds(self.NAME):
            create_literal_df(warehouse.spark, LINE_CHANGE_SCHEMA, []).write.parquet(
                self.path
            )

    def publish(self) -> None:
        """Append the deltas between the fact table and the feed. A retry adds only missing ones."""
        fact = self.warehouse.read(SILVER, "fact_order_items").withColumn(
            "lines", lit(1)
        )
        published = self.warehouse.spark.read.schema(LINE_CHANGE_SCHEMA).parquet(
            self.path
        )
        deltas = (
            conform_to_schema(fact, LINE_CHANGE_SCHEMA)
            .union(
                published.withColumns(
                    {name: -col(name) for name in MEASURES_SCHEMA.names}
                )
            )
            .groupBy(*LINE_SCHEMA.names)
            .agg(sum_money("line_total"), total("qty"), total("lines"))
            .toDF(*LINE_CHANGE_SCHEMA.names)
            .where("lines != 0 OR qty != 0 OR line_total != 0")
        )
        deltas.write.parquet(self.path, mode="append")

    def stream(self) -> DataFrame:
        return self.warehouse.spark.readStream.schema(LINE_CHANGE_SCHEMA).parquet(
            self.path
        )


def aggregate_revenue_by_window(
    lines: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Compute running totals per day and channel in Spark's state store.

    With a ``watermark_delay`` like '7 days', Spark closes older windows and drops their late data.
    Without one, no line is dropped and state grows only with the number of days. Each row counts
    as one line unless a ``lines`` column supplies the count.
    """
    line_count = total("lines") if "lines" in lines.columns else count("*")
    # Watermarks need a TIMESTAMP. Interpreting TIMESTAMP_NTZ as UTC preserves each line's date.
    event_time_sql = "timestamp_seconds(timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', order_datetime))"
    events = lines.where(is_valid_order()).withColumn(
        "event_time", expr(event_time_sql)
    )
    if watermark_delay:
        events = events.withWatermark("event_time", watermark_delay)
    return (
        events.groupBy(window("event_time", "1 day"), "channel")
        .agg(net_revenue(), sum_units(), line_count.alias("lines"))
        .withColumn(
            "day", expr("date_from_unix_date(unix_seconds(window.start) DIV 86400)")
        )
        .select(*GROUP_KEYS, *MEASURES)
    )


def start_windowed_revenue_stream(
    warehouse: Warehouse,
    lines: DataFrame,
    watermark_delay: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the daily totals changed by each micro-batch."""
    totals = aggregate_revenue_by_window(lines, watermark_delay)
    process_batch = partial(_upsert_totals, warehouse)
    table = warehouse.table(ROLLUPS, WINDOWED_REVENUE_TABLE)
    if not table.current():
        table.create(add_audit_columns(totals, "start").schema)
    return blocks.start(
        warehouse,
        WINDOWED_REVENUE_TABLE,
        totals,
        process_batch,
        interval,
        output_mode="update",
    )


def _upsert_totals(warehouse: Warehouse, totals: DataFrame, number: int) -> None:
    run_id = blocks.run_id(number)
    with warehouse.log.run(ROLLUPS, WINDOWED_REVENUE_TABLE, run_id) as run:
        table = warehouse.table(ROLLUPS, WINDOWED_REVENUE_TABLE)
        staged = table.stage(add_audit_columns(totals, run_id).hint("rebalance"))
        run.rows_written, run.table_rows = (
            staged.rows,
            merge.upsert(table, staged, GROUP_KEYS).rows,
        )
