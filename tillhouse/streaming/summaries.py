"""Streams that incrementally maintain the daily summaries.

State is kept in a table rather than Spark's state store, so it can be backfilled and queried. No
watermark is needed, and late data is never dropped. Each micro-batch's lines are aggregated per
order before any join, and other tables are re-read for that batch's orders only. Each summary has
one stream as its only writer.

A stream of lines or orders may also contain rows with only an ``order_id``. These signal a change
to that order in the other table, so either an order or its lines may arrive first.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.measures import sum_money, total
from tillhouse.operators.joins import filter_by_keys
from tillhouse.operators.picking import get_latest_records
from tillhouse.rollups import audience
from tillhouse.rollups.audience import AudienceSummary
from tillhouse.rollups.revenue import (
    HEADER,
    RevenueSummary,
    to_revenue_deltas,
    to_revenue_retractions,
)
from tillhouse.schema import BIGINT, ID, INT, TEXT, TIMESTAMP, TOTAL, fields
from tillhouse.sources.extracts import EXTRACT_NO_COLUMN
from tillhouse.sources.tables import Source
from tillhouse.storage import merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Layout, Table
from tillhouse.storage.warehouse import ROLLUPS
from tillhouse.streaming import blocks

ORDER_KEY = ("order_id",)
ORDER_LAYOUT = Layout(sort_by=ORDER_KEY)
MEASURE_TYPES = {"lines": BIGINT, "qty": BIGINT, "line_total": TOTAL}
PENDING_LINES_SCHEMA = fields(order_id=ID, **MEASURE_TYPES)
ORDER_STATE_SCHEMA = fields(
    order_id=ID,
    order_status=TEXT,
    order_datetime=TIMESTAMP,
    channel=TEXT,
    extract_no=INT,
    **MEASURE_TYPES,
)

Summary = RevenueSummary | AudienceSummary


def start_new_lines_stream(
    summary: RevenueSummary,
    history: DataFrame,
    arriving: DataFrame,
    source: Source,
    interval: str | None = None,
) -> StreamingQuery:
    """Backfill a new summary from ``history``, then add each incoming order line exactly once.

    Each line uses its order's header as found in ``source`` when the two are first joined.
    """
    if not summary.table.current():
        sales, pending_version = _join_order_headers(summary, source, history)
        summary.append(to_revenue_deltas(sales), "backfill", waiting=pending_version)
    process_batch = partial(add_lines, summary, source)
    return blocks.start(
        summary.warehouse, summary.name, arriving, process_batch, interval
    )


def add_lines(
    summary: RevenueSummary, source: Source, block: DataFrame, number: int
) -> None:
    if not blocks.is_batch_applied(summary.table, number):
        sales, pending_version = _join_order_headers(summary, source, block)
        run_id = blocks.run_id(number)
        summary.append(
            to_revenue_deltas(sales), run_id, last_block=number, waiting=pending_version
        )


def start_order_updates_stream(
    summary: RevenueSummary,
    versions: DataFrame,
    source: Source,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the summary as orders are placed, cancelled, returned or corrected."""
    process_batch = partial(follow_orders, summary, source)
    return blocks.start(
        summary.warehouse, summary.name, versions, process_batch, interval
    )


def follow_orders(
    summary: RevenueSummary, source: Source, block: DataFrame, number: int
) -> None:
    """Recompute the batch's orders and retract the contributions recorded in the state table."""
    if blocks.is_batch_applied(summary.table, number):
        return
    state_table = _open_state_table(summary, "ledger", ORDER_STATE_SCHEMA)
    versions = materialize(
        block.select("order_id", "order_status", *HEADER, EXTRACT_NO_COLUMN).distinct()
    )
    order_ids = versions.select("order_id").distinct()
    old_state = materialize(
        filter_by_keys(state_table.read(), order_ids, spread_by="order_id")
    )
    candidates = versions.dropna(subset=EXTRACT_NO_COLUMN).unionByName(
        old_state.drop(*MEASURE_TYPES)
    )
    order_totals = _aggregate_lines_by_order(
        source.read_matching("order_items", order_ids)
    )
    new_state = get_latest_records(candidates, ORDER_KEY, EXTRACT_NO_COLUMN).join(
        order_totals, "order_id", "left"
    )
    staged = state_table.stage(new_state, ORDER_LAYOUT)
    snapshot = merge.upsert(state_table, staged, ORDER_KEY)
    deltas = to_revenue_deltas(state_table.scan(staged)).unionByName(
        to_revenue_retractions(old_state)
    )
    summary.append(
        deltas, blocks.run_id(number), last_block=number, ledger=snapshot.number
    )


def start_audience_stream(
    summary: AudienceSummary,
    lines: DataFrame,
    source: Source,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each incoming line's order and customer into the daily sketches."""
    process_batch = partial(count_audience, summary, source)
    return blocks.start(summary.warehouse, summary.name, lines, process_batch, interval)


def count_audience(
    summary: AudienceSummary, source: Source, block: DataFrame, number: int
) -> None:
    if not blocks.is_batch_applied(summary.table, number):
        sales, pending_version = _join_order_headers(summary, source, block)
        summary.absorb(
            sales, blocks.run_id(number), last_block=number, waiting=pending_version
        )


def _join_order_headers(
    summary: Summary, source: Source, block: DataFrame
) -> tuple[DataFrame, int]:
    """Return line totals joined to headers, and the version of the table of unmatched lines."""
    pending_table = _open_state_table(summary, "waiting", PENDING_LINES_SCHEMA)
    batch_totals = materialize(_aggregate_lines_by_order(block))
    pending_totals = pending_table.read().join(batch_totals, "order_id", "left_semi")
    order_totals = materialize(
        _sum_by_order(batch_totals.unionByName(pending_totals)).where("lines > 0")
    )
    orders = source.read_matching("shop_orders", order_totals.select("order_id"))
    headers = orders.select(
        "order_id", "order_status", *audience.HEADER_COLUMNS, lit(True).alias("met")
    )
    joined = materialize(order_totals.join(headers, "order_id", "left"))
    unmatched = pending_table.stage(
        joined.where("met IS NULL").select(*PENDING_LINES_SCHEMA.names)
    )
    return (
        joined.where("met"),
        merge.upsert_by_keys(
            pending_table, unmatched, order_totals.select("order_id")
        ).number,
    )


def _open_state_table(summary: Summary, state_name: str, schema: StructType) -> Table:
    """Open or create the state table whose version is in the summary's ``state_name`` property.

    State is committed first, so it is rolled back here if a batch failed before the summary commit.
    """
    table = summary.warehouse.table(ROLLUPS, f"{summary.name}_{state_name}")
    if not table.current():
        table.create(schema, ORDER_LAYOUT)
    summary_snapshot = summary.table.current()
    expected_version = (
        summary_snapshot.properties.get(state_name, 1) if summary_snapshot else 1
    )
    if table.last_number() != expected_version:
        table.restore(expected_version)
    return table


def _aggregate_lines_by_order(lines: DataFrame) -> DataFrame:
    return _sum_by_order(
        lines.withColumn("lines", col("order_item_id").isNotNull().cast("int"))
    )


def _sum_by_order(df: DataFrame) -> DataFrame:
    return df.groupBy("order_id").agg(
        total("lines").alias("lines"),
        total("qty").alias("qty"),
        sum_money("line_total").alias("line_total"),
    )
