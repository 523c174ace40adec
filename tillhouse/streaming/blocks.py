"""Helpers for running micro-batch streams that checkpoint to the warehouse.

After a restart, Spark may replay the last micro-batch. Each job must therefore either be
idempotent or commit the batch id atomically with its output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.storage.scratch import scratch_scope
from tillhouse.storage.table import Table
from tillhouse.storage.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_block: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, like '1 minute', or runs until caught up."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_block(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=warehouse.checkpoint(name))


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, the others are stopped too."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def run_id(batch_id: int) -> str:
    return f"block_{batch_id}"


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether the table's ``last_block`` property is at least ``batch_id``."""
    snapshot = table.current()
    return bool(snapshot) and snapshot.properties.get("last_block", -1) >= batch_id
