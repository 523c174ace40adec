"""Helpers for running Python functions in Spark tasks over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tool = TypeVar("Tool")

SLICE_BYTES = 2 * 1024 * 1024


def sanitise_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def map_rows(
    df: DataFrame,
    function: Callable[..., tuple],
    *,
    carry: Sequence[Column | str],
    arguments: Sequence[Column | str],
    returns: str,
) -> DataFrame:
    """Apply ``function`` to the ``arguments`` columns of each row.

    The output has the ``carry`` passthrough columns followed by the function's results, whose DDL
    schema is ``returns``. Batches are processed in slices of about ``SLICE_BYTES`` to limit the
    Python objects and results a task holds in memory. Other columns are never read.
    """
    passthrough_schema = df.select(*carry).schema
    result_schema = StructType.fromDDL(returns)
    names = passthrough_schema.names + result_schema.names
    types = to_arrow_schema(result_schema).types
    num_passthrough = len(passthrough_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, SLICE_BYTES):
                results = map(
                    function,
                    *(column.to_pylist() for column in chunk.columns[num_passthrough:]),
                )
                result_columns = [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*results), types)
                ]
                yield pa.record_batch(
                    chunk.columns[:num_passthrough] + result_columns, names=names
                )

    columns = (
        col(column) if isinstance(column, str) else column for column in arguments
    )
    inputs = (
        column.alias(f"_argument_{index}") for index, column in enumerate(columns)
    )
    return df.select(*carry, *inputs).mapInArrow(
        map_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def slice_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Split a batch into contiguous slices of ``target_bytes`` on average."""
    step = max(1, batch.num_rows * target_bytes // max(batch.nbytes, 1))
    return (batch.slice(start, step) for start in range(0, batch.num_rows, step))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args: Any
) -> Callable[[], Tool]:
    """Return a getter that lazily builds and caches a resource once per Python worker.

    The ``args`` are broadcast, so they must be plain, fixed-size values such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"inputs": args})

    def get_resource() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = factory(*state["inputs"])
        return state["tool"]

    return get_resource
