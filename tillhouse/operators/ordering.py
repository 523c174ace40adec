"""Compute global running totals without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    lit,
    spark_partition_id,
    when,
)

from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.storage.scratch import materialize


def with_prefix_sums(
    df: DataFrame, order_cols: Sequence[str], amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each named integer amount, and also return the grand totals.

    ``order_cols`` must uniquely identify each row. Rows are evenly range-partitioned on these
    columns, which also splits a skewed leading key. The partitions are materialized because Spark
    resamples range boundaries on every execution. Only per-partition sums are collected.
    """
    num_partitions = get_shuffle_partitions(df)
    partitioned = df.repartitionByRange(num_partitions, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    sum_exprs = (F.sum(amount).alias(name) for name, amount in amounts.items())
    partition_sums = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    columns, totals = {}, {}
    for name, amount in amounts.items():
        subtotals = (
            partition_sums[i][name] if i in partition_sums else 0
            for i in range(num_partitions)
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        columns[name] = (
            long_array(offsets)[col("_range")]
            + F.sum(amount).over(running_window)
            - amount
        )
    return (
        partitioned.repartitionById(num_partitions, "_range")
        .withColumns(columns)
        .drop("_range"),
        totals,
    )


def long_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal, sent to Spark in a single call regardless of length."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<bigint>"
    )


def find_interval_index(value: Column, bounds: Sequence[int]) -> Column:
    """Count the ascending ``bounds`` less than or equal to ``value``, using binary search."""
    bounds_array = long_array(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length() or 1))])

    def advance_index(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(value >= get(bounds_array, next_index - 1), next_index).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance_index)
