"""Input size estimation and key skew detection for the operators."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, xxhash64

# Keys with fewer rows or row pairs than this are too cheap to be worth splitting.
MIN_SKEWED_ROWS = 2_000
MIN_SKEWED_PAIRS = 50_000
# Sampling this much input per shuffle partition detects any key that would overload a partition.
PROBE_BYTES_PER_PARTITION = 128 * 1024
SMALL_INPUT_BYTES = 1024 * 1024


@dataclass(frozen=True)
class JoinWorkload:
    """A join's cost and its skewed keys: those costing more than half an average partition.

    ``crowded`` holds each skewed key's ``key_hash`` and ``cost``. The costs sum to at most
    ``total``, so there are fewer skewed keys than twice the shuffle partitions at any data size.
    """

    total: float = 0
    highest: float = 0
    crowded: Sequence[Row] = ()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    return _estimate_plan_bytes(_plan(df)) <= _get_broadcast_threshold(df)


def is_small_input(df: DataFrame) -> bool:
    """Return whether the combined inputs are small enough to ignore skew and repeated scans."""
    return _estimate_input_bytes(df) <= _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast small inputs, since shuffling on their few keys would leave most tasks idle."""
    return broadcast(df) if _estimate_input_bytes(df) <= SMALL_INPUT_BYTES else df


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys).alias("key_hash")


def estimate_rows_per_key(
    df: DataFrame, keys: Sequence[str], id_col: str
) -> JoinWorkload:
    """Estimate the row count per key. The estimate affects partitioning only, never results.

    Rows are sampled by a hash of ``id_col``. Unlike a random sample, this filter can be pushed down
    to the scan, ahead of any shuffle that selects the latest version of each row.
    """
    sample_bytes = PROBE_BYTES_PER_PARTITION * get_shuffle_partitions(df)
    fraction = sample_bytes / max(_estimate_input_bytes(df), sample_bytes)
    sample = df.where(F.abs(xxhash64(id_col) / 2.0**63) <= fraction)
    costs = sample.groupBy(key_hash(keys)).agg((count("*") / fraction).alias("cost"))
    return _summarise_workload(costs, MIN_SKEWED_ROWS)


def count_pairs_per_block(
    left: DataFrame, right: DataFrame, block_cols: Sequence[str]
) -> JoinWorkload:
    """Count the pairs per block. Skewed blocks also include ``left`` and ``right`` row counts."""

    def tag_join_side(df: DataFrame) -> DataFrame:
        side_flags = (lit(df is left).alias("left"), lit(df is right).alias("right"))
        return df.select(key_hash(block_cols), *side_flags)

    tagged = (
        tag_join_side(left)
        if right is left
        else tag_join_side(left).union(tag_join_side(right))
    )
    block_sizes = tagged.groupBy("key_hash").agg(
        *(count_if(side).cast("double").alias(side) for side in ("left", "right"))
    )
    cost = col("left") * col("right") + col("left") + col("right")
    return _summarise_workload(block_sizes.withColumn("cost", cost), MIN_SKEWED_PAIRS)


def _summarise_workload(costs: DataFrame, min_skewed_cost: int) -> JoinWorkload:
    total_cost, max_cost = costs.agg(F.sum("cost"), F.max("cost")).first()
    if not total_cost:
        return JoinWorkload()
    skew_threshold = max(
        min_skewed_cost, total_cost / get_shuffle_partitions(costs) / 2
    )
    skewed_keys = (
        costs.where(col("cost") > skew_threshold).collect()
        if max_cost > skew_threshold
        else ()
    )
    return JoinWorkload(total_cost, max_cost, skewed_keys)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = _plan(df).collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def _plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
