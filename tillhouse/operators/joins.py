"""Skew-aware lookup, block and as-of joins that salt hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    every,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillhouse.operators.masks import prefilter_by_keys
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.ranges import key_ranges
from tillhouse.operators.sizing import (
    JoinWorkload,
    is_broadcastable,
    key_hash,
    count_pairs_per_block,
    is_small_input,
    estimate_rows_per_key,
    get_shuffle_partitions,
)
from tillhouse.schema import BIGINT, INT, fields, create_literal_df

# Salt buckets are hash-partitioned, so each partition needs several for an even distribution.
SALT_BUCKETS_PER_PARTITION = 16
MIN_PAIRS_PER_TASK = 50_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key; ``how`` is inner or a left join type.

    If ``lookup`` is too large to broadcast, ``df`` is first checked for skew. Hot keys are salted
    with a hash of ``spread_by``, which should have high cardinality within a key, and their
    ``lookup`` rows are replicated per salt bucket. Hashing keeps the salt stable on task retries.
    AQE skew join handling does not apply here, because ``lookup`` is usually an aggregate.
    """
    on = list(on)
    skip_skew_check = is_small_input(df) or is_broadcastable(lookup)
    workload = (
        JoinWorkload() if skip_skew_check else estimate_rows_per_key(df, on, spread_by)
    )
    if not workload.crowded:
        return df.join(lookup, on, how)
    num_partitions = get_shuffle_partitions(df)
    salt_counts = {
        key.key_hash: _count_salt_buckets(key, workload, num_partitions)
        for key in workload.crowded
    }
    salted = _with_salt(df, on, salt_counts, "_slice", spread_by)
    replicated = _replicate_across_salts(lookup, on, salt_counts, "_slice")
    return salted.join(replicated, [*on, "_slice"], how).drop("_slice")


def semi_join(df: DataFrame, keys: DataFrame, *, spread_by: str) -> DataFrame:
    """Return the rows of ``df`` that match one of the distinct ``keys`` on all key columns."""
    matched = lookup_join(df, keys, keys.columns, "left_semi", spread_by=spread_by)
    return matched.select(*df.columns)


def filter_by_keys(df: DataFrame, keys: DataFrame, *, spread_by: str) -> DataFrame:
    """Filter a stored table like ``semi_join``, using key ranges for data skipping.

    If ``keys`` is too large to broadcast, most unmatched rows are filtered out before the shuffle.
    """
    pruned = df.where(key_ranges(keys))
    if (
        is_small_input(df)
        or is_broadcastable(keys)
        or not set(keys.dtypes) <= set(df.dtypes)
    ):
        return semi_join(pruned, keys, spread_by=spread_by)
    # Use an inner join, because Spark would push a semi join below the prefilter.
    matched = lookup_join(
        prefilter_by_keys(pruned, keys),
        keys.distinct(),
        keys.columns,
        spread_by=spread_by,
    )
    return matched.select(*df.columns)


def block_join(
    left: DataFrame,
    right: DataFrame,
    block_keys: Sequence[str],
    row_id: str,
    workload: JoinWorkload | None = None,
) -> DataFrame:
    """Return row pairs that share a blocking key, as the structs ``a`` (left) and ``b`` (right).

    Filters on the result are pushed into the join, so rejected pairs are never emitted. Skewed
    blocks are salted on both sides to form a grid, where each cell compares one salt bucket from
    each side. Pass ``workload`` if the pairs per block have already been counted.
    """
    workload = workload or count_pairs_per_block(left, right, block_keys)
    # Set the partition count explicitly: AQE coalesces by byte size and ignores the pair count.
    num_partitions = min(
        get_shuffle_partitions(left), int(workload.total // MIN_PAIRS_PER_TASK) + 1
    )
    a = pack_into_struct(left, block_keys, "a")
    b = pack_into_struct(right, block_keys, "b")
    join_keys = list(block_keys)
    if workload.crowded:
        salt_counts_a, salt_counts_b = _plan_salt_grids(workload, num_partitions)
        a = _with_salt(a, block_keys, salt_counts_a, "_slice_a", f"a.{row_id}")
        a = _replicate_across_salts(a, block_keys, salt_counts_b, "_slice_b")
        b = _with_salt(b, block_keys, salt_counts_b, "_slice_b", f"b.{row_id}")
        b = _replicate_across_salts(b, block_keys, salt_counts_a, "_slice_a")
        join_keys += ["_slice_a", "_slice_b"]
    a = a.repartition(num_partitions, *join_keys)
    b = b.repartition(num_partitions, *join_keys)
    # Never broadcast: a side with rows replicated per block is far larger than Spark estimates.
    return a.join(b.hint("merge"), join_keys).select(*block_keys, "a", "b")


def pack_into_struct(
    df: DataFrame, block_keys: Sequence[str], struct_name: str
) -> DataFrame:
    """Keep the blocking keys and pack all other columns into one struct."""
    value_columns = (column for column in df.columns if column not in block_keys)
    return df.select(*block_keys, struct(*value_columns).alias(struct_name))


def is_effective_on(day: Column) -> Column:
    """Check whether ``day`` is in ``[effective_from, effective_to)``. A null end is open-ended."""
    effective_to = col("effective_to")
    return (col("effective_from") <= day) & (
        effective_to.isNull() | (effective_to > day)
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    day: str,
    values: Sequence[str],
    *,
    spread_by: str,
) -> DataFrame:
    """Left-join the ``values`` of the ``history`` record in effect on each row's ``day``.

    Overlaps are resolved by latest ``effective_from``, then highest ``values``. This is done once
    per key and day, so overlapping records never fan out across the rows of a hot key.
    """
    # Deduplicate records that differ only in end date: the longest interval covers the others.
    latest_end = when(every(col("effective_to").isNotNull()), F.max("effective_to"))
    deduplicated = history.groupBy(key, "effective_from", *values).agg(
        latest_end.alias("effective_to")
    )
    candidates = (
        df.select(key, day)
        .distinct()
        .join(deduplicated, key)
        .where(is_effective_on(col(day)))
    )
    latest_records = last_per_key(
        candidates.drop("effective_to"), [key, day], "effective_from", *values
    )
    return lookup_join(df, latest_records, [key, day], "left", spread_by=spread_by)


def _count_salt_buckets(key: Row, workload: JoinWorkload, num_partitions: int) -> int:
    return ceil(key.cost / workload.total * num_partitions * SALT_BUCKETS_PER_PARTITION)


def _plan_salt_grids(
    workload: JoinWorkload, num_partitions: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Return left and right salt counts per skewed block. Square cells minimise replication."""
    left_counts, right_counts = {}, {}
    for block in workload.crowded:
        num_cells = _count_salt_buckets(block, workload, num_partitions)
        left_counts[block.key_hash] = min(
            num_cells, ceil(sqrt(num_cells * block.left / max(block.right, 1))) or 1
        )
        right_counts[block.key_hash] = ceil(num_cells / left_counts[block.key_hash])
    return left_counts, right_counts


def _with_salt(
    df: DataFrame,
    keys: Sequence[str],
    salt_counts: Mapping[int, int],
    salt_col: str,
    row_id: str,
) -> DataFrame:
    salt = pmod(F.hash(row_id), salt_col)
    return _with_salt_count(df, keys, salt_counts, salt_col).withColumn(salt_col, salt)


def _replicate_across_salts(
    df: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int], salt_col: str
) -> DataFrame:
    all_salts = explode(sequence(lit(0), col(salt_col) - 1))
    return _with_salt_count(df, keys, salt_counts, salt_col).withColumn(
        salt_col, all_salts
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], salt_counts: Mapping[int, int], count_col: str
) -> DataFrame:
    # Safe to broadcast: the number of hot keys is less than twice the shuffle partition count.
    counts = create_literal_df(
        df.sparkSession,
        fields(key_hash=BIGINT, **{count_col: INT}),
        salt_counts.items(),
    )
    joined = df.select("*", key_hash(keys)).join(broadcast(counts), "key_hash", "left")
    return joined.fillna({count_col: 1}).drop("key_hash")
