"""Partition a corpus into contiguous shards, minimising the maximum shard size.

Documents with identical text form a group that is never split. Groups are ordered by their smallest
id. A capacity is feasible if greedily packing shards up to it assigns all groups, and a binary
search finds the smallest feasible capacity. All row-level processing uses built-in Spark functions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import batched
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    explode,
    length,
    lit,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import (
    find_interval_index,
    long_array,
    with_prefix_sums,
)
from tillhouse.storage.scratch import materialize

ROW_OVERHEAD = 16
# Each scan fetches boundaries for all unresolved gaps, using the larger of these two budgets.
BOUNDARIES_PER_LOOK = 8_192
BOUNDARIES_PER_GAP = 16
# Maximum number of group ranges in the scan's data-skipping predicate.
SCAN_RANGES = 64


def assign_shards(
    docs: DataFrame, num_shards: int, row_overhead: int = ROW_OVERHEAD
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 byte length plus ``row_overhead``, and ``slot`` is the 0-based row
    index within the shard. A group that exceeds the capacity the other shards need gets its own
    shard, and the rest stay balanced. No shard is empty unless there are fewer groups than shards.

    Null text is treated as empty. A null ``doc_id`` sorts first, ties on id are broken by text
    digest, and each duplicate row gets its own slot. Other columns are ignored; empty input returns
    no rows. Texts of any length are read once and never shuffled.
    """
    positioned_df, shard_starts = _compute_shard_boundaries(
        docs, num_shards, row_overhead
    )
    positions = sequence("position", col("position") + col("repeats") - 1)
    exploded_df = positioned_df.withColumn("position", explode(positions))
    return exploded_df.select(
        "doc_id", "size", "text_crc32", *_shard_and_slot(shard_starts)
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write ``docs`` to a new folder as Parquet, partitioned by shard as in ``assign_shards``.

    All columns are preserved, except that ``shard`` and ``slot`` are overwritten. Each shard's
    files are ordered by slot, and large shards are written by multiple tasks.
    """
    positioned_df, shard_starts = _compute_shard_boundaries(
        docs, num_shards, ROW_OVERHEAD
    )
    lookup_df = positioned_df.select(
        struct("doc_id", "digest").alias("key"), "position"
    )
    keyed_df = docs.drop("shard", "slot").select(
        struct("doc_id", _text_digest()).alias("key"), struct("*").alias("row")
    )
    duplicate_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    position = col("position") + row_number().over(duplicate_window) - 1
    joined_df = keyed_df.join(lookup_df, "key").withColumn("position", position)
    ordered_df = joined_df.select("row.*", *_shard_and_slot(shard_starts)).orderBy(
        "shard", "slot"
    )
    ordered_df.write.partitionBy("shard").parquet(folder)


def _compute_shard_boundaries(
    docs: DataFrame, num_shards: int, row_overhead: int
) -> tuple[DataFrame, list[int]]:
    """Return the documents with ``position``, and the start position of every shard but shard 0."""
    if num_shards < 1 or row_overhead < 1:
        raise ValueError("shards and row_overhead must be positive")
    ordered_df, totals = _with_group_offsets(docs, row_overhead)
    heads_df = ordered_df.where("is_head")
    splits = _find_minimax_splits(
        _BoundaryCache(heads_df, totals["offset"], totals["group"]), num_shards
    )
    shard_heads_df = _get_group_heads(
        heads_df, [range(split, split + 1) for split in splits]
    )
    return ordered_df, sorted(
        row.position for row in shard_heads_df.select("position").collect()
    )


def _get_group_heads(heads_df: DataFrame, ranges: Sequence[range]) -> DataFrame:
    """Return the first document of each group in ``ranges`` (sorted, each one non-empty)."""
    if not ranges:
        return heads_df.where("false")
    range_batches = batched(ranges, ceil(len(ranges) / SCAN_RANGES))
    predicate = " OR ".join(
        f"`group` >= {batch[0][0]} AND `group` <= {batch[-1][-1]}"
        for batch in range_batches
    )
    sequence_args = zip(*((groups[0], groups[-1], groups.step) for groups in ranges))
    group_id = explode(
        sequence(*(long_array(values)[col("id")] for values in sequence_args))
    )
    group_ids_df = heads_df.sparkSession.range(0, len(ranges), 1, 1).select(
        group_id.alias("group")
    )
    # Safe to broadcast: at most one range per shard, and the per-scan budget caps the group count.
    return heads_df.where(predicate).join(broadcast(group_ids_df), "group", "left_semi")


def _shard_and_slot(shard_starts: list[int]) -> tuple[Column, Column]:
    shard = find_interval_index(col("position"), shard_starts)
    return shard.alias("shard"), (
        col("position") - long_array([0, *shard_starts])[shard]
    ).alias("slot")


def _text_bytes() -> Column:
    return coalesce(col("text"), lit("")).cast("binary")


def _text_digest() -> Column:
    return unhex(sha2(_text_bytes(), 256)).alias("digest")


def _with_group_offsets(
    docs: DataFrame, row_overhead: int
) -> tuple[DataFrame, dict[str, int]]:
    """Compute exclusive prefix sums of rows (``position``), bytes (``offset``) and groups."""
    doc_stats_df = docs.select(
        "doc_id",
        (length(_text_bytes()).cast("bigint") + row_overhead).alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        _text_digest(),
    )
    doc_stats_df = materialize(
        doc_stats_df.groupBy(*doc_stats_df.columns).agg(count("*").alias("repeats"))
    )
    first_id = F.min(struct("doc_id"))["doc_id"].alias("first_id")
    groups_df = doc_stats_df.groupBy("digest").agg(first_id)
    members_df = lookup_join(doc_stats_df, groups_df, ["digest"], spread_by="doc_id")
    ordered_df, totals = with_prefix_sums(
        members_df.withColumn("is_head", col("doc_id").eqNullSafe(col("first_id"))),
        ["first_id", "digest", "doc_id"],
        {
            "position": col("repeats"),
            "offset": col("repeats") * col("size"),
            "group": col("is_head").cast("bigint"),
        },
    )
    return materialize(ordered_df.drop("first_id")), totals


class _Boundary(NamedTuple):
    """A boundary between two groups, given by its byte offset and number of preceding groups."""

    offset: int
    group: int


class _BoundaryCache:
    """Driver-side cache of group boundaries, fetched lazily as the search needs them.

    Like a skip list, it starts with both endpoints and refines a gap only when a split point is
    likely to fall in it. Its size depends on the shard count and the logarithm of the data size.
    """

    def __init__(self, heads_df: DataFrame, total_bytes: int, num_groups: int):
        self.heads = heads_df
        self.end = _Boundary(total_bytes, num_groups)
        self.known = [_Boundary(0, 0), self.end]
        # Size in bytes of each group found to straddle a shard's capacity limit.
        self.straddling: dict[int, int] = {}

    def is_feasible(self, capacity: int, num_shards: int) -> bool:
        while True:
            if self._fill(capacity, num_shards, slack=None)[0][-1] == self.end.offset:
                return True
            if self._fill(capacity, num_shards, slack=0)[0][-1] < self.end.offset:
                return False
            self._look_into(self._fill(capacity, num_shards, self._usual_slack())[1])

    def greedy_cuts(self, capacity: int, num_shards: int) -> list[int]:
        """Return the cumulative group count at the end of each greedily packed shard."""
        while True:
            end_offsets, gaps = self._fill(capacity, num_shards, self._usual_slack())
            if not gaps:
                group_by_offset = dict(self.known)
                return [group_by_offset[offset] for offset in end_offsets]
            self._look_into(gaps)

    def _usual_slack(self) -> int:
        """Estimate a full shard's unused bytes. This guides fetching but never affects results."""
        return sum(self.straddling.values()) // max(2 * len(self.straddling), 1)

    def _fill(
        self, capacity: int, num_shards: int, slack: int | None
    ) -> tuple[list[int], list[tuple]]:
        """Simulate greedy packing and return the shard end offsets and any unresolved gaps hit.

        In a gap, a boundary is assumed ``slack`` bytes short of the capacity. A slack of 0 gives an
        upper bound on the true offsets. None uses cached boundaries only and gives a lower bound.
        """
        offset, end_offsets, gaps = 0, [], []
        for _ in range(num_shards):
            limit = offset + capacity
            if limit >= self.end.offset:
                offset = self.end.offset
            else:
                next_index = bisect_right(self.known, (limit, self.end.group))
                low = self.known[next_index - 1]
                high = self.known[next_index]
                if high.group - low.group > 1:
                    gaps.append((low.group, high.group))
                    if slack is None:
                        offset = low.offset
                    elif low.offset > offset:
                        offset = max(low.offset, limit - slack)
                    else:
                        offset = high.offset
                elif low.offset > offset:
                    self.straddling[low.group] = high.offset - low.offset
                    offset = low.offset
                else:
                    offset = high.offset
            end_offsets.append(offset)
        return end_offsets, gaps

    def _look_into(self, gaps: list[tuple]) -> None:
        gaps = sorted(set(gaps))
        samples_per_gap = max(BOUNDARIES_PER_GAP, BOUNDARIES_PER_LOOK // len(gaps))
        sample_ranges = [
            range(low, high, ceil((high - low) / samples_per_gap))[1:]
            for low, high in gaps
        ]
        boundary_rows = (
            _get_group_heads(self.heads, sample_ranges)
            .select("offset", "group")
            .collect()
        )
        self.known = sorted([*self.known, *map(_Boundary._make, boundary_rows)])


def _find_minimax_splits(boundaries: _BoundaryCache, num_shards: int) -> list[int]:
    """Return the first group of every shard but shard 0, minimising the maximum shard size."""
    num_shards = min(num_shards, boundaries.end.group)
    infeasible, feasible = 0, boundaries.end.offset
    while feasible - infeasible > 1:
        capacity = (infeasible + feasible) // 2
        if boundaries.is_feasible(capacity, num_shards):
            feasible = capacity
        else:
            infeasible = capacity
    splits = boundaries.greedy_cuts(feasible, num_shards)[:-1]
    # If greedy packing runs out of groups early, assign the trailing groups one shard each.
    upper_bounds = range(boundaries.end.group - len(splits), boundaries.end.group)
    return list(map(min, splits, upper_bounds))
