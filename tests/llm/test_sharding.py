from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import col, expr, when

from tests.helpers import explain_plan, rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows, table, with_clashes
from tillhouse.llm import jobs, sharding
from tillhouse.llm.sharding import assign_shards, write_shards


def optimal_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Minimise the maximum shard size over all contiguous partitions by dynamic programming."""
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def solve(end: int, remaining: int) -> int:
        if remaining == 1:
            return prefix_sums[end]
        return min(
            max(solve(i, remaining - 1), prefix_sums[end] - prefix_sums[i])
            for i in range(end + 1)
        )

    return solve(len(sizes), num_shards)


def get_shard_sizes(assignments) -> list[int]:
    """Return the bytes per shard, asserting that shard and slot numbers are contiguous."""
    by_shard = defaultdict(list)
    for row in assignments:
        by_shard[row.shard].append(row)
    assert sorted(by_shard) == list(range(len(by_shard)))
    assert all(
        sorted(r.slot for r in group) == list(range(len(group)))
        for group in by_shard.values()
    )
    return [sum(row.size for row in by_shard[shard]) for shard in sorted(by_shard)]


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 7), (3, 40)])
def test_minimises_max_shard_size(spark, monkeypatch, seed, shards):
    monkeypatch.setattr(sharding, "BOUNDARIES_PER_GAP", 4)
    monkeypatch.setattr(sharding, "BOUNDARIES_PER_LOOK", 4)
    rng = Random(seed)
    docs = [(doc_id, "x" * int(rng.paretovariate(1.5) * 100)) for doc_id in range(250)]
    assignments = sorted(assign_shards(table(spark, docs), shards).collect())

    size_by_text, shard_by_text = Counter(), {}
    for (_, text), row in zip(docs, assignments):
        size_by_text[text] += row.size
        assert shard_by_text.setdefault(text, row.shard) == row.shard
    assert list(shard_by_text.values()) == sorted(shard_by_text.values())
    assert len(get_shard_sizes(assignments)) == shards
    assert max(get_shard_sizes(assignments)) == optimal_max_shard_size(
        list(size_by_text.values()), shards
    )


def test_max_shard_size_is_optimal_for_1000_shards(spark):
    text = expr("concat(id, repeat('x', pmod(hash(id), 300))) AS text")
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text)
    assignments = sorted(assign_shards(docs, 1_000).collect())
    sizes = get_shard_sizes(assignments)
    shard_ids = [row.shard for row in assignments]
    assert len(sizes) == 1_000 and shard_ids == sorted(shard_ids)

    prefix_sums = list(accumulate((row.size for row in assignments), initial=0))
    packed_bytes = 0
    for _ in sizes:
        packed_bytes = prefix_sums[
            bisect_right(prefix_sums, packed_bytes + max(sizes) - 1) - 1
        ]
    assert packed_bytes < prefix_sums[-1]


def test_isolates_skewed_group_and_balances_other_shards(large_scale_spark):
    text = when(col("id") % 3 == 0, "a copy").otherwise(col("id").cast("string"))
    docs = large_scale_spark.range(30_000).select(
        col("id").alias("doc_id"), text.alias("text")
    )
    skewed_size, *sizes = get_shard_sizes(assign_shards(docs, 10).collect())
    assert (
        skewed_size == 10_000 * 22
        and len(sizes) == 9
        and max(sizes) - min(sizes) < 9 * 21
    )


def test_assigns_slot_to_every_edge_case_document(spark):
    assignments = assign_shards(with_clashes(table(spark, EDGE_CASE_DOCUMENTS)), 40)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS]
    assert rows(assignments, "doc_id", "size", "text_crc32") == sort_rows(
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    )
    assert len(get_shard_sizes(assignments.collect())) == len(
        {content for _, content in contents}
    )


def test_written_shards_match_assignments(spark, tmp_path):
    docs = with_clashes(table(spark, EDGE_CASE_DOCUMENTS))
    write_shards(docs, f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    columns = ("shard", "slot", "doc_id")
    assert rows(written_df, *columns) == rows(assign_shards(docs, 3), *columns)
    assert rows(written_df, "doc_id", "text") == sort_rows(EDGE_CASE_DOCUMENTS)
    assert set(written_df.columns) == set(docs.columns)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(table(spark, []), 40).isEmpty()


def test_sample_yields_40_balanced_shards_without_python_udfs(spark, folders):
    assignments = jobs.assign_balanced_shards(spark, folders["large_sample"])
    sizes = get_shard_sizes(assignments.collect())
    assert len(sizes) == 40 and max(sizes) < 1.05 * sum(sizes) / 40
    assert "Python" not in explain_plan(assignments) and "Arrow" not in explain_plan(
        assignments
    )
