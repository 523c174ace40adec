"""Test the generic operators against brute-force results and check how they handle data skew."""

from __future__ import annotations

import hashlib
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.helpers import reference_connected_components, rows, values
from tillhouse.operators.compare import diff_by_key, fingerprints, check_rows_equal
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import block_join, lookup_join
from tillhouse.operators.linking import find_edges_in_blocks
from tillhouse.operators.ordering import with_prefix_sums
from tillhouse.operators.picking import value_at_rank
from tillhouse.operators.ranges import key_ranges
from tillhouse.operators.segments import SEGMENT_COLUMNS, with_segments
from tillhouse.operators.similarity import find_similar_set_edges


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to expose skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def largest_partition_fraction(df) -> float:
    counts = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(counts) / sum(counts)


@pytest.mark.parametrize(
    ("how", "crowded_key"),
    [
        ("inner", "0"),
        ("left", "0"),
        ("left", "NULL"),
        ("left_semi", "0"),
        ("left_anti", "-1"),
    ],
)
def test_lookup_join_balances_skewed_key_and_matches_plain_join(
    cluster, how, crowded_key
):
    lines_df = cluster.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {crowded_key}, id) AS key"
    )
    headers_df = cluster.range(0, 30_000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = lookup_join(lines_df, headers_df, ["key"], how, spread_by="id")
    assert rows(joined_df) == rows(lines_df.join(headers_df, "key", how))
    assert (
        largest_partition_fraction(joined_df)
        < 0.25
        < largest_partition_fraction(lines_df.join(headers_df, "key", how))
    )


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(600, 600), (6, 60_000), (60_000, 6)]
)
def test_block_join_balances_skewed_block_and_emits_each_pair_once(
    cluster, left_rows, right_rows
):
    left_df, right_df = (
        cluster.range(count).selectExpr("id", "if(id % 2 = 0, -1, id) AS block")
        for count in (left_rows, right_rows)
    )
    pairs_df = block_join(left_df, right_df, ["block"], "id").selectExpr(
        "a.id AS x", "b.id AS y"
    )
    expected_df = (
        left_df.toDF("x", "block")
        .join(right_df.toDF("y", "block"), "block")
        .drop("block")
    )
    assert (
        pairs_df.count() == expected_df.count()
        and expected_df.subtract(pairs_df).isEmpty()
    )
    assert largest_partition_fraction(pairs_df) < 0.25


def test_connected_components_handles_long_chains_stars_and_cycles(cluster):
    rng = Random(1)
    nodes = rng.sample(range(1, 2**62), 900)
    edges = [
        *pairwise(sorted(nodes[:200])),
        *pairwise(nodes[200:300]),
        *((nodes[300], leaf) for leaf in nodes[300:600]),
        *(tuple(rng.choices(nodes[600:], k=2)) for _ in range(120)),
    ]
    components_df = connected_components(
        cluster.createDataFrame(nodes, "bigint"),
        cluster.createDataFrame(edges * 2, "a bigint, b bigint"),
    )
    assert rows(components_df) == reference_connected_components(nodes, edges)


def test_near_duplicates_cluster_exactly_with_linear_edge_count(cluster):
    positions = [*(i % 3 for i in range(1_500)), 4, 6, 8, 20, 22, *range(100, 900, 10)]
    members_df = cluster.createDataFrame(
        enumerate(positions), "id bigint, position int"
    )
    members_df = members_df.withColumn("block", lit("all"))
    is_close = expr("abs(a.position - b.position) <= 2")
    is_ordered = expr("a.id < b.id")
    edges = rows(
        find_edges_in_blocks(
            members_df, members_df, ["block"], is_close, is_ordered
        ).distinct()
    )

    ids = range(len(positions))
    close_pairs = [
        (a, b) for a, b in combinations(ids, 2) if abs(positions[a] - positions[b]) <= 2
    ]
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, close_pairs
    )
    assert len(edges) < 2 * len(ids)


def test_large_unskewed_duplicate_blocks_produce_one_edge_per_member(cluster):
    members_df = cluster.range(40 * 250).selectExpr("id", "id DIV 250 AS block")
    edges_df = find_edges_in_blocks(
        members_df, members_df, ["block"], lit(True), expr("a.id < b.id")
    )
    assert rows(edges_df) == [
        (member, member // 250 * 250) for member in range(40 * 250)
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(1)])
def test_prefix_filtering_matches_brute_force_jaccard(cluster, threshold):
    rng = Random(2)
    sets = [set(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(200)]
    records = [(set_id, set_id % 2, sorted(items)) for set_id, items in enumerate(sets)]
    df = cluster.createDataFrame(records, "id bigint, shelf int, items array<string>")
    actual = {
        tuple(sorted(edge))
        for edge in rows(find_similar_set_edges(df, ["shelf"], threshold))
    }
    assert actual == {
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a % 2 == b % 2
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


@pytest.mark.parametrize(
    ("rank", "expected"), [(0, 5), (2, 5), (3, 6), (5, 2**62), (6, None)]
)
def test_value_at_rank_respects_weights(spark, rank, expected):
    weighted_values = [(2**62, 1), (6, 1), (5, 3), (10**6, 1)]
    df = spark.createDataFrame(weighted_values, "id bigint, weight bigint")
    assert value_at_rank(df, "id", "weight", lambda total: rank) == expected


@pytest.mark.parametrize(
    ("first", "second", "same"),
    [
        ([(1, 2), (3, None)], [(3, None), (1, 2)], True),
        ([], [], True),
        ([(1, None)], [(None, 1)], False),
        ([(1, 1), (1, 1)], [(2, 2), (2, 2)], False),
        ([(1, 1)], [], False),
    ],
)
def test_check_rows_equal_ignores_order_and_detects_different_rows(
    spark, first, second, same
):
    dfs = (
        spark.createDataFrame(records, "x int, y int") for records in (first, second)
    )
    assert rows(check_rows_equal(*dfs)) == [(len(first), len(second), same)]


def test_diff_by_key_is_bidirectional_and_null_safe(spark):
    expected_df = spark.createDataFrame(
        [(1, None), (2, None), (3, None)], "id int, value int"
    )
    actual_df = spark.createDataFrame(
        [(1, None), (2, 0), (4, None)], "id int, value int"
    )
    differences = rows(diff_by_key(expected_df, actual_df, ["id"]), "id", "problem")
    assert differences == [(2, "different"), (3, "missing"), (4, "extra")]


def test_fingerprint_is_md5_of_serialised_sorted_rows(spark):
    mixed_rows = [
        (10, "é", Decimal("-0.5"), None),
        (9, "", Decimal(0), date(2025, 3, 1)),
    ]
    results = {
        "mixed": spark.createDataFrame(
            mixed_rows, "n int, text string, money decimal(9,3), day date"
        ),
        "long": spark.range(25_000).repartition(5),
        "empty": spark.range(0),
    }
    expected_texts = {
        "mixed": "9||0.00|2025-03-01\n10|é|-0.50|NULL",
        "long": "\n".join(map(str, range(25_000))),
        "empty": "",
    }
    assert rows(fingerprints(results)) == sorted(
        (name, len(text.splitlines()), hashlib.md5(text.encode()).hexdigest()[:10])
        for name, text in expected_texts.items()
    )


@pytest.mark.parametrize("percent", [12, 31])
def test_segment_join_finds_all_pairs_within_edit_distance(spark, percent):
    rng = Random(percent)
    texts = {"".join(rng.choices("ab", k=rng.randint(1, 16))) for _ in range(600)}
    df = spark.createDataFrame(sorted(texts), "string")
    segments_df = with_segments(df, "value", percent)
    candidates_df = (
        segments_df.where("is_own")
        .alias("a")
        .join(segments_df.alias("b"), list(SEGMENT_COLUMNS))
    )
    is_close = f"100 * levenshtein(a.value, b.value) <= {percent} * length(a.value)"
    close_pairs_df = df.alias("a").join(df.alias("b"), expr(is_close))
    longer_first_df = close_pairs_df.where("length(a.value) >= length(b.value)")
    missed_df = longer_first_df.subtract(candidates_df.select("a.value", "b.value"))
    assert missed_df.isEmpty() and close_pairs_df.count() > len(texts)


def test_key_ranges_cover_all_keys_and_exclude_large_gaps(spark):
    all_ids_df = spark.range(-50_000, 50_000)
    keys_df = all_ids_df.where("pmod(id, 10000) < 300 AND id % 7 = 0")
    in_range_df = all_ids_df.where(key_ranges(keys_df))
    assert keys_df.subtract(in_range_df).isEmpty() and in_range_df.count() <= 3_000
    assert all_ids_df.where(key_ranges(keys_df.limit(0))).isEmpty()


def test_prefix_sums_distribute_skewed_key_across_partitions(spark):
    skewed_df = spark.range(8_000).withColumn("key", lit("same"))
    prefix_sums_df, totals = with_prefix_sums(
        skewed_df, ["key", "id"], {"before": col("id")}
    )
    assert totals == {"before": sum(range(8_000))}
    assert prefix_sums_df.where("before != id * (id - 1) / 2").isEmpty()
    assert largest_partition_fraction(prefix_sums_df) < 0.25
