from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from tests.helpers import rows
from tests.llm.corpus import read_sample_rows, table, with_clashes
from tillhouse.llm import jobs
from tillhouse.llm.neighbours import CollisionIndex, find_nearest_neighbours

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def exact_nearest(vectors: np.ndarray, query: int, k: int) -> set[int]:
    scores = vectors @ vectors[query]
    scores[query] = -inf
    return set(np.argsort(-scores, kind="stable")[:k].tolist())


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(4_000, 300 if kind == "wide" else 24))
    return {
        "clustered": lambda: np.tile(noise[:40], (100, 1)) + 0.1 * noise,
        "uneven_norms": lambda: noise * rng.lognormal(size=(4_000, 1)),
        "off_centre": lambda: noise + 5,
        "wide": lambda: noise,
    }[kind]()


@pytest.mark.parametrize("kind", ["clustered", "uneven_norms", "off_centre", "wide"])
def test_high_recall_across_vector_distributions(kind):
    vectors = generate_vectors(kind)
    index = CollisionIndex(np.arange(len(vectors)), vectors, 96, 0.05, seed=0)
    hits = [
        len(
            exact_nearest(vectors, query, 20)
            & set(index.search(vectors[query], 20, query)[0])
        )
        for query in range(50)
    ]
    assert sum(hits) >= 0.95 * 20 * 50


@pytest.mark.parametrize("kind", ["clustered", "uneven_norms", "off_centre"])
def test_high_recall_across_multiple_shards_and_blocks(spark, kind):
    vectors = generate_vectors(kind)
    vectors_df = table(
        spark,
        list(enumerate(vectors.tolist())),
        VECTOR_SCHEMA.replace("float", "double"),
    )
    queries_df = vectors_df.where("vec_id < 50")
    actual = rows(
        find_nearest_neighbours(
            vectors_df, queries_df, 20, block_rows=100, shelf_values=20_000
        )
    )
    ground_truth = [exact_nearest(vectors, query, 20) for query in range(50)]
    assert len(actual) == 20 * 50
    assert sum(
        neighbour in ground_truth[query] for query, _, neighbour, _ in actual
    ) >= 0.95 * len(actual)


def test_min_score_narrows_search_windows_and_prunes_low_norm_block(monkeypatch):
    vectors = generate_vectors("wide")
    index = CollisionIndex(np.arange(len(vectors)), vectors, 96, 0.05, seed=0)
    ids, scores = index.search(vectors[0], 20, 0)
    widths, count_collisions = [], index._collisions
    monkeypatch.setattr(
        index,
        "_collisions",
        lambda centres, width: widths.append(width) or count_collisions(centres, width),
    )

    def get_max_width(min_score: float) -> float:
        widths.clear()
        index.search(vectors[0], 20, 0, min_score)
        return max(widths, default=0)

    assert (
        0
        == get_max_width(2 * index.longest**2)
        < get_max_width(scores[4])
        < get_max_width(-inf)
    )
    assert list(index.search(vectors[0], 20, 0, scores[4])[0]) == list(ids[:5])


def test_scores_are_exact_at_float32_extremes(spark):
    values = [float(np.float32(value)) for value in (3e38, 1.0, 1e-44, -1e-44, -3e38)]
    input_rows = [(n, [value, value]) for n, value in enumerate(values * 8)]
    vectors = table(spark, input_rows, VECTOR_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id < 5"), 3, block_rows=2
    )
    expected = [
        (query, rank, neighbour, -score)
        for query, (a, _) in input_rows[:5]
        for rank, (score, neighbour) in enumerate(
            sorted((-2 * a * b, n) for n, (b, _) in input_rows if n != query)[:3], 1
        )
    ]
    assert rows(result_df) == expected


def test_sample_neighbours_have_exact_scores_and_high_recall(spark, folders):
    embedding_rows = sorted(
        read_sample_rows(folders["large_sample"], "embeddings", "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in embedding_rows])
    actual = rows(jobs.find_embedding_neighbours(spark, folders["large_sample"]))
    queries = range(0, len(vectors), 20)
    assert [row[:2] for row in actual] == [
        (q, rank) for q in queries for rank in range(1, 21)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        vectors[query] @ vectors[neighbour] for query, _, neighbour, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, abs=1e-14)
    ground_truth = {query: exact_nearest(vectors, query, 20) for query in queries}
    assert sum(
        neighbour in ground_truth[query] for query, _, neighbour, _ in actual
    ) >= 0.97 * len(actual)


def test_breaks_ties_between_identical_vectors_by_id(spark):
    vectors = table(
        spark, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(3_000)], VECTOR_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 2"), 4, block_rows=500
    )
    assert rows(result_df, "rank", "vec_id") == [(1, 0), (2, 1), (3, 3), (4, 4)]


def test_skips_invalid_vectors_and_returns_all_valid_neighbours(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [-inf, 1]]
    valid_rows = [
        (0, [1, 0]),
        (1, [-1, 0]),
        (2, [2, 5]),
        (2, [2, 5]),
        (3, [1, 1]),
        (3, [3, 0]),
    ]
    input_rows = [
        *valid_rows,
        (None, [9, 9]),
        (4, [1, 0, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_clashes(table(spark, input_rows, VECTOR_SCHEMA))
    result_df = find_nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id > 3"), 20
    )
    assert rows(result_df) == [(0, 1, 3, 3.0), (0, 2, 2, 2.0), (0, 3, 1, -1.0)]


def test_empty_inputs_return_no_neighbours(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    single_row_df = table(spark, [(1, [1.0])], VECTOR_SCHEMA)
    for vectors, queries in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert find_nearest_neighbours(vectors, queries, 3).isEmpty()
