from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import reference_connected_components, rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    generate_text,
    read_sample_rows,
    table,
    with_clashes,
)
from tillhouse.llm.gray_index import GrayIndex, gray_rank
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    group_near_duplicates,
    simhash,
)


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, max_distance: int = 3) -> set[tuple]:
    return {
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if (a ^ b).bit_count() <= max_distance
    }


def reference_duplicate_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    components = {
        fp: root
        for fp, root, _ in reference_connected_components(
            fingerprints, close_pairs(set(fingerprints))
        )
    }
    min_doc_ids = {}
    for (doc_id, _), fp in zip(docs, fingerprints):
        if doc_id is not None:
            min_doc_ids[components[fp]] = min(
                doc_id, min_doc_ids.get(components[fp], doc_id)
            )
    group_rows = (
        (doc[0], f"{fp:016x}", min_doc_ids.get(components[fp]))
        for doc, fp in zip(docs, fingerprints)
    )
    return sort_rows(group_rows)


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones; a third share one origin."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 4))]
    while len(fingerprints) < count:
        origin = (
            fingerprints[2] if len(fingerprints) % 3 == 0 else rng.choice(fingerprints)
        )
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(origin ^ sum(1 << bit for bit in flipped_bits))
    return sorted(set(fingerprints))


@settings(deadline=None, database=None)
@given(st.text("aAbZ \t\n\x0b\x1c\xa0É", max_size=40), st.integers(1, 4))
def test_simhash_matches_reference(text, shingle_size):
    assert simhash(text.encode(), shingle_size) % 2**64 == reference_fingerprint(
        text, shingle_size
    )


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


def test_index_node_stores_common_bits_of_its_fingerprints():
    index = GrayIndex(np.array(generate_clustered_fingerprints(1, 200), np.uint64))
    for start, size, mask, pattern in zip(
        index.start, index.size, index.mask, index.pattern
    ):
        node_fingerprints = index.fingerprints[start : start + size]
        assert pattern == np.bitwise_and.reduce(node_fingerprints)
        assert mask == ~(np.bitwise_or.reduce(node_fingerprints) ^ pattern)


@pytest.mark.parametrize("distance", [0, 1, 3, 7])
def test_index_finds_each_pair_within_hamming_distance_once(distance):
    fingerprints = generate_clustered_fingerprints(distance, 1_500)
    index = GrayIndex(np.array(fingerprints, np.uint64))
    actual_pairs = [
        tuple(sorted(pair))
        for a, b in index.close_pairs(distance)
        for pair in zip(index.fingerprints[a].tolist(), index.fingerprints[b].tolist())
    ]
    assert sorted(actual_pairs) == sorted(close_pairs(fingerprints, distance))


@pytest.mark.parametrize("max_cell", [400, 1_000_000])
def test_edges_preserve_connected_components_regardless_of_cell_size(spark, max_cell):
    fingerprints = generate_clustered_fingerprints(2, 1_500)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, [(fp,) for fp in signed], "fingerprint bigint")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(fingerprints_df, 3, max_cell).collect()
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close_pairs(fingerprints))


def test_dense_cluster_produces_few_edges_per_node(spark):
    edges = find_hamming_edges(spark.range(4_096).toDF("fingerprint"), 3)
    assert 4_095 <= edges.count() <= 4 * 4_096


def test_groups_match_brute_force_on_sample_and_edge_cases(large_scale_spark, folders):
    sample = read_sample_rows(folders["sample"], "documents", "doc_id", "text")
    docs = [*EDGE_CASE_DOCUMENTS, *((doc_id + 100, text) for doc_id, text in sample)]
    groups_df = group_near_duplicates(with_clashes(table(large_scale_spark, docs)))
    assert rows(groups_df) == reference_duplicate_groups(docs)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(Random(1), 3_000)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (21, text + " more"),
        (20, text.replace(" ", "\n")),
        (22, text),
    ]
    input_df = with_clashes(table(spark, docs))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert [doc_id for doc_id, _ in rows(deduplicated_df, "doc_id", "text")] == [
        *(None, -9, 1, 4, 5, 6, 8, 8, 10, 20)
    ]


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).isEmpty()
