"""Near-duplicate detection with SimHash: similar texts get fingerprints close in Hamming distance.

Fingerprints are deduplicated first, so a heavily duplicated text is searched only once. Spark then
distributes them into bounded-size buckets, such that every near-duplicate pair shares at least one
bucket. Each bucket is searched with a Gray-order index and emits at most one edge per member.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    lpad,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.llm.gray_index import GrayIndex
from tillhouse.llm.tasks import map_rows, sanitise_text
from tillhouse.operators.components import compute_component_labels
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import get_shuffle_partitions
from tillhouse.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Splitting aims for the target size and is repeated on any bucket that exceeds the maximum.
TARGET_BUCKET_SIZE = 4_096
MAX_BUCKET_SIZE = 1_000_000
MIN_SLICE_BITS = 4
CHUNK_BYTES = 1 << 20
_SPACE = re.compile(rb"\s")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and no such
    pair is missed. ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null, empty and blank texts have a zero fingerprint and are matched like any other. Text is
    never truncated, and duplicate rows are preserved. A null ``doc_id`` never labels a component,
    so ``component_id`` is null only if all ids in the component are null. Other columns are
    ignored; empty input returns no rows.
    """
    grouped_df = _with_canonical_keys(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return grouped_df.select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` component.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by row hash, so exact
    duplicates are kept once and the result is deterministic. Texts are shuffled at most once.
    """
    grouped_df = _with_canonical_keys(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    duplicate_keys_df = materialize(
        grouped_df.where(col("key") != col("keeper")).select("key").distinct()
    )
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        docs.select(_row_key().alias("key"), struct("*").alias("row"))
        .withColumn("repeat", row_number().over(dedup_window))
        .where("repeat = 1")
        .join(duplicate_keys_df, "key", "left_anti")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that transitively connect fingerprints within ``max_distance``."""
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must lie between 0 and the binary logarithm of max_cell"
        )
    root_bucket_df = fingerprints.select(
        "fingerprint",
        lit(0).cast("bigint").alias("mask"),
        lit(-1).cast("bigint").alias("varying"),
    )
    slice_bits = max(
        MIN_SLICE_BITS, (fingerprints.count() // TARGET_BUCKET_SIZE).bit_length()
    )
    members_df = _split_buckets(root_bucket_df, max_distance, slice_bits)
    finalised_dfs = []
    while not (
        oversized_df := materialize(
            _find_oversized_buckets(members_df, max_bucket_size)
        )
    ).isEmpty():
        members_df = lookup_join(
            members_df,
            oversized_df,
            ["mask", "pattern"],
            "left",
            spread_by="fingerprint",
        )
        finalised_dfs.append(members_df.where("varying IS NULL").drop("varying"))
        # Deduplicate, since splitting different buckets can produce the same sub-bucket.
        members_df = materialize(
            _split_buckets(
                members_df.where("varying IS NOT NULL"), max_distance
            ).distinct()
        )
    return _search_buckets(
        reduce(DataFrame.unionByName, finalised_dfs, members_df), max_distance
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles chunk by chunk to avoid holding every word of a long text in memory."""
    words, start, is_short = [], 0, True
    while start < len(text):
        space_match = _SPACE.search(text, start + CHUNK_BYTES)
        end = space_match.start() if space_match else len(text)
        words += text[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if words and is_short:
        yield iter([b" ".join(words)])


def _row_key():
    """Build a document key that handles null and duplicate ids, and sorts by id with nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("no_id"), doc_id, xxhash64("text").alias("text_hash")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return materialize(
        map_rows(
            docs,
            lambda text: (simhash(text, shingle_words),),
            carry=[_row_key().alias("key")],
            arguments=[sanitise_text().cast("binary")],
            returns="fingerprint bigint",
        )
    )


def _with_canonical_keys(df: DataFrame, max_distance: int) -> DataFrame:
    """Add the canonical key (``keeper``): the smallest ``key`` in the row's connected component."""
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    labels_df = compute_component_labels(
        find_hamming_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "label")
    labelled_df = distinct_df.join(labels_df, "fingerprint", "left")
    labelled_df = materialize(
        labelled_df.withColumn("label", coalesce("label", "fingerprint"))
    )
    canonical_df = labelled_df.groupBy("label").agg(F.min("first").alias("keeper"))
    canonical_df = lookup_join(
        labelled_df, canonical_df, ["label"], spread_by="fingerprint"
    )
    return lookup_join(
        df,
        canonical_df.select("fingerprint", "keeper"),
        ["fingerprint"],
        spread_by="key",
    )


def _split_buckets(
    members_df: DataFrame, max_distance: int, slice_bits: int = 64
) -> DataFrame:
    """Assign each bucket member to one sub-bucket per slice of the bucket's ``varying`` bits.

    With ``max_distance + 1`` slices, near duplicates match on at least one (pigeonhole principle).
    """
    num_slices = max_distance + 1
    masks_expr = (
        f"transform(sequence(0, {max_distance}), number -> aggregate("
        "slice(bits, number * width + 1, width), mask, (more, bit) -> more | shiftleft(1L, bit)))"
    )
    return (
        members_df.selectExpr(
            "*", "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1) AS bits"
        )
        .selectExpr(
            "*", f"int(least(size(bits) div {num_slices}, {slice_bits})) AS width"
        )
        .selectExpr("fingerprint", f"explode({masks_expr}) AS mask")
        .selectExpr("fingerprint", "mask", "fingerprint & mask AS pattern")
    )


def _find_oversized_buckets(members_df: DataFrame, max_bucket_size: int) -> DataFrame:
    buckets_df = members_df.groupBy("mask", "pattern").agg(
        expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying"),
        count("*").alias("size"),
    )
    return buckets_df.where(col("size") > max_bucket_size).drop("size")


def _search_buckets(members_df: DataFrame, max_distance: int) -> DataFrame:
    def search(bucket: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(bucket["fingerprint"].to_numpy()).view(np.uint64))
        a = index.fingerprints
        b = index.representatives(max_distance)
        return pa.table({"a": a[a != b].view(np.int64), "b": b[a != b].view(np.int64)})

    # Pin the partition count: AQE would coalesce partitions by byte size, ignoring compute cost.
    buckets_df = members_df.select("mask", "pattern", "fingerprint")
    buckets_df = buckets_df.repartition(
        get_shuffle_partitions(members_df), "mask", "pattern"
    )
    return buckets_df.groupBy("mask", "pattern").applyInArrow(
        search, "a bigint, b bigint"
    )
