"""Fuzzy matching of names and addresses between accounts that share a phone number.

A spelling is a distinct combination of phone, first name, last name and address. Accounts are
deduplicated by spelling, so each spelling is compared once regardless of how many accounts share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tillhouse.identity.pairs import (
    FULL_SCORE,
    MATCH_SCORE,
    PHONE_WEIGHT,
    TEXT_FIELDS,
    TEXT_WEIGHTS,
    text_points,
)
from tillhouse.identity.profiles import composite_key
from tillhouse.operators.compare import union_all
from tillhouse.operators.joins import block_join
from tillhouse.operators.linking import (
    LARGE_BLOCK_ROWS,
    find_edges_in_blocks,
    find_shared_values,
)
from tillhouse.operators.segments import (
    SEGMENT_COLUMNS,
    with_empty_segment,
    with_segments,
)
from tillhouse.storage.scratch import materialize

# Maximum edits per 100 characters. A pair that exceeds all three limits loses over 20 points and
# cannot match. The address limit is stricter because short address segments are common words.
MAX_EDIT_PERCENT = {"first": 31, "last": 31, "address": 12}


def spelling_key() -> Column:
    """Build the spelling key; null without a phone, first name or address (score too low to match)."""
    last_name = coalesce("last_norm", lit(""))
    return composite_key("phone_norm", "first_norm", last_name, "address_norm")


def get_distinct_spellings(
    profiles: DataFrame, block_keys: Sequence[str] = ("phone_norm",)
) -> DataFrame:
    """Return distinct spellings that share a block with another, each with its minimum account ``id``.

    ``is_crowded`` flags spellings in blocks that are too large for all-pairs comparison.
    """
    spellings = (
        profiles.where(spelling_key().isNotNull())
        .groupBy(*block_keys, *TEXT_FIELDS)
        .agg(F.min("customer_id").alias("id"))
    )
    prefilter_columns = (
        column
        for field in TEXT_WEIGHTS
        for column in _char_bitmask_and_edit_cost(field)
    )
    is_large_block = (col("group_size") > LARGE_BLOCK_ROWS).alias("is_crowded")
    candidates = find_shared_values(spellings, block_keys, "id")
    return materialize(
        candidates.select(*spellings.columns, is_large_block, *prefilter_columns)
    )


def find_scored_matches(spellings: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Return ids ``a`` and ``b`` and the ``score`` of each match. Intended for small blocks only."""
    pairs = block_join(spellings, spellings, block_keys, "id").where(
        expr("a.id < b.id") & meets_score_threshold()
    )
    return pairs.select("a.id", "b.id", _match_score()).toDF("a", "b", "score")


def build_fuzzy_match_links(
    spellings: DataFrame,
    block_keys: Sequence[str] = ("phone_norm",),
    min_score: Column | int = MATCH_SCORE,
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all pairs that reach ``min_score``.

    In large blocks, spellings are compared only if they share a segment of some field, as every
    match does. This prunes most unrelated pairs on a shared number, such as a switchboard.
    """
    index_segments, probe_segments = build_segments(spellings)
    is_longer = "a.length > b.length OR a.length = b.length AND a.id < b.id"
    join_keys = [*block_keys, "field", *SEGMENT_COLUMNS]
    return find_edges_in_blocks(
        index_segments,
        probe_segments,
        join_keys,
        meets_score_threshold(min_score),
        expr(is_longer),
    )


def build_segments(spellings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return index and probe segments per ``field``. Probes target strings of equal or greater length.

    Segmenting produces about 100 rows per spelling, which is only worthwhile in large blocks. Other
    spellings get a single empty segment, so they join once to each other spelling in their block.
    """
    large_blocks = spellings.where("is_crowded")
    segmented = (
        with_segments(
            large_blocks.withColumn("field", lit(field)), f"{field}_norm", percent
        )
        for field, percent in MAX_EDIT_PERCENT.items()
    )
    unsegmented = with_empty_segment(
        spellings.where("NOT is_crowded").withColumn("field", lit(""))
    )
    segments = union_all([*segmented, unsegmented])
    return segments.where("is_own").drop("is_own"), segments.drop("is_own")


def meets_score_threshold(min_score: Column | int = MATCH_SCORE) -> Column:
    """Check whether spellings ``a`` and ``b``, which share a phone, score at least ``min_score``."""
    # Keep this condition short. Past 8 KB of generated code the JVM stops JIT-compiling the join's
    # inner loop, which makes it ten times slower.
    can_match = (
        sum(map(_penalty_lower_bound, TEXT_WEIGHTS)) < FULL_SCORE - MATCH_SCORE + 0.001
    )
    return can_match & (_match_score() >= min_score)


def _match_score() -> Column:
    return sum(map(text_points, TEXT_WEIGHTS), PHONE_WEIGHT)


def _char_bitmask_and_edit_cost(field: str) -> tuple[Column, Column]:
    """Return a bitmask of the field's characters and its score penalty per edit."""
    text = f"coalesce({field}_norm, ' ')"
    bitmask = f"aggregate(split({text}, ''), 0L, (bits, c) -> bits | shiftleft(1L, ascii(c) % 61))"
    edit_cost = f"{TEXT_WEIGHTS[field]} / length({text})"
    return expr(bitmask).alias(f"{field}_letters"), expr(edit_cost).alias(
        f"{field}_cost"
    )


def _penalty_lower_bound(field: str) -> Column:
    """Return a cheap lower bound on the edit penalty: each character one side lacks needs an edit."""
    a, b = f"a.{field}", f"b.{field}"
    only_a = f"{a}_letters & ~{b}_letters"
    only_b = f"{b}_letters & ~{a}_letters"
    return expr(
        f"greatest(bit_count({only_a}), bit_count({only_b})) * least({a}_cost, {b}_cost)"
    )
