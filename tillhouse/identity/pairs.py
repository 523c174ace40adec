"""Blocking, candidate pair generation and similarity scoring for accounts.

A pair is a row with the two profiles as the structs ``a`` and ``b``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    substring,
    when,
)

from tillhouse.identity.profiles import composite_key, explode_rule_values
from tillhouse.operators.joins import block_join, lookup_join
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse

# The optimisations in ``entities``, ``likeness`` and ``master`` depend on these values.
TEXT_WEIGHTS = {"first": 35, "last": 20, "address": 25}
PHONE_WEIGHT = 20
FULL_SCORE = sum(TEXT_WEIGHTS.values()) + PHONE_WEIGHT
MATCH_SCORE, REVIEW_SCORE = 80, 60
TEXT_FIELDS = tuple(f"{field}_norm" for field in TEXT_WEIGHTS)
LAST_NAME_PREFIX_LENGTH = 2

REVIEW_QUEUE = "review_queue"


def assign_blocks(profiles: DataFrame, *fields: str) -> DataFrame:
    """Return one row per account and ``block`` (area or phone), including the given fields.

    The area key combines the postal code and last name prefix.
    """
    area_key = composite_key(
        "pincode", substring("last_norm", 1, LAST_NAME_PREFIX_LENGTH)
    )
    keyed_profiles = profiles.select(
        "customer_id", area_key.alias("area"), "phone_norm", *fields
    )
    block_key = explode(array("area", "phone_norm"))
    return keyed_profiles.withColumn("block", block_key).dropna(subset="block")


def candidate_blocks(profiles: DataFrame) -> DataFrame:
    """Return each account's blocks with their size and minimum id. Scales linearly, unlike pairing."""
    area_key = concat(
        "pincode", lit("|"), substring("last_norm", 1, LAST_NAME_PREFIX_LENGTH)
    )
    members = explode_rule_values(
        profiles, {"area": area_key, "phone": col("phone_norm")}
    )
    members = members.withColumnRenamed("value", "block_key")
    block_keys = ["rule", "block_key"]
    block_stats = members.groupBy(*block_keys).agg(
        count("*").alias("block_size"), F.min("customer_id").alias("anchor_id")
    )
    members_with_stats = lookup_join(
        members, block_stats, block_keys, spread_by="customer_id"
    )
    return members_with_stats.select("customer_id", *block_stats.columns)


def blocked_pairs(profiles: DataFrame, *fields: str) -> DataFrame:
    """Return each unique pair of accounts that share a block, with the smaller id as ``a``.

    A block of n accounts produces n(n-1)/2 rows, distributed across the cluster. Use this only when
    the individual pairs are needed; entity resolution does not require them.
    """
    members = assign_blocks(profiles, *fields)
    # Keep pairs that share both blocks only in the area block, to avoid a distinct().
    in_first_block = col("block").eqNullSafe(col("a.area")) | ~values_match("area")
    pairs = block_join(members, members, ["block"], "customer_id")
    return pairs.where((col("a.customer_id") < col("b.customer_id")) & in_first_block)


def candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return candidate pairs with flags for the blocking keys they share."""
    return blocked_pairs(profiles).select(
        *pair_ids(),
        values_match("area").alias("by_area"),
        values_match("phone_norm").alias("by_phone"),
    )


def score_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return candidate pairs with per-field points, a total ``score`` and a ``decision``."""
    points = {f"{field}_points": text_points(field) for field in TEXT_WEIGHTS}
    points["phone_points"] = phone_points()
    return (
        blocked_pairs(profiles, *TEXT_FIELDS)
        .select(*pair_ids(), *(value.alias(name) for name, value in points.items()))
        .withColumn("score", expr(" + ".join(points)))
        .withColumn("decision", classify_score(col("score"), "non_match"))
    )


def score_for_review(
    warehouse: Warehouse, profiles: DataFrame, run_id: str
) -> DataFrame:
    """Write uncertain pairs to the review queue and return all scored pairs."""
    scored_pairs = materialize(score_candidate_pairs(profiles))
    queue_for_review(warehouse, scored_pairs, run_id)
    return scored_pairs


def queue_for_review(
    warehouse: Warehouse, scored_pairs: DataFrame, run_id: str
) -> DataFrame:
    """Rebuild and return the queue of scored pairs that need steward review."""
    warehouse.rebuild(
        IDENTITY,
        REVIEW_QUEUE,
        lambda: scored_pairs.where("decision = 'review'"),
        run_id,
    )
    return warehouse.read(IDENTITY, REVIEW_QUEUE)


def pair_ids() -> tuple[Column, Column]:
    return col("a.customer_id").alias("left_id"), col("b.customer_id").alias("right_id")


def values_match(column: str) -> Column:
    """Check whether both accounts have the same value in ``column``. Nulls never match."""
    return expr(f"(a.{column} = b.{column}) IS TRUE")


def text_points(field: str) -> Column:
    """Return the field's weight times its normalised Levenshtein similarity, rounded down."""
    a, b = f"a.{field}_norm", f"b.{field}_norm"
    max_length = f"greatest(length({a}), length({b}))"
    weighted_similarity = f"{TEXT_WEIGHTS[field]} * ({max_length} - levenshtein({a}, {b})) DIV {max_length}"
    return expr(f"coalesce(int({weighted_similarity}), 0)")


def phone_points() -> Column:
    return when(values_match("phone_norm"), PHONE_WEIGHT).otherwise(0)


def pair_score() -> Column:
    return sum(map(text_points, TEXT_WEIGHTS), phone_points())


def classify_score(score: Column, default_decision: str) -> Column:
    return (
        when(score >= MATCH_SCORE, "match")
        .when(score >= REVIEW_SCORE, "review")
        .otherwise(default_decision)
    )
