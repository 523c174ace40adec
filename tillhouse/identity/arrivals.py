"""Match incoming accounts against existing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from tillhouse.identity.pairs import (
    FULL_SCORE,
    TEXT_FIELDS,
    classify_score,
    assign_blocks,
    pair_score,
)
from tillhouse.identity.profiles import (
    identifier_rules,
    composite_key,
    explode_rule_values,
)
from tillhouse.operators.joins import block_join, lookup_join, semi_join
from tillhouse.storage.scratch import materialize, materialize_if_needed


class AccountIndex:
    """Reusable profile lookup index. Deduplicates to the lowest ID, since that ID wins ties."""

    def __init__(self, profiles_df: DataFrame):
        match_keys_df = explode_rule_values(profiles_df, _full_score_rules())
        self._owners = materialize_if_needed(
            match_keys_df.groupBy("rule", "value").agg(
                F.min("customer_id").alias("best_id")
            )
        )
        # Area blocks can ignore phones: pairs that share one score higher in the phone block.
        block_phone = when(col("block") == col("phone_norm"), col("phone_norm"))
        self._blocks = materialize_if_needed(
            assign_blocks(profiles_df, *TEXT_FIELDS)
            .groupBy("block", block_phone.alias("phone_norm"), *TEXT_FIELDS)
            .agg(F.min("customer_id").alias("customer_id"))
        )

    def best_matches(self, incoming_df: DataFrame) -> DataFrame:
        """Return the best match (``best_id``, ``score``, ``decision``) for each incoming profile.

        Exact identifier matches get the full score. Only the remaining profiles are compared with
        existing accounts in their blocks, and each task keeps only its best pairs.
        """
        match_keys_df = explode_rule_values(incoming_df, _full_score_rules())
        exact_matches_df = lookup_join(
            match_keys_df, self._owners, ["rule", "value"], spread_by="customer_id"
        ).select("customer_id", "best_id", lit(FULL_SCORE).alias("score"))
        unmatched_df = materialize(
            assign_blocks(
                incoming_df.join(exact_matches_df, "customer_id", "anti"), *TEXT_FIELDS
            )
        )
        block_keys_df = unmatched_df.select("block").distinct()
        candidates_df = semi_join(self._blocks, block_keys_df, spread_by="customer_id")
        scored_df = block_join(
            unmatched_df, materialize_if_needed(candidates_df), ["block"], "customer_id"
        ).select(
            "a.customer_id",
            col("b.customer_id").alias("best_id"),
            pair_score().alias("score"),
        )
        best_matches_df = (
            exact_matches_df.unionByName(scored_df)
            .groupBy("customer_id", "score")
            .agg(F.min("best_id").alias("best_id"))
            .groupBy("customer_id")
            .agg(
                max_by("best_id", "score").alias("best_id"),
                F.max("score").alias("score"),
            )
        )
        result_df = incoming_df.select("customer_id").join(
            best_matches_df, "customer_id", "left"
        )
        return result_df.withColumn("decision", classify_score(col("score"), "new"))


def _full_score_rules() -> dict[str, Column]:
    """Return the rules that give a full score: a shared identifier, or all scored fields equal."""
    return {**identifier_rules(), "copy": composite_key("phone_norm", *TEXT_FIELDS)}
