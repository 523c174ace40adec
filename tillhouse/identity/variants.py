"""Find duplicates that edit distance misses: nickname, initial, prefix and phonetic matches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, least, length, lit, when

from tillhouse.functions.text import soundex_code
from tillhouse.identity.pairs import (
    MATCH_SCORE,
    TEXT_FIELDS,
    TEXT_WEIGHTS,
    blocked_pairs,
    pair_ids,
    phone_points,
    pair_score,
    text_points,
)

NAME_FIELDS = ("first", "last")
NICKNAMES = (("bob", "robert"),)


def find_name_variant_matches(
    profiles: DataFrame, nicknames: Collection[Collection[str]] = NICKNAMES
) -> DataFrame:
    """Return candidate pairs and match types where both names match, at least one as a variant.

    ``nicknames`` lists groups of equivalent first names. Matching names receive their full weight,
    and ``newly_matched`` flags pairs that reach the match threshold only because of this.
    """
    soundex_columns = {
        f"{field}_sound": soundex_code(f"{field}_norm") for field in NAME_FIELDS
    }
    first_match_type = _name_match_type("first", nicknames)
    last_match_type = _name_match_type("last")
    score = (
        sum(TEXT_WEIGHTS[field] for field in NAME_FIELDS)
        + text_points("address")
        + phone_points()
    )
    return (
        blocked_pairs(
            profiles.withColumns(soundex_columns), *TEXT_FIELDS, *soundex_columns
        )
        .where(concat(first_match_type, last_match_type) != "equal" * 2)
        .select(
            *pair_ids(),
            first_match_type.alias("first_agreement"),
            last_match_type.alias("last_agreement"),
            score.alias("score"),
            ((score >= MATCH_SCORE) & (pair_score() < MATCH_SCORE)).alias(
                "newly_matched"
            ),
        )
    )


def _name_match_type(field: str, nicknames: Collection[Collection[str]] = ()) -> Column:
    """Return the strongest match type for a pair's names, or null if they do not match."""
    a = col(f"a.{field}_norm")
    b = col(f"b.{field}_norm")
    match_type = when(a == b, "equal")
    if field == "first":
        nickname_pairs = [
            f"{left}|{right}"
            for group in nicknames
            for left in group
            for right in group
        ]
        prefix_type = when(least(length(a), length(b)) == 1, "initial").otherwise(
            "short"
        )
        match_type = match_type.when(
            concat(a, lit("|"), b).isin(nickname_pairs), "nickname"
        )
        match_type = match_type.when(a.startswith(b) | b.startswith(a), prefix_type)
    return match_type.when(col(f"a.{field}_sound") == col(f"b.{field}_sound"), "sound")
