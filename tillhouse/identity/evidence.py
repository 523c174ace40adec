"""Comparison vectors (one agreement level per field) for pairs, and models that score them.

There are only a few thousand distinct vectors, regardless of the number of pairs. Spark counts the
pairs per vector, and those counts are sufficient to train a model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, least, when

from tillhouse.identity.pairs import blocked_pairs, pair_ids
from tillhouse.schema import DOUBLE, TEXT, fields, create_literal_df
from tillhouse.storage.warehouse import IDENTITY, Warehouse

MISSING = "missing"
DIFFERENT = "different"
INITIAL = "initial"
SIMILAR = "similar"
EQUAL = "equal"
# Comparison levels for fields present in both accounts, from most to least similar.
COMPARISON_LEVELS = {
    "first": (EQUAL, SIMILAR, INITIAL, DIFFERENT),
    "last": (EQUAL, SIMILAR, DIFFERENT),
    "address": (EQUAL, SIMILAR, DIFFERENT),
    "phone": (EQUAL, DIFFERENT),
    "email": (EQUAL, DIFFERENT),
    "pan": (EQUAL, DIFFERENT),
}
FEATURES = tuple(
    (field, level) for field, levels in COMPARISON_LEVELS.items() for level in levels
)
COMPARISON_COLUMNS = tuple(
    f"{field}_norm" for field in COMPARISON_LEVELS if field != "phone"
)
# Similarity threshold: allow one edit per this many characters, with a minimum of one edit.
CHARACTERS_PER_EDIT = 3
# Round weights so that floating-point noise from summation order cannot change a decision.
WEIGHT_DECIMALS = 6

PRIOR = ("prior", "any")
MODEL_SCHEMA = fields(rival=TEXT, field=TEXT, level=TEXT, weight=DOUBLE)

# A weight for each (field, level).
Weights = Mapping[tuple[str, str], float]


def build_pair_evidence(profiles_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return candidate pairs with their comparison vectors and ground-truth labels.

    ``same_person`` and ``first_person_id`` (the lower label) are null unless both are labelled.
    """
    pairs_df = blocked_pairs(
        profiles_df.join(labels_df, "customer_id", "left"),
        "person_id",
        *COMPARISON_COLUMNS,
    )
    same_person = col("a.person_id") == col("b.person_id")
    min_person_id = when(same_person.isNotNull(), least("a.person_id", "b.person_id"))
    return pairs_df.select(
        *pair_ids(),
        *map(_comparison_level, COMPARISON_LEVELS),
        same_person.alias("same_person"),
        min_person_id.alias("first_person_id"),
    )


def compare_candidate_pairs(profiles_df: DataFrame) -> DataFrame:
    """Return every candidate pair with its comparison vector."""
    return blocked_pairs(profiles_df, *COMPARISON_COLUMNS).select(
        *pair_ids(), *map(_comparison_level, COMPARISON_LEVELS)
    )


@dataclass(frozen=True)
class MatchModel:
    """Log-odds match weights per comparison level, against each non-match class in ``rivals``.

    The log odds start at the ``PRIOR`` weight, and missing values contribute zero. The weights are
    stored as a table so that any decision can be explained.
    """

    rivals: Mapping[str, Weights]

    def probability(self) -> Column:
        """Return a pair's match probability given its comparison vector."""
        odds_against = (
            f"exp(-({_log_odds(weights)}))" for weights in self.rivals.values()
        )
        return expr(f"1 / (1 + {' + '.join(odds_against)})")

    def save(self, warehouse: Warehouse, name: str, run_id: str) -> None:
        rows = (
            (non_match_class, *feature, weight)
            for non_match_class, weights in self.rivals.items()
            for feature, weight in weights.items()
        )
        weights_df = create_literal_df(warehouse.spark, MODEL_SCHEMA, rows)
        warehouse.rebuild(IDENTITY, name, lambda: weights_df, run_id)

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> MatchModel:
        weights_by_class = defaultdict(dict)
        for non_match_class, field, level, weight in sorted(
            warehouse.read(IDENTITY, name).collect()
        ):
            weights_by_class[non_match_class][field, level] = weight
        return cls(dict(weights_by_class))


def build_weights(prior: float, coefficients: Iterable[float]) -> Weights:
    """Build weights for one non-match class from a prior and coefficients in ``FEATURES`` order."""
    rounded_weights = (
        round(float(weight), WEIGHT_DECIMALS) for weight in (prior, *coefficients)
    )
    return dict(zip((PRIOR, *FEATURES), rounded_weights, strict=True))


def _log_odds(weights: Weights) -> str:
    terms = [f"{weights[PRIOR]}D"]
    for field, levels in COMPARISON_LEVELS.items():
        cases = " ".join(
            f"WHEN '{level}' THEN {weights[field, level]}D" for level in levels
        )
        terms.append(f"CASE `{field}` {cases} ELSE 0D END")
    return " + ".join(terms)


def _comparison_level(field: str) -> Column:
    a, b = f"a.{field}_norm", f"b.{field}_norm"
    allowed_edits = (
        f"greatest(1, greatest(length({a}), length({b})) DIV {CHARACTERS_PER_EDIT})"
    )
    neither_is_initial = f"least(length({a}), length({b})) > 1"
    conditions = {
        EQUAL: f"{a} = {b}",
        SIMILAR: f"{neither_is_initial} AND levenshtein({a}, {b}) <= {allowed_edits}",
        INITIAL: f"{a} = left({b}, 1) OR {b} = left({a}, 1)",
        DIFFERENT: f"{a} != {b}",
    }
    cases = " ".join(
        f"WHEN {conditions[level]} THEN '{level}'" for level in COMPARISON_LEVELS[field]
    )
    return expr(f"CASE {cases} ELSE '{MISSING}' END").alias(field)
