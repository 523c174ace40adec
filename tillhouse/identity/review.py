"""Probabilistic matching that starts unsupervised and is retuned using steward verdicts.

Uses the Fellegi-Sunter (1969) model, fitted by expectation maximisation (EM). A comparison level's
weight reflects how often it occurs among matches relative to non-matches. Two thresholds limit the
expected error rates of automatic decisions, and pairs between them are queued for steward review.

Non-matches are split into two latent classes, housemates and strangers (Winkler, 1993). With a
single non-match class, EM converges on households and treats each one as a person.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from tillhouse.identity.evidence import (
    DIFFERENT,
    FEATURES,
    COMPARISON_LEVELS,
    MatchModel,
    build_weights,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse, add_audit_columns

MODEL = "probabilistic_model"
QUEUE = "uncertain_pairs"
PAIR_KEY = ["left_id", "right_id"]
# Limit on both the expected false negative rate and the expected false positive rate.
MAX_ERROR_RATE = 0.01
MAX_ITERATIONS = 200
TOLERANCE = 1e-7
# Pseudo-count given to the model's prediction when combining it with a pattern's verdicts.
MODEL_VOTES = 2
# EM initialisation: the fields that usually differ in each class. The match class must come first.
LATENT_CLASSES = {
    "one_person": (),
    "housemates": ("first", "email", "pan"),
    "strangers": tuple(COMPARISON_LEVELS),
}
INITIAL_ODDS = 30
# Housemates agree on these fields no more often than strangers. Enforcing this separates the classes.
PERSONAL_FIELDS = ("first", "pan")

FIELD_OF_FEATURE = np.array([field for field, _ in FEATURES])


@dataclass(frozen=True)
class TriageThresholds:
    """Decision thresholds: match at or above ``match_from``, non-match below ``review_from``."""

    model: MatchModel
    review_from: float
    match_from: float

    def decide(self, evidence: DataFrame) -> DataFrame:
        """Add ``probability`` and ``decision``. A steward's ``verdict`` overrides the model."""
        probability = col("probability")
        verdict = _verdict(evidence)
        decision = (
            when(coalesce(verdict, probability >= self.match_from), "match")
            .when(verdict.isNull() & (probability >= self.review_from), "review")
            .otherwise("non_match")
        )
        scored = evidence.withColumn("probability", self.model.probability())
        return scored.withColumn("decision", decision)


def verdicts_from_labels(queue: DataFrame, labels: DataFrame) -> DataFrame:
    """Derive verdicts for queued pairs where both accounts have a steward label."""
    left_labels = labels.toDF("left_id", "left_person")
    right_labels = labels.toDF("right_id", "right_person")
    labelled = lookup_join(queue, left_labels, ["left_id"], spread_by="right_id").join(
        right_labels, "right_id"
    )
    return labelled.selectExpr(*PAIR_KEY, "left_person = right_person AS verdict")


def run_review_loop(
    warehouse: Warehouse, pairs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Classify ``pairs`` unsupervised, apply ``labels`` to the review queue, retune and reclassify.

    All pairs are scored. Pairs that either model matches or queues are returned individually. Pairs
    that both reject are aggregated into ``pairs`` counts under their ``right_id``, with a null ``left_id``.
    """
    pattern_counts = materialize(
        pairs.groupBy(*COMPARISON_LEVELS).agg(count("*").alias("pairs"))
    )
    initial_triage = tune(warehouse, pattern_counts, pairs, "unsupervised")
    queue = warehouse.read(IDENTITY, QUEUE)
    verdicts = materialize(verdicts_from_labels(queue, labels))
    reviewed = queue.join(verdicts, PAIR_KEY).select(
        *COMPARISON_LEVELS, lit(0).alias("pairs"), "verdict"
    )
    counts_with_verdicts = pattern_counts.unionByName(
        reviewed, allowMissingColumns=True
    )
    retuned_triage = tune(warehouse, counts_with_verdicts, pairs, "retuned", verdicts)

    rename_map = {"probability": "first_probability", "decision": "first_decision"}
    rescored = retuned_triage.decide(
        initial_triage.decide(pairs).withColumnsRenamed(rename_map)
    )
    left_id = expr(
        "if(first_decision = 'non_match' AND decision = 'non_match', NULL, left_id)"
    )
    aggregated = rescored.groupBy(
        left_id.alias("left_id"), "right_id", *COMPARISON_LEVELS, *rename_map.values()
    ).agg(count("*").alias("pairs"))
    decisions = retuned_triage.decide(aggregated.join(verdicts, PAIR_KEY, "left"))
    return decisions.select(
        *PAIR_KEY, "pairs", *rename_map.values(), "verdict", *rename_map
    )


def tune(
    warehouse: Warehouse,
    pattern_counts: DataFrame,
    pairs: DataFrame,
    run_id: str,
    verdicts: DataFrame | None = None,
) -> TriageThresholds:
    """Fit a model to ``pattern_counts``, save it and queue uncertain pairs that have no verdict."""
    with warehouse.log.run(IDENTITY, QUEUE, run_id) as run:
        triage = estimate(pattern_counts)
        triage.model.save(warehouse, MODEL, run_id)
        uncertain_pairs = triage.decide(pairs).where("decision = 'review'")
        if verdicts is not None:
            uncertain_pairs = uncertain_pairs.join(verdicts, PAIR_KEY, "left_anti")
        queue = add_audit_columns(
            uncertain_pairs.select(*PAIR_KEY, *COMPARISON_LEVELS, "probability"), run_id
        )
        run.rows_written = run.table_rows = (
            warehouse.table(IDENTITY, QUEUE).overwrite(queue).rows
        )
        run.details = {
            "review_from": triage.review_from,
            "match_from": triage.match_from,
        }
    return triage


def estimate(evidence: DataFrame) -> TriageThresholds:
    """Fit a model and thresholds from comparison patterns, their ``pairs`` counts and any ``verdict``."""
    patterns = _PatternCounts.of(evidence)
    # Parameters have one column per class and, except for the priors, one row per feature.
    initial_counts = _initial_estimate()
    log_priors, log_probs = np.zeros(len(LATENT_CLASSES)), _log_level_probabilities(
        initial_counts
    )
    chance_log_probs = _log_level_probabilities(
        patterns.levels_of_unrelated()[:, None] + initial_counts[:, 1:]
    )
    is_personal = np.isin(FIELD_OF_FEATURE, PERSONAL_FIELDS)

    for _ in range(MAX_ITERATIONS):
        likelihood = np.exp(log_priors + patterns.has_level @ log_probs)
        probability = likelihood[:, 0] / likelihood.sum(axis=1)
        non_match_likelihood = likelihood[:, 1:]
        matches = patterns.expected_matches(probability)
        non_matches = patterns.pairs - matches
        class_counts = np.column_stack(
            [
                matches,
                non_match_likelihood
                * (non_matches / non_match_likelihood.sum(axis=1))[:, None],
            ]
        )
        new_log_probs = _log_level_probabilities(patterns.has_level.T @ class_counts)
        new_log_probs[is_personal, 1:] = chance_log_probs[is_personal]
        if np.abs(new_log_probs - log_probs).max() < TOLERANCE:
            break
        log_priors, log_probs = np.log(class_counts.sum(axis=0) + 1), new_log_probs

    weights_by_class = {
        name: build_weights(
            log_priors[0] - log_priors[class_idx],
            log_probs[:, 0] - log_probs[:, class_idx],
        )
        for class_idx, name in enumerate(LATENT_CLASSES)
        if class_idx
    }
    # Verdicts override the model, so only unreviewed pairs contribute to the error rates.
    false_negative_rates = (matches - patterns.confirmed) / max(matches.sum(), 1)
    false_positive_rates = (non_matches - patterns.rejected) / max(non_matches.sum(), 1)
    return TriageThresholds(
        MatchModel(weights_by_class),
        review_from=1
        - _find_confidence_threshold(1 - probability, false_negative_rates),
        match_from=_find_confidence_threshold(probability, false_positive_rates),
    )


@dataclass(frozen=True)
class _PatternCounts:
    """``FEATURES`` indicators, pair counts and verdict counts for each comparison pattern."""

    has_level: np.ndarray
    pairs: np.ndarray
    confirmed: np.ndarray
    rejected: np.ndarray

    @classmethod
    def of(cls, evidence: DataFrame) -> _PatternCounts:
        verdict = _verdict(evidence)
        aggregations = (F.sum("pairs"), count_if(verdict), count_if(~verdict))
        rows = sorted(evidence.groupBy(*COMPARISON_LEVELS).agg(*aggregations).collect())
        has_level = np.array(
            [[row[field] == level for field, level in FEATURES] for row in rows]
        )
        counts = np.array([row[len(COMPARISON_LEVELS) :] for row in rows], float)
        return cls(
            has_level.reshape(-1, len(FEATURES)),
            *counts.reshape(-1, len(aggregations)).T,
        )

    def expected_matches(self, probability: np.ndarray) -> np.ndarray:
        """Estimate matches per pattern, using its verdicts to update the probability of unreviewed pairs."""
        reviewed_counts = self.confirmed + self.rejected
        posterior = (self.confirmed + MODEL_VOTES * probability) / (
            reviewed_counts + MODEL_VOTES
        )
        return self.confirmed + (self.pairs - reviewed_counts) * posterior

    def levels_of_unrelated(self) -> np.ndarray:
        """Count occurrences of each comparison level among pairs whose last names differ."""
        is_unrelated = self.has_level[:, FEATURES.index(("last", DIFFERENT))]
        return (self.pairs * is_unrelated) @ self.has_level


def _verdict(evidence: DataFrame) -> Column:
    return (
        col("verdict") if "verdict" in evidence.columns else lit(None).cast("boolean")
    )


def _initial_estimate() -> np.ndarray:
    is_typical = [
        [
            (level == DIFFERENT) == (field in differing_fields)
            for differing_fields in LATENT_CLASSES.values()
        ]
        for field, level in FEATURES
    ]
    return INITIAL_ODDS * np.array(is_typical)


def _log_level_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return each level's log probability within its field, with Laplace smoothing for unseen levels."""
    same_field = FIELD_OF_FEATURE[:, None] == FIELD_OF_FEATURE
    return np.log((counts + 1) / (same_field @ (counts + 1)))


def _find_confidence_threshold(
    confidence: np.ndarray, error_rates: np.ndarray
) -> float:
    """Find the lowest threshold, at least 0.5, that keeps cumulative error within ``MAX_ERROR_RATE``."""
    order = np.argsort(-confidence, kind="stable")
    exceeds_limit = np.cumsum(error_rates[order]) > MAX_ERROR_RATE
    if not exceeds_limit.any():
        return 0.5
    # Use the midpoint between the last pattern within the limit and the first that exceeds it.
    sorted_confidence = np.concatenate([[1.0], confidence[order]])
    cutoff_idx = exceeds_limit.argmax() + 1
    return max(
        0.5,
        float(sorted_confidence[cutoff_idx - 1] + sorted_confidence[cutoff_idx]) / 2,
    )
