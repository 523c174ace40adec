"""Supervised matching model trained on steward-labelled account pairs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from tillhouse.identity.evidence import (
    FEATURES,
    COMPARISON_LEVELS,
    MatchModel,
    build_weights,
)
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse

MODEL_TABLE_NAME = "learned_model"
REGULARISATION = 0.01
MAX_ITERATIONS = 30
TOLERANCE = 1e-4
# Heuristic log odds, used when the training set does not contain both classes.
FALLBACK_PRIOR = -2
FALLBACK_WEIGHTS = {
    "first": (2, 1.5, 1, -4),
    "last": (1, 0.5, -2),
    "address": (1.5, 1, -1),
    "phone": (1.5, -0.5),
    "email": (1.5, -0.5),
    "pan": (5, -5),
}


def with_split(evidence: DataFrame) -> DataFrame:
    """Split labelled pairs by person so that duplicates do not leak between train and test."""
    split = (
        when(col("same_person").isNull(), "unlabelled")
        .when(col("first_person_id") % 2 == 0, "train")
        .otherwise("test")
    )
    return evidence.withColumn("split", split)


def train(warehouse: Warehouse, evidence: DataFrame, run_id: str) -> MatchModel:
    """Fit a model on the training split, save it and log its metrics on the test split."""
    with warehouse.log.run(IDENTITY, "matcher_training", run_id) as run:
        by_pattern = with_split(evidence).groupBy(
            "split", "same_person", *COMPARISON_LEVELS
        )
        pattern_counts = materialize(by_pattern.agg(count("*").alias("pairs")))
        fitted_model = _fit(pattern_counts.where("split = 'train'"))
        model = fitted_model or _build_fallback_model()
        model.save(warehouse, MODEL_TABLE_NAME, run_id)
        run.details = _precision_and_recall(
            score(pattern_counts.where("split = 'test'"), model)
        )
        run.details["used_fallback"] = float(fitted_model is None)
    return model


def score(evidence: DataFrame, model: MatchModel) -> DataFrame:
    """Add the match ``probability`` and an ``is_match`` flag for probabilities of at least 0.5."""
    scored = evidence.withColumn("probability", model.probability())
    return scored.withColumn("is_match", col("probability") >= 0.5)


def _fit(pattern_counts: DataFrame) -> MatchModel | None:
    """Fit a class-balanced logistic regression, or return None if either class is missing."""
    class_counts = dict(pattern_counts.groupBy("same_person").sum("pairs").collect())
    if len(class_counts) < 2:
        return None
    indicators = ", ".join(
        f"double(`{field}` = '{level}')" for field, level in FEATURES
    )
    class_size = when(col("same_person"), class_counts[True]).otherwise(
        class_counts[False]
    )
    # There are few patterns, so sort them in one partition to make summation deterministic.
    sorted_patterns = pattern_counts.coalesce(1).sortWithinPartitions(
        "same_person", *COMPARISON_LEVELS
    )
    training_data = sorted_patterns.select(
        array_to_vector(expr(f"array({indicators})")).alias("features"),
        col("same_person").cast("double").alias("label"),
        (col("pairs") / class_size).alias("weight"),
    )
    # Disable feature scaling, which would let very rare levels weigh as much as common ones.
    lr_model = LogisticRegression(
        weightCol="weight",
        standardization=False,
        regParam=REGULARISATION,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    ).fit(training_data)
    return MatchModel(
        {
            "two_people": build_weights(
                lr_model.intercept, lr_model.coefficients.toArray()
            )
        }
    )


def _build_fallback_model() -> MatchModel:
    weights = (
        weight for field in COMPARISON_LEVELS for weight in FALLBACK_WEIGHTS[field]
    )
    return MatchModel({"two_people": build_weights(FALLBACK_PRIOR, weights)})


def _precision_and_recall(scored_patterns: DataFrame) -> dict[str, float | None]:
    true_positives = "coalesce(sum(pairs) FILTER (WHERE is_match AND same_person), 0)"
    metrics = scored_patterns.selectExpr(
        "coalesce(sum(pairs), 0) AS test_pairs",
        f"try_divide({true_positives}, sum(pairs) FILTER (WHERE is_match)) AS precision",
        f"try_divide({true_positives}, sum(pairs) FILTER (WHERE same_person)) AS recall",
    )
    return metrics.first().asDict()
