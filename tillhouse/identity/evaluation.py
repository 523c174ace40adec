"""Evaluate resolved entities against ground-truth labels from data stewards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from tillhouse.functions.measures import sum_if

# The grouping_id() value of each grouping set.
BY_BOTH, BY_ENTITY, BY_PERSON = 0, 1, 2


def evaluate_match_quality(crosswalk_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return one row of account and entity counts, plus precision and recall on labelled pairs.

    Pair counts are derived from group sizes without enumerating the pairs.
    """
    groups_df = (
        crosswalk_df.join(labels_df, "customer_id", "left")
        .withColumn("is_labelled", col("person_id").isNotNull())
        .groupingSets(
            [["entity_id", "person_id"], ["entity_id"], ["person_id"]],
            "entity_id",
            "person_id",
        )
        .agg(
            F.grouping_id().alias("grouped"),
            count("*").alias("accounts"),
            count_if("is_labelled").alias("labelled"),
        )
        .withColumn("pairs", expr("labelled * (labelled - 1) DIV 2"))
    )
    counts_df = groups_df.agg(
        sum_if("accounts", _is_grouped_by(BY_ENTITY)).alias("accounts"),
        count_if(_is_grouped_by(BY_ENTITY)).alias("entities"),
        sum_if("pairs", _is_grouped_by(BY_PERSON)).alias("true_pairs"),
        sum_if("pairs", _is_grouped_by(BY_ENTITY)).alias("predicted_pairs"),
        sum_if("pairs", _is_grouped_by(BY_BOTH)).alias("correct_pairs"),
    )
    return counts_df.withColumns(
        {
            "pair_precision": try_divide("correct_pairs", "predicted_pairs"),
            "pair_recall": try_divide("correct_pairs", "true_pairs"),
        }
    )


def _is_grouped_by(grouping_id: int) -> Column:
    return col("grouped") == grouping_id
