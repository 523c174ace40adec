"""Self-contained entity resolution jobs. Any output tables are written to a temporary warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.gold.kpis import customer_summary
from tillhouse.identity import entities, evaluation, learning, pairs, profiles, review
from tillhouse.identity.evidence import compare_candidate_pairs, build_pair_evidence
from tillhouse.identity.master import publish_master_records
from tillhouse.identity.products import build_canonical_products
from tillhouse.identity.upkeep import CHANGE_LOG, initialise_crosswalk, update_crosswalk
from tillhouse.identity.variants import find_name_variant_matches
from tillhouse.identity.verdicts import apply_verdicts, record_verdicts
from tillhouse.incremental.updates import Increment
from tillhouse.operators.compare import union_all
from tillhouse.parallel import run_concurrently
from tillhouse.silver.star import DerivedStarSchema
from tillhouse.sources.extracts import EXTRACT_NO_COLUMN, EXTRACT_NUMBERS, Extracts
from tillhouse.storage.scratch import materialize, materialize_if_needed
from tillhouse.storage.warehouse import FIRST_RUN_ID, IDENTITY, Warehouse


def standardise_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise each account's names, identifiers and default address for matching."""
    return profiles.load_profiles(Extracts(spark, folder)).drop("created_at")


def exact_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that share an email address or personal tax number (PAN)."""
    accounts = profiles.load_profiles(Extracts(spark, folder))
    identifiers = accounts.select("customer_id", *profiles.identifier_rules().values())
    return profiles.find_exact_matches(materialize_if_needed(identifiers))


def candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return account pairs that share a phone number, or a postal code and last name prefix."""
    return pairs.candidate_pairs(_load_profiles(spark, folder))


def scored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score candidate pairs by field and queue the uncertain ones for steward review."""
    return pairs.score_for_review(
        Warehouse.temporary(spark), _load_profiles(spark, folder), FIRST_RUN_ID
    )


def entity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the account-to-entity crosswalk."""
    warehouse = Warehouse.temporary(spark)
    return entities.publish_crosswalk(
        warehouse, _load_profiles(spark, folder), FIRST_RUN_ID
    )


def golden_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one golden record per entity, with the best value of each attribute."""
    warehouse = Warehouse.temporary(spark)
    return entities.publish_golden_records(
        warehouse, _load_profiles(spark, folder), FIRST_RUN_ID
    )


def single_customer_view(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate lifetime orders and revenue per person across all their accounts."""
    summary = customer_summary(DerivedStarSchema.of_extracts(spark, folder))
    return entities.build_single_customer_view(
        entities.resolve_entities(_load_profiles(spark, folder)), summary
    )


def match_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision and recall against steward labels after each extract to track drift."""

    def evaluate_extract(extract_no: int) -> DataFrame:
        extracts = Extracts(spark, folder).through(extract_no)
        crosswalk = entities.resolve_entities(profiles.materialise_profiles(extracts))
        metrics = evaluation.evaluate_match_quality(
            crosswalk, extracts.steward_labels()
        )
        return metrics.select(lit(extract_no).alias(EXTRACT_NO_COLUMN), "*")

    return union_all(
        run_concurrently(
            spark, {n: partial(evaluate_extract, n) for n in EXTRACT_NUMBERS}
        ).values()
    )


def learned_matcher(spark: SparkSession, folder: str) -> DataFrame:
    """Score all candidate pairs with a model trained on about half of the labelled pairs."""
    labels = Extracts(spark, folder).steward_labels()
    evidence = materialize(build_pair_evidence(_load_profiles(spark, folder), labels))
    model = learning.train(Warehouse.temporary(spark), evidence, FIRST_RUN_ID)
    scored = learning.score(learning.with_split(evidence), model)
    return scored.select("left_id", "right_id", "split", "probability", "is_match")


def probabilistic_review_loop(spark: SparkSession, folder: str) -> DataFrame:
    """Return match probabilities and decisions for candidate pairs before and after retuning.

    The initial model is unsupervised. Steward labels, where available, then provide verdicts for
    the pairs in its review queue only. Weights and thresholds are retuned using those verdicts.
    """
    warehouse = Warehouse.temporary(spark)
    labels = Extracts(spark, folder).steward_labels()
    return review.run_review_loop(
        warehouse, compare_candidate_pairs(_load_profiles(spark, folder)), labels
    )


def candidate_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's blocks and their sizes, to detect skew before comparing pairs."""
    return pairs.candidate_blocks(_load_profiles(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate pairs whose names match phonetically or by nickname, initial or short form."""
    return find_name_variant_matches(_load_profiles(spark, folder))


def reviewed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crosswalk after applying the available steward labels to the review queue."""
    warehouse = Warehouse.temporary(spark)
    accounts = _load_profiles(spark, folder)
    entities.publish_crosswalk(warehouse, accounts, FIRST_RUN_ID)
    queue = pairs.queue_for_review(
        warehouse, pairs.score_candidate_pairs(accounts), FIRST_RUN_ID
    )
    verdicts = review.verdicts_from_labels(
        queue, Extracts(spark, folder).steward_labels()
    )
    record_verdicts(warehouse, verdicts, "review")
    return apply_verdicts(warehouse, "review")


def trusted_master_records(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one master record per entity by source priority, with its cluster confidence."""
    warehouse = Warehouse.temporary(spark)
    orders = Extracts(spark, folder).read("shop_orders")
    return publish_master_records(
        warehouse, _load_profiles(spark, folder), orders, FIRST_RUN_ID
    )


def incremental_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the initial extract, apply later ones incrementally and return the entity change log."""
    warehouse = Warehouse.temporary(spark)
    extracts = Extracts(spark, folder)
    first_extract, *later_extracts = EXTRACT_NUMBERS
    initialise_crosswalk(
        warehouse,
        profiles.materialise_profiles(extracts.through(first_extract)),
        FIRST_RUN_ID,
    )
    for extract_no in later_extracts:
        update_crosswalk(
            warehouse,
            Increment.of_pull(extracts, extract_no),
            extract_no,
            f"run_{extract_no}",
        )
    return warehouse.read(IDENTITY, CHANGE_LOG)


def product_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each product to the canonical product for its group of duplicate listings."""
    return build_canonical_products(Extracts(spark, folder).read("products"))


def _load_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.materialise_profiles(Extracts(spark, folder))
