"""Master records with source-priority survivorship and cluster confidence scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tillhouse.identity.entities import exact_match_rules, publish_crosswalk
from tillhouse.identity.likeness import (
    build_fuzzy_match_links,
    find_scored_matches,
    get_distinct_spellings,
)
from tillhouse.identity.pairs import FULL_SCORE, MATCH_SCORE
from tillhouse.identity.profiles import find_exact_matches, identifier_rules
from tillhouse.operators.components import compute_component_labels
from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse

MASTER_RECORDS = "master_records"
DOUBTFUL_ENTITIES = "doubtful_entities"
REVIEW_CONFIDENCE_THRESHOLD = 90

# Source channels for each attribute, highest priority first.
SourcePriority = Mapping[str, Sequence[str]]
SOURCE_PRIORITY: SourcePriority = {
    "name": ("WEB", "MOBILE_APP"),
    "email": ("WEB", "MOBILE_APP"),
    "phone": ("MOBILE_APP", "WEB"),
    "address": ("MOBILE_APP", "WEB"),
}


def publish_master_records(
    warehouse: Warehouse,
    profiles: DataFrame,
    orders: DataFrame,
    run_id: str,
    source_priority: SourcePriority = SOURCE_PRIORITY,
    review_threshold: int = REVIEW_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Resolve entities, publish master records and their low-confidence subset, and return all records."""
    crosswalk = publish_crosswalk(warehouse, profiles, run_id)

    def build_master_records() -> DataFrame:
        attributes = select_trusted_attributes(
            profiles, crosswalk, orders, source_priority
        )
        needs_review = expr(
            f"(confidence < {review_threshold}) IS TRUE AS needs_review"
        )
        scored = attributes.join(
            compute_entity_confidence(profiles, crosswalk), "entity_id", "left"
        )
        return scored.select(
            "entity_id", "confidence", needs_review, *attributes.columns[1:]
        )

    warehouse.rebuild(IDENTITY, MASTER_RECORDS, build_master_records, run_id)
    records = warehouse.read(IDENTITY, MASTER_RECORDS)
    warehouse.rebuild(
        IDENTITY, DOUBTFUL_ENTITIES, lambda: records.where("needs_review"), run_id
    )
    return records


def select_trusted_attributes(
    profiles: DataFrame,
    crosswalk: DataFrame,
    orders: DataFrame,
    source_priority: SourcePriority = SOURCE_PRIORITY,
) -> DataFrame:
    """Select the highest-priority non-null value and its account id for each entity attribute.

    An account's source is the channel of its first order. Ties go to the newest account.
    """
    values = {
        "name": concat("first_norm", lit(" "), "last_norm"),
        **{name: col(f"{name}_norm") for name in ("email", "phone", "address")},
    }

    def select_survivor(name: str) -> tuple[Column, Column]:
        channels_by_priority = lit(list(reversed(source_priority.get(name, ())))).cast(
            "array<string>"
        )
        priority = coalesce(
            array_position(channels_by_priority, col("channel")), lit(0)
        )
        rank = when(
            values[name].isNotNull(), struct(priority, "created_at", "customer_id")
        )
        source_id = max_by("customer_id", rank).alias(f"{name}_source_id")
        return max_by(values[name], rank).alias(name), source_id

    sources = orders.groupBy("customer_id").agg(
        min_by("channel", "order_id").alias("channel")
    )
    accounts = profiles.join(crosswalk, "customer_id").join(
        sources, "customer_id", "left"
    )
    return accounts.groupBy("entity_id").agg(
        *(column for name in values for column in select_survivor(name))
    )


def compute_entity_confidence(profiles: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute the highest score threshold at which each multi-account entity stays connected.

    Each entity gets one graph layer per distinct edge score, containing the edges at or above that
    score. Connected components are computed for all layers at once. Most entities have one layer.
    """
    members = materialize(
        profiles.join(crosswalk.where("entity_size > 1"), "customer_id")
    )
    entity_lookup = members.selectExpr("customer_id AS a", "entity_id")
    deduplicated_edges = (
        _build_scored_links(members)
        .groupBy("a", "b")
        .agg(F.max("score").alias("score"))
    )
    edges = materialize(
        lookup_join(
            materialize(deduplicated_edges), entity_lookup, ["a"], spread_by="b"
        )
    )
    entity_layers = edges.groupBy("entity_id").agg(collect_set("score").alias("layers"))
    layered_edges = (
        lookup_join(edges, entity_layers, ["entity_id"], spread_by="a")
        .withColumn("layer", explode("layers"))
        .where("layer <= score")
        .select(_node_key("a"), _node_key("b"))
    )
    components = (
        compute_component_labels(layered_edges)
        .groupBy("label")
        .agg(
            F.min("node.customer_id").alias("entity_id"),
            count("*").alias("entity_size"),
        )
    )
    entities = members.where("customer_id = entity_id")
    spanning_components = components.join(
        entities, ["entity_id", "entity_size"], "left_semi"
    )
    return spanning_components.groupBy("entity_id").agg(
        F.max("label.layer").alias("confidence")
    )


def _build_scored_links(members: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``, ``score``) that preserve connectivity at every score threshold.

    Like entity resolution, this avoids enumerating all pairs in a large group.
    """
    # Identical text fields get the full score only with a shared phone and a non-null last name.
    is_exact_duplicate = (col("rule") == "phone") & col("last_norm").isNotNull()
    score = when(
        col("rule").isin(*identifier_rules()) | is_exact_duplicate, FULL_SCORE
    ).otherwise(MATCH_SCORE)
    exact_edges = (
        find_exact_matches(members, exact_match_rules())
        .where("customer_id != anchor_id")
        .join(members, "customer_id")
        .select("customer_id", "anchor_id", score)
    )
    block_keys = ["entity_id", "phone_norm"]
    spellings = get_distinct_spellings(members, block_keys)
    edges = find_scored_matches(spellings.where("NOT is_crowded"), block_keys).union(
        exact_edges
    )

    large_blocks = spellings.where("is_crowded")
    if not large_blocks.isEmpty():
        layers = explode(sequence(lit(MATCH_SCORE), lit(FULL_SCORE - 1)))
        layered_spellings = large_blocks.withColumn("layer", layers).withColumn(
            "id", _node_key("id")
        )
        fuzzy_edges = build_fuzzy_match_links(
            layered_spellings, [*block_keys, "layer"], col("a.id.layer")
        )
        edges = edges.union(
            fuzzy_edges.select("a.customer_id", "b.customer_id", "a.layer")
        )
    return edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b"), "score"
    )


def _node_key(id_column: str) -> Column:
    return struct("layer", col(id_column).alias("customer_id"))
