"""Apply data stewards' review queue verdicts to the crosswalk.

Verdicts are stored in a separate table, and the reviewed crosswalk is always derived from the
automatic crosswalk plus all verdicts, so applying them is idempotent and order-independent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, every, explode, greatest, least

from tillhouse.identity.entities import CROSSWALK
from tillhouse.identity.pairs import REVIEW_QUEUE
from tillhouse.identity.review import PAIR_KEY
from tillhouse.operators.components import compute_component_labels
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import merge
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse, add_audit_columns

VERDICTS = "review_verdicts"
REVIEWED_CROSSWALK = "reviewed_crosswalk"


def record_verdicts(warehouse: Warehouse, verdicts: DataFrame, run_id: str) -> None:
    """Upsert each pair's ``verdict``, where true means both accounts belong to the same person.

    A pair with conflicting verdicts in the input is treated as rejected.
    """
    with warehouse.log.run(IDENTITY, VERDICTS, run_id) as run:
        table = warehouse.table(IDENTITY, VERDICTS)
        ordered_pair = (
            least(*PAIR_KEY).alias("left_id"),
            greatest(*PAIR_KEY).alias("right_id"),
        )
        pair_verdicts = (
            verdicts.dropna()
            .groupBy(*ordered_pair)
            .agg(every("verdict").alias("verdict"))
        )
        staged = table.stage(add_audit_columns(pair_verdicts, run_id))
        run.rows_written, run.table_rows = (
            staged.rows,
            merge.upsert(table, staged, PAIR_KEY).rows,
        )


def apply_verdicts(warehouse: Warehouse, run_id: str) -> DataFrame:
    """Remove reviewed pairs from the queue, then publish and return the reviewed crosswalk."""
    verdicts = warehouse.read(IDENTITY, VERDICTS)
    crosswalk = warehouse.read(IDENTITY, CROSSWALK)
    pending_pairs = warehouse.read(IDENTITY, REVIEW_QUEUE).join(
        verdicts, PAIR_KEY, "left_anti"
    )
    warehouse.rebuild(IDENTITY, REVIEW_QUEUE, lambda: pending_pairs, run_id)

    def build() -> DataFrame:
        return reviewed_crosswalk(
            crosswalk, verdicts, warehouse.read(IDENTITY, REVIEW_QUEUE)
        )

    warehouse.rebuild(IDENTITY, REVIEWED_CROSSWALK, build, run_id)
    return warehouse.read(IDENTITY, REVIEWED_CROSSWALK)


def reviewed_crosswalk(
    crosswalk: DataFrame, verdicts: DataFrame, queue: DataFrame
) -> DataFrame:
    """Merge entities linked by confirmed pairs and return each account's entity and review status.

    A rejection never splits an entity; ``has_conflict`` flags entities containing a rejected pair.
    ``open_reviews`` counts the account's queued pairs that still span two entities.
    """
    confirmed = _with_entities(verdicts.where("verdict"), crosswalk)
    labels = compute_component_labels(confirmed.select("left_entity", "right_entity"))
    labelled = lookup_join(
        crosswalk,
        labels.toDF("entity_id", "label"),
        ["entity_id"],
        "left",
        spread_by="customer_id",
    ).selectExpr(
        "customer_id", "entity_id AS auto_entity_id", "nvl(label, entity_id) AS label"
    )
    entities = labelled.groupBy("label").agg(
        F.min("customer_id").alias("entity_id"), count("*").alias("entity_size")
    )
    merged_crosswalk = materialize(
        lookup_join(labelled, entities, ["label"], spread_by="customer_id")
    )

    open_reviews = (
        _with_entities(queue, merged_crosswalk)
        .where("left_entity != right_entity")
        .select(explode(array(*PAIR_KEY)).alias("customer_id"))
        .groupBy("customer_id")
        .count()
    )
    conflicts = (
        _with_entities(verdicts.where("NOT verdict"), merged_crosswalk)
        .where("left_entity = right_entity")
        .selectExpr("left_entity AS entity_id", "true AS conflict")
        .distinct()
    )
    with_review_counts = merged_crosswalk.join(open_reviews, "customer_id", "left")
    return lookup_join(
        with_review_counts, conflicts, ["entity_id"], "left", spread_by="customer_id"
    ).selectExpr(
        "customer_id",
        "auto_entity_id",
        "entity_id",
        "entity_size",
        "nvl(`count`, 0) AS open_reviews",
        "conflict IS TRUE AS has_conflict",
    )


def _with_entities(pairs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    pairs = pairs.select(*PAIR_KEY)
    assignments = crosswalk.select("customer_id", "entity_id")
    for side, other_side in (("left", "right"), ("right", "left")):
        side_assignments = assignments.toDF(f"{side}_id", f"{side}_entity")
        pairs = lookup_join(
            pairs, side_assignments, [f"{side}_id"], spread_by=f"{other_side}_id"
        )
    return pairs
