"""Incremental maintenance of the account-to-entity crosswalk.

The crosswalk includes each account's profile, and a separate table stores matching spelling pairs.
These pairs remain valid when accounts change, so each extract only compares its own accounts with
others, and the affected entities are reclustered without further comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
)

from tillhouse.identity.entities import exact_match_rules, build_exact_match_links
from tillhouse.identity.likeness import (
    meets_score_threshold,
    build_segments,
    spelling_key,
    get_distinct_spellings,
)
from tillhouse.identity.profiles import standardise, explode_rule_values
from tillhouse.incremental.updates import Increment
from tillhouse.operators.compare import union_all
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import block_join, lookup_join, semi_join, filter_by_keys
from tillhouse.operators.segments import SEGMENT_COLUMNS
from tillhouse.sources.extracts import EXTRACT_NO_COLUMN
from tillhouse.storage import merge
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.table import Layout
from tillhouse.storage.warehouse import IDENTITY, Warehouse, add_audit_columns

LIVE_CROSSWALK = "live_crosswalk"
SPELLING_LINKS = "spelling_links"
CHANGE_LOG = "entity_changes"
INPUT_TABLES = ("customers", "customer_addresses")
ACCOUNT_SORTED_LAYOUT = Layout(sort_by=("customer_id",))


def initialise_crosswalk(
    warehouse: Warehouse, profiles: DataFrame, run_id: str
) -> None:
    """Resolve all accounts and store the initial state for ``update_crosswalk``."""
    warehouse.rebuild(
        IDENTITY,
        SPELLING_LINKS,
        lambda: _find_spelling_links(profiles, profiles),
        run_id,
    )
    links = warehouse.read(IDENTITY, SPELLING_LINKS)
    warehouse.rebuild(
        IDENTITY,
        LIVE_CROSSWALK,
        lambda: _cluster_profiles(profiles, links),
        run_id,
        ACCOUNT_SORTED_LAYOUT,
    )


def update_crosswalk(
    warehouse: Warehouse, increment: Increment, extract_no: int, run_id: str
) -> None:
    """Extend, merge or split the entities affected by an extract, and log assignment changes.

    The update is idempotent because the crosswalk is committed last and atomically. A retry before
    the commit repeats the same work, and a rerun after it finds no changed accounts.
    """
    with warehouse.log.run(IDENTITY, LIVE_CROSSWALK, run_id) as run, scratch_scope():
        crosswalk = warehouse.read(IDENTITY, LIVE_CROSSWALK)
        profiles = crosswalk.drop("entity_id", "entity_size")
        customer_ids = increment.touched("customer_id", *INPUT_TABLES)
        incoming = standardise(
            *(
                increment.after.read_matching(name, customer_ids)
                for name in INPUT_TABLES
            )
        )
        changed = materialize(
            incoming.subtract(
                filter_by_keys(profiles, customer_ids, spread_by="customer_id")
            )
        )

        def upsert_changed_profiles(accounts: DataFrame) -> DataFrame:
            unchanged = accounts.join(changed, "customer_id", "left_anti")
            return materialize(changed.union(unchanged.select(*changed.columns)))

        phones = changed.select("phone_norm").distinct()
        candidates = upsert_changed_profiles(
            semi_join(profiles, phones, spread_by="customer_id")
        )
        new_links = materialize(_find_spelling_links(changed, candidates))
        _insert_missing(warehouse, SPELLING_LINKS, new_links, new_links.columns, run_id)

        affected_entities = _find_affected_entities(crosswalk, changed, new_links)
        before = materialize(
            semi_join(crosswalk, affected_entities, spread_by="customer_id")
        )
        after = _cluster_profiles(
            upsert_changed_profiles(before), warehouse.read(IDENTITY, SPELLING_LINKS)
        )
        table = warehouse.table(IDENTITY, LIVE_CROSSWALK)
        staged = table.stage(add_audit_columns(after, run_id), ACCOUNT_SORTED_LAYOUT)
        changes = _classify_entity_changes(before, table.scan(staged)).select(
            lit(extract_no).alias(EXTRACT_NO_COLUMN), "*"
        )
        _insert_missing(
            warehouse, CHANGE_LOG, changes, [EXTRACT_NO_COLUMN, "customer_id"], run_id
        )
        run.table_rows = merge.upsert(table, staged, ["customer_id"]).rows
        run.rows_written = staged.rows


def _find_spelling_links(changed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return matching spelling pairs in ``profiles`` that involve a ``changed`` account."""
    fresh_spellings = changed.select(
        spelling_key().alias("spelling"), lit(True).alias("fresh")
    ).distinct()
    spellings = get_distinct_spellings(profiles).withColumn("spelling", spelling_key())
    spellings = materialize(
        spellings.join(fresh_spellings, "spelling", "left").fillna({"fresh": False})
    )
    index_segments, probe_segments = build_segments(spellings)
    # Old spellings probe only fresh ones; fresh spellings probe both.
    target_flags = array_distinct(array(lit(True), ~col("fresh")))
    probe_segments = probe_segments.withColumn("fresh", explode(target_flags))
    pairs = block_join(
        index_segments,
        probe_segments,
        ["phone_norm", "fresh", "field", *SEGMENT_COLUMNS],
        "id",
    )
    spelling_columns = ("a.spelling", "b.spelling")
    return (
        pairs.where((col("a.id") != col("b.id")) & meets_score_threshold())
        .select(
            least(*spelling_columns).alias("left_spelling"),
            greatest(*spelling_columns).alias("right_spelling"),
        )
        .distinct()
    )


def _find_affected_entities(
    crosswalk: DataFrame, changed: DataFrame, new_links: DataFrame
) -> DataFrame:
    """Return the entities that contained a changed account or are now linked to one."""
    spelling_values = new_links.select(lit("phone"), explode(array(*new_links.columns)))
    match_keys = (
        explode_rule_values(changed, exact_match_rules())
        .select("rule", "value")
        .union(spelling_values)
    )
    stored_values = explode_rule_values(crosswalk, exact_match_rules())
    linked = semi_join(
        stored_values, materialize(match_keys.distinct()), spread_by="customer_id"
    )
    accounts = union_all(df.select("customer_id") for df in (linked, changed))
    entities = crosswalk.join(accounts, "customer_id", "left_semi").select("entity_id")
    return materialize(entities.distinct())


def _cluster_profiles(profiles: DataFrame, spelling_links: DataFrame) -> DataFrame:
    """Assign profiles to entities. A stored link applies only while both spellings are in use."""
    anchors = profiles.groupBy(spelling_key()).agg(F.min("customer_id"))
    for side, other_side in (("left", "right"), ("right", "left")):
        side_anchors = anchors.toDF(f"{side}_spelling", f"{side}_id")
        spelling_links = lookup_join(
            spelling_links,
            side_anchors,
            [f"{side}_spelling"],
            spread_by=f"{other_side}_spelling",
        )
    links = build_exact_match_links(profiles).union(
        spelling_links.select("left_id", "right_id")
    )
    entities = connected_components(profiles.select("customer_id"), links)
    return profiles.join(
        entities.toDF("customer_id", "entity_id", "entity_size"), "customer_id"
    )


def _classify_entity_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label reassigned accounts 'moved', and new ones 'joined' (with old accounts) or 'created'."""
    old_assignments = before.selectExpr("customer_id", "entity_id AS old_entity_id")
    assignments = after.join(old_assignments, "customer_id", "left")
    entity_flags = assignments.groupBy("entity_id").agg(
        (count("old_entity_id") > 0).alias("has_old")
    )
    changed = assignments.where("old_entity_id IS DISTINCT FROM entity_id")
    change_expr = (
        "nvl2(old_entity_id, 'moved', if(has_old, 'joined', 'created')) AS change"
    )
    return lookup_join(
        changed, entity_flags, ["entity_id"], spread_by="customer_id"
    ).selectExpr(
        "customer_id", "old_entity_id", "entity_id", "entity_size", change_expr
    )


def _insert_missing(
    warehouse: Warehouse, name: str, df: DataFrame, key_columns: list[str], run_id: str
) -> None:
    table = warehouse.table(IDENTITY, name)
    merge.insert_missing(table, table.stage(add_audit_columns(df, run_id)), key_columns)
