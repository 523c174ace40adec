"""Resolve accounts into entities and build the crosswalk, golden records and customer view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, max_by, struct, when

from tillhouse.functions.measures import sum_money, total
from tillhouse.identity.likeness import (
    build_fuzzy_match_links,
    spelling_key,
    get_distinct_spellings,
)
from tillhouse.identity.pairs import TEXT_FIELDS
from tillhouse.identity.profiles import (
    find_exact_matches,
    identifier_rules,
    composite_key,
)
from tillhouse.operators.components import connected_components
from tillhouse.storage.warehouse import IDENTITY, Warehouse

CROSSWALK = "account_crosswalk"
GOLDEN_RECORDS = "golden_records"


def resolve_entities(profiles_df: DataFrame) -> DataFrame:
    """Return each account's ``entity_id`` (lowest ID in its connected component) and entity size.

    Accounts are linked if they share an identifier or form a candidate pair that scores as a match.
    """
    links_df = build_exact_match_links(profiles_df).union(
        build_fuzzy_match_links(get_distinct_spellings(profiles_df))
    )
    entities_df = connected_components(profiles_df.select("customer_id"), links_df)
    return entities_df.toDF("customer_id", "entity_id", "entity_size")


def golden_records(profiles_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Build one record per entity, taking each attribute from the latest account that has it.

    The first name uses the longest value instead, so that an initial never replaces a full name.
    Address and postal code come from the same account to keep them consistent.
    """
    recency_cols = ("created_at", "customer_id")

    def get_latest_value(
        column: str, required_col: str | None = None, priority_cols: tuple = ()
    ) -> Column:
        sort_key = when(
            col(required_col or column).isNotNull(),
            struct(*priority_cols, *recency_cols),
        )
        return max_by(column, sort_key)

    return (
        profiles_df.join(crosswalk_df, "customer_id")
        .groupBy("entity_id")
        .agg(
            count("*").alias("accounts"),
            F.min("created_at").alias("first_seen"),
            get_latest_value("first_norm", priority_cols=(length("first_norm"),)).alias(
                "first_name"
            ),
            get_latest_value("last_norm").alias("last_name"),
            get_latest_value("email_norm").alias("email"),
            get_latest_value("phone_norm").alias("phone"),
            get_latest_value("pan_norm").alias("pan"),
            get_latest_value("address_norm").alias("address"),
            get_latest_value("pincode", required_col="address_norm").alias("pincode"),
            get_latest_value("customer_id", required_col="address_norm").alias(
                "address_source_id"
            ),
        )
    )


def build_single_customer_view(
    crosswalk_df: DataFrame, customer_summary_df: DataFrame
) -> DataFrame:
    """Roll up account summaries into lifetime orders and revenue per entity."""
    return (
        crosswalk_df.join(customer_summary_df, "customer_id", "left")
        .groupBy("entity_id")
        .agg(
            count("*").alias("accounts"),
            count_if(col("total_orders") > 0).alias("buying_accounts"),
            total("total_orders").alias("total_orders"),
            sum_money("net_revenue").alias("net_revenue"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def publish_crosswalk(
    warehouse: Warehouse, profiles_df: DataFrame, run_id: str
) -> DataFrame:
    """Resolve entities and write the account-to-entity crosswalk. Accounts are not modified."""
    warehouse.rebuild(
        IDENTITY, CROSSWALK, lambda: resolve_entities(profiles_df), run_id
    )
    return warehouse.read(IDENTITY, CROSSWALK)


def publish_golden_records(
    warehouse: Warehouse, profiles_df: DataFrame, run_id: str
) -> DataFrame:
    """Write the crosswalk, then write and return the golden records."""
    crosswalk_df = publish_crosswalk(warehouse, profiles_df, run_id)
    warehouse.rebuild(
        IDENTITY,
        GOLDEN_RECORDS,
        lambda: golden_records(profiles_df, crosswalk_df),
        run_id,
    )
    return warehouse.read(IDENTITY, GOLDEN_RECORDS)


def exact_match_rules() -> dict[str, Column]:
    """Return the match key for each rule name. Accounts that share a key are linked.

    Without a matching phone, a pair needs full points on every other field, so text fields must be
    identical to match within an area. Duplicates that share a phone match even without a last name.
    """
    return {
        **identifier_rules(),
        "area": composite_key("pincode", *TEXT_FIELDS),
        "phone": spelling_key(),
    }


def build_exact_match_links(profiles_df: DataFrame) -> DataFrame:
    """Link accounts that share a match key, avoiding pairwise comparison at any group size."""
    return find_exact_matches(profiles_df, exact_match_rules()).select(
        "customer_id", "anchor_id"
    )
