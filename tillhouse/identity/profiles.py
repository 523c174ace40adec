"""Account profile standardisation and exact matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from tillhouse.functions import text
from tillhouse.operators.linking import find_shared_values
from tillhouse.silver.dimensions import dim_customer
from tillhouse.sources.tables import Source
from tillhouse.storage.scratch import materialize


def standardise(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build one cleaned profile per account with its default address. Invalid values become null."""
    return dim_customer(customers, addresses).select(
        "customer_id",
        "created_at",
        text.clean_text("first_name").alias("first_norm"),
        text.clean_text("last_name").alias("last_norm"),
        text.clean_email("email").alias("email_norm"),
        text.clean_pan("pan").alias("pan_norm"),
        text.clean_phone("phone").alias("phone_norm"),
        text.clean_address("default_line1").alias("address_norm"),
        text.clean_pincode("default_pincode").alias("pincode"),
    )


def load_profiles(source: Source) -> DataFrame:
    return standardise(source.read("customers"), source.read("customer_addresses"))


def materialise_profiles(source: Source) -> DataFrame:
    """Load and materialise profiles to avoid recomputing them on each matching pass."""
    return materialize(load_profiles(source))


def identifier_rules() -> dict[str, Column]:
    """Return the columns that uniquely identify a person, keyed by rule name."""
    return {"email": col("email_norm"), "pan": col("pan_norm")}


def composite_key(*fields: Column | str) -> Column:
    """Build a '|'-delimited key that is null if any field is null. Cleaned fields never contain '|'."""
    return concat(*(part for field in fields for part in (field, lit("|"))))


def explode_rule_values(profiles: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Unpivot profiles to one row per account and ``rule`` with a non-null ``value``."""
    rule_values = profiles.withColumns(dict(rules)).unpivot(
        "customer_id", list(rules), "rule", "value"
    )
    return rule_values.where(col("value").isNotNull())


def find_exact_matches(
    profiles: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Find accounts that share a value under each rule, with their group's minimum id and size."""
    rule_values = explode_rule_values(profiles, rules or identifier_rules())
    matches = find_shared_values(rule_values, ["rule", "value"], "customer_id")
    return matches.select("customer_id", "rule", "anchor_id", "group_size")
