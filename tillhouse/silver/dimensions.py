"""Dimension tables (SCD Type 1). A rebuild overwrites every attribute and keeps no history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from tillhouse.operators.joins import is_effective_on, lookup_join
from tillhouse.operators.picking import first_per_key, last_per_key
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.schema import (
    BOOLEAN,
    ID,
    MONEY,
    ROUNDED_RATE,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    fields,
)

DIM_CUSTOMER_ADDRESS = fields(
    address_id=ID,
    customer_id=ID,
    address_type=TEXT,
    line1=TEXT,
    line2=TEXT,
    city_id=ID,
    pincode=TEXT,
    is_default=BOOLEAN,
    created_at=TIMESTAMP,
)
DIM_CUSTOMER = fields(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    full_name=TEXT,
    email=TEXT,
    phone=TEXT,
    pan=TEXT,
    gstin=TEXT,
    created_at=TIMESTAMP,
    default_address_id=ID,
    default_line1=TEXT,
    default_line2=TEXT,
    default_city_id=ID,
    default_pincode=TEXT,
)
DIM_PRODUCT = fields(
    variant_id=ID,
    product_id=ID,
    product_name=TEXT,
    description=TEXT,
    category_id=ID,
    category_name=TEXT,
    brand_id=ID,
    brand_name=TEXT,
    hsn_code=TEXT,
    gst_rate=ROUNDED_RATE,
    sku=TEXT,
    mrp=MONEY,
    selling_price=MONEY,
    product_is_active=BOOLEAN,
    variant_is_active=BOOLEAN,
    product_created_at=TIMESTAMP,
    variant_created_at=TIMESTAMP,
)
DIM_VARIANT_ATTRIBUTE = fields(
    variant_id=ID,
    attribute_id=ID,
    attribute_name=TEXT,
    attribute_value_id=ID,
    value_text=TEXT,
)


def dim_customer_address(addresses: DataFrame) -> DataFrame:
    """Return all current and past customer addresses."""
    return conform_to_schema(addresses, DIM_CUSTOMER_ADDRESS)


def dim_customer(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per customer with their default address, breaking ties by lowest address ID."""
    default_addresses = addresses.where(col("is_default").cast("boolean")).selectExpr(
        "customer_id",
        "address_id AS default_address_id",
        "line1 AS default_line1",
        "line2 AS default_line2",
        "city_id AS default_city_id",
        "pincode AS default_pincode",
    )
    deduped_addresses = first_per_key(
        default_addresses, ["customer_id"], "default_address_id"
    )
    with_full_name = customers.withColumn(
        "full_name", concat("first_name", lit(" "), "last_name")
    )
    return conform_to_schema(
        with_full_name.join(deduped_addresses, "customer_id", "left"), DIM_CUSTOMER
    )


def dim_product(
    variants: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    brands: DataFrame,
    tax_profiles: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per variant (the pricing grain) with the tax profile effective on ``as_of``."""
    effective_profiles = tax_profiles.where(is_effective_on(lit(as_of))).drop(
        "effective_to"
    )
    latest_profiles = last_per_key(
        effective_profiles, ["product_id"], "effective_from", "gst_rate", "hsn_code"
    )
    enriched_products = (
        _prefix_shared_columns(products, "product")
        .join(
            alias_code_list(categories, "category_id", "category_name"),
            "category_id",
            "left",
        )
        .join(alias_code_list(brands, "brand_id", "brand_name"), "brand_id", "left")
        .join(latest_profiles, "product_id", "left")
    )
    joined = lookup_join(
        _prefix_shared_columns(variants, "variant"),
        enriched_products,
        ["product_id"],
        spread_by="variant_id",
    )
    return conform_to_schema(joined, DIM_PRODUCT)


def dim_variant_attribute(
    assignments: DataFrame, attributes: DataFrame, values: DataFrame
) -> DataFrame:
    """Return one row per variant and attribute, so new attributes need no schema change."""
    attribute_lookup = alias_code_list(attributes, "attribute_id", "attribute_name")
    value_lookup = alias_code_list(values, "attribute_value_id", "value_text")
    joined = assignments.join(attribute_lookup, "attribute_id").join(
        value_lookup, "attribute_value_id"
    )
    return conform_to_schema(joined, DIM_VARIANT_ATTRIBUTE)


def dim_geography(cities: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per city with its state name, which is null if unknown."""
    renamed_cities = cities.selectExpr(
        "code_id AS city_id", "label AS city_name", "parent_id AS state_id"
    )
    with_states = renamed_cities.join(
        alias_code_list(states, "state_id", "state_name"), "state_id", "left"
    )
    return with_states.select("city_id", "city_name", "state_name")


def alias_code_list(code_list: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Rename a code list's ID and label columns for joining, and broadcast it if small."""
    return broadcast_if_small(
        code_list.select("code_id", "label").toDF(id_col, label_col)
    )


def _prefix_shared_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix the columns shared by products and variants to avoid ambiguity after the join."""
    shared_cols = ("is_active", "created_at")
    return df.withColumnsRenamed({name: f"{prefix}_{name}" for name in shared_cols})
