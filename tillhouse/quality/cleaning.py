"""Cleaned order-line fact table: validated lines with standardised values and nulls filled.

It is stored alongside the regular fact table, which preserves the original source values.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, isnull, lit, translate, trim, when

from tillhouse.operators.joins import lookup_join
from tillhouse.quality.validation import ACCEPTED, validate_order_lines
from tillhouse.schema import (
    BOOLEAN,
    ID,
    INT,
    MONEY,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    fields,
)
from tillhouse.sources.tables import Source
from tillhouse.storage.warehouse import QUALITY, SILVER, Warehouse

CLEANED_ORDER_ITEMS_TABLE = "cleaned_order_items"
STANDARDISED_COLUMNS = ("order_status", "channel", "payment_method")
CLEANED_ORDER_ITEMS_SCHEMA = fields(
    order_item_id=ID,
    order_id=ID,
    order_datetime=TIMESTAMP,
    order_status=TEXT,
    channel=TEXT,
    payment_method=TEXT,
    customer_id=ID,
    customer_kind=TEXT,
    billing_address_id=ID,
    variant_id=ID,
    qty=INT,
    line_total=MONEY,
    standardised=BOOLEAN,
    billing_filled=BOOLEAN,
)


def clean_order_lines(warehouse: Warehouse, source: Source, run_id: str) -> None:
    """Validate the source order lines and rebuild the cleaned fact table from the accepted ones."""

    def build() -> DataFrame:
        accepted_df = warehouse.read(QUALITY, ACCEPTED)
        return build_cleaned_lines(
            accepted_df, source.read("shop_orders"), source.read("customers")
        )

    validate_order_lines(warehouse, source, run_id)
    warehouse.rebuild(SILVER, CLEANED_ORDER_ITEMS_TABLE, build, run_id)


def build_cleaned_lines(
    lines_df: DataFrame, orders_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Join order lines to their cleaned order headers and flag what cleaning changed.

    A null billing address defaults to the shipping address. ``customer_kind`` is 'guest' if the
    customer ID is null, 'unknown' if it matches no customer, and 'known' otherwise.
    """
    known_customers_df = customers_df.select(
        "customer_id", lit("known").alias("customer_kind")
    )
    fallback_kind = when(isnull("customer_id"), "guest").otherwise("unknown")
    headers_df = lookup_join(
        orders_df, known_customers_df, ["customer_id"], "left", spread_by="order_id"
    ).withColumns(
        {
            **{name: standardised(name) for name in STANDARDISED_COLUMNS},
            "standardised": array(*map(standardised, STANDARDISED_COLUMNS))
            != array(*STANDARDISED_COLUMNS),
            "customer_kind": coalesce("customer_kind", fallback_kind),
            "billing_address_id": coalesce("billing_address_id", "shipping_address_id"),
            "billing_filled": isnull("billing_address_id"),
        }
    )
    joined_df = lookup_join(
        lines_df, headers_df, ["order_id"], spread_by="order_item_id"
    )
    return conform_to_schema(joined_df, CLEANED_ORDER_ITEMS_SCHEMA)


def standardised(column: str) -> Column:
    """Trim spaces and uppercase ASCII letters; map null, empty and 'NULL' values to 'UNKNOWN'."""
    normalised = translate(trim(column), ascii_lowercase, ascii_uppercase)
    return when(~normalised.isin("", "NULL"), normalised).otherwise("UNKNOWN")
