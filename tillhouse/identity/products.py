"""Deduplication of product listings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.text import word_set
from tillhouse.operators.components import connected_components
from tillhouse.operators.linking import find_shared_values
from tillhouse.operators.similarity import find_similar_set_edges
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import IDENTITY, Warehouse

CANONICAL_PRODUCTS = "canonical_products"
BLOCKING_COLUMNS = ("brand_id", "category_id")
MIN_WORD_SIMILARITY = Fraction(3, 4)


def build_canonical_products(
    products: DataFrame, threshold: Fraction = MIN_WORD_SIMILARITY
) -> DataFrame:
    """Return each product with the canonical (minimum) id and size of its duplicate group.

    Listings with the same brand and category are linked if the Jaccard similarity of their name
    tokens is at least ``threshold``. Groups are the resulting connected components. Listings with
    identical token sets are deduplicated before comparison.
    """
    tokens = word_set("product_name").alias("items")
    listings = materialize(
        products.select(col("product_id").alias("id"), *BLOCKING_COLUMNS, tokens)
    )
    valid_listings = listings.dropna()
    exact_edges = find_shared_values(
        valid_listings, [*BLOCKING_COLUMNS, "items"], "id"
    ).select("id", "anchor_id")
    distinct_listings = valid_listings.groupBy(*BLOCKING_COLUMNS, "items").agg(
        F.min("id").alias("id")
    )
    edges = exact_edges.union(
        find_similar_set_edges(distinct_listings, BLOCKING_COLUMNS, threshold)
    )
    components = connected_components(listings.select("id"), edges)
    return components.toDF("product_id", "canonical_product_id", "group_size")


def publish_canonical_products(
    warehouse: Warehouse, products: DataFrame, run_id: str
) -> None:
    warehouse.rebuild(
        IDENTITY, CANONICAL_PRODUCTS, lambda: build_canonical_products(products), run_id
    )
