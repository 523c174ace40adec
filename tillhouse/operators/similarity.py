"""Cluster sets by exact Jaccard similarity without an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    sort_array,
    struct,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.linking import find_edges_in_blocks
from tillhouse.storage.scratch import materialize


def find_similar_set_edges(
    sets: DataFrame, group_cols: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting all sets with Jaccard similarity >= ``threshold``.

    ``sets`` must have a unique ``id``, an ``items`` array without duplicates, and the
    ``group_cols`` on which both sets must match. The result may contain duplicate edges.

    With items sorted by ascending frequency, two similar sets must share an item in their prefixes
    (prefix filtering; Xiao, Wang, Lin and Yu, 2008). Only prefix items become blocking keys, so a
    frequent item does not put all of its sets in one block.
    """
    sorted_sets = materialize(_sort_items_by_frequency(sets, group_cols))

    def explode_prefix(min_overlap: Fraction) -> DataFrame:
        size = F.size("items")
        min_shared_items = ceil(
            size * min_overlap.numerator / min_overlap.denominator
        ).cast("int")
        prefix = F.slice("items", 1, size - min_shared_items + 1)
        return sorted_sets.withColumn(
            "item", explode(F.slice(prefix, col("lone") + 1, size))
        )

    # The smaller set of a pair must share a higher fraction of its items than the larger one.
    smaller = explode_prefix(2 * threshold / (1 + threshold))
    larger = explode_prefix(threshold)
    size_a = F.size("a.items")
    size_b = F.size("b.items")
    is_ordered = (size_a < size_b) | ((size_a == size_b) & (col("a.id") < col("b.id")))
    overlap = F.size(array_intersect("a.items", "b.items"))
    is_similar = (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )
    return find_edges_in_blocks(
        smaller, larger, [*group_cols, "item"], is_similar, is_ordered
    )


def _sort_items_by_frequency(sets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sort each set's items by ascending frequency, and count those unique to it as ``lone``."""
    members = sets.select("id", *group_cols, explode("items").alias("item"))
    frequencies = members.groupBy(*group_cols, "item").count()
    with_frequencies = lookup_join(
        members, frequencies, [*group_cols, "item"], spread_by="id"
    )
    sorted_items = sort_array(collect_list(struct("count", "item")))
    singleton_count = count_if(col("count") == 1)
    return with_frequencies.groupBy("id", *group_cols).agg(
        sorted_items["item"].alias("items"), singleton_count.alias("lone")
    )
