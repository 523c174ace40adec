"""Build enough edges to cluster similar rows without enumerating every similar pair."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    xxhash64,
)

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import (
    block_join,
    lookup_join,
    semi_join,
    pack_into_struct,
)
from tillhouse.storage.scratch import materialize

LARGE_BLOCK_ROWS = 200
PIVOTS_PER_BLOCK = 24


def find_shared_values(
    df: DataFrame, value_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return rows with duplicate ``value_cols``, along with each group's minimum id and size.

    Linking each row to its ``anchor_id`` connects a group of n rows with n edges, not n squared.
    """
    groups = df.groupBy(*value_cols).agg(
        F.min(id_col).alias("anchor_id"), count("*").alias("group_size")
    )
    return lookup_join(df, groups.where("group_size > 1"), value_cols, spread_by=id_col)


def find_edges_in_blocks(
    left: DataFrame,
    right: DataFrame,
    block_cols: Sequence[str],
    is_match: Column,
    is_ordered: Column,
) -> DataFrame:
    """Return edges (``a``, ``b``) giving the same clusters as all matching pairs within blocks.

    Both sides need an ``id`` column, and ``left`` must be ``right`` or a subset of it. The
    predicates access a pair through the structs ``a`` and ``b``. ``is_match`` must be symmetric,
    and ``is_ordered`` must hold for exactly one of a pair's two orderings.

    A large block is often a single cluster of near-duplicates. Its rows are therefore compared
    with a few pivots first, and comparisons within the largest resulting cluster are skipped
    (Sutton, Ben-Nun and Barak, 2018). All other pairs are still compared, so the clusters are
    exact. Small blocks follow the same code path, without pivots.
    """
    # Callers replicate each row per block, which Spark's size estimates ignore, so the rows are
    # materialized and never broadcast.
    df = materialize(right)
    groups = _cluster_by_pivots(df, block_cols, is_match)
    assigned = _assign_groups(df, block_cols, groups)
    left = (
        assigned
        if left is right
        else assigned.join(left.hint("merge"), [*block_cols, "id"], "left_semi")
    )
    # On the right, rows in the largest cluster (``settled``) join only to rows outside it;
    # the remaining rows join to both kinds.
    join_flags = array_distinct(array(lit(False), ~col("settled")))
    right = assigned.withColumn("settled", explode(join_flags))
    pairs = block_join(left, right, [*block_cols, "settled"], "id")
    cross_group_pairs = pairs.where(
        is_ordered & (col("a.group") != col("b.group")) & is_match
    )
    return _pairs_to_edges(cross_group_pairs, "group").union(groups)


def _cluster_by_pivots(
    df: DataFrame, block_cols: Sequence[str], is_match: Column
) -> DataFrame:
    """Return the ``id`` and provisional ``group`` of every row in a large block."""
    large_blocks = (
        df.groupBy(*block_cols)
        .count()
        .where(col("count") > LARGE_BLOCK_ROWS)
        .drop("count")
    )
    members = materialize(semi_join(df, large_blocks, spread_by="id"))
    rank = row_number().over(
        Window.partitionBy(*block_cols).orderBy(xxhash64("id"), "id")
    )
    pivot_rows = members.withColumn("_rank", rank).where(
        col("_rank") <= PIVOTS_PER_BLOCK
    )
    pivots = (
        pack_into_struct(pivot_rows, block_cols, "b")
        .groupBy(*block_cols)
        .agg(collect_list("b").alias("pivots"))
    )
    with_pivots = lookup_join(
        pack_into_struct(members, block_cols, "a"),
        materialize(pivots),
        block_cols,
        spread_by="a.id",
    )
    pairs = with_pivots.select("a", explode("pivots").alias("b"))
    ids = members.select("id").distinct()
    groups = connected_components(ids, _pairs_to_edges(pairs.where(is_match), "id"))
    return materialize(groups.select("node", "component").toDF("id", "group"))


def _assign_groups(
    df: DataFrame, block_cols: Sequence[str], groups: DataFrame
) -> DataFrame:
    """Add each row's ``group``, and a ``settled`` flag marking the largest group in its block."""
    with_groups = df.join(groups, "id", "left")
    group_sizes = (
        with_groups.dropna(subset="group").groupBy(*block_cols, "group").count()
    )
    largest_groups = group_sizes.groupBy(*block_cols).agg(
        max_by("group", struct("count", "group")).alias("_top")
    )
    assigned = lookup_join(
        with_groups, largest_groups, block_cols, "left", spread_by="id"
    ).withColumns(
        {
            "settled": coalesce(col("group") == col("_top"), lit(False)),
            "group": coalesce("group", "id"),
        }
    )
    return materialize(assigned.drop("_top"))


def _pairs_to_edges(pairs: DataFrame, column: str) -> DataFrame:
    return pairs.select(col(f"a.{column}").alias("a"), col(f"b.{column}").alias("b"))
