"""Connected components: group ids that are linked directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member id) and component ``size``.

    ``nodes`` has one column of unique ids, and ``edges`` has two columns of endpoint ids.
    """
    labels = compute_component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    memberships = lookup_join(labels, components, ["label"], spread_by="node")
    return (
        nodes.toDF("node")
        .join(memberships, "node", "left")
        .select(
            "node",
            coalesce("component", "node").alias("component"),
            coalesce("size", lit(1)).alias("size"),
        )
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with a ``label``, an arbitrary node in its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to a nearby representative, shrinking the graph by a constant factor, so even long chains
    converge quickly. Iteration continues until no edges remain, regardless of graph size.
    """
    edges = materialize(_normalise_edges(edges.toDF("a", "b")))
    mappings = []
    while not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, seed=len(mappings))
        )
        edges = materialize(_contract_edges(edges, representatives))
        mappings.append(representatives)

    labels = (mappings.pop() if mappings else edges).toDF("node", "label")
    for representatives in reversed(mappings):
        representative_labels = labels.withColumnRenamed("node", "leader")
        resolved = lookup_join(
            representatives, representative_labels, ["leader"], "left", spread_by="node"
        )
        labels = resolved.select("node", coalesce("label", "leader").alias("label"))
    return materialize(labels) if mappings else labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where("a < b").distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's representative by taking two hops to the lowest-ranked neighbour.

    A node counts as its own neighbour, and the ranking changes every iteration. The first ranks by
    id, which immediately collapses the many components whose nodes all link to their smallest id.
    """

    def rank(column: str):
        return xxhash64(lit(seed), column) if seed else col(column)

    min_endpoint = when(rank("a") <= rank("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    parents = candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("via")
    )
    return lookup_join(
        parents, parents.toDF("via", "leader"), ["via"], spread_by="node"
    ).drop("via")


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    a_mapped = lookup_join(
        edges, representatives.toDF("a", "leader_a"), ["a"], spread_by="b"
    )
    both_mapped = lookup_join(
        a_mapped, representatives.toDF("b", "leader_b"), ["b"], spread_by="a"
    )
    return _normalise_edges(both_mapped.select("leader_a", "leader_b").toDF("a", "b"))
