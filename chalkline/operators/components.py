"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.operators.joins import adaptive_skew_join
from chalkline.storage import set_down


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return set_down(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each ``node`` a provisional ``component``: the node with the lowest hash among itself and its neighbours.

    This only halves the leaves of a hub, so on odd iterations a node of degree 1 is assigned to its neighbour instead.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col)

    leader = F.min_by(
        F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(F.col("b")),
        F.least(hash_node("a"), hash_node("b")),
    )
    if iteration % 2:
        leader = F.when(F.count("*") == 1, F.min("b")).otherwise(leader)
    symmetric_edges = edges.union(edges.select("b", "a"))
    return set_down(
        symmetric_edges.groupBy(F.col("a").alias("node")).agg(leader.alias("component"))
    )


def relabel_nodes(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their component IDs. Unmatched nodes keep their own ID."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("_component")
    )
    return (
        adaptive_skew_join(rows, labels, [column])
        .withColumn(column, F.coalesce("_component", column))
        .select(*rows.columns)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked ``node`` of the numeric edge list ``(a, b)`` with its ``component``, the ID of a member node.

    Each iteration contracts every node into a leader among its neighbours and drops the resulting self-loops.
    The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of
    iterations. Converged components add no further work, and a hub's neighbours are never collected in one task.
    """
    edges = _deduplicate_edges(edges)
    leader_mappings: list[DataFrame] = []
    while not edges.isEmpty():
        leader_mappings.append(_choose_leaders(edges, len(leader_mappings)))
        # Use a sort-merge join: the mapping has one row per node, and broadcasts would accumulate across iterations.
        leaders = leader_mappings[-1].hint("merge")
        edges = _deduplicate_edges(
            relabel_nodes(relabel_nodes(edges, "a", leaders), "b", leaders)
        )

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(leader_mappings):
        components = relabel_nodes(mapping, "component", components.hint("merge"))
    return components
