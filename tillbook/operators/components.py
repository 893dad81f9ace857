"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillbook.operators.lookup import LookupTable
from tillbook.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with a representative node of its ``component``.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018). Every node is merged into the
    node with the lowest hash within two hops, which removes a constant fraction of the nodes for
    any graph shape. A chain of n nodes takes about log n iterations, a star takes one, and each
    iteration processes less data than the last.
    """
    return _contract_graph(materialize_as_table(edges), depth=0)


def _contract_graph(edges: DataFrame, depth: int) -> DataFrame:
    leaders = LookupTable(_find_leaders(edges, seed=depth), "node")
    remaining_edges = materialize_as_table(_contract_edges(leaders, edges))
    if remaining_edges.isEmpty():
        return leaders.rows
    merged_labels = LookupTable(
        _contract_graph(remaining_edges, depth + 1).toDF("component", "merged"),
        "component",
    )
    return merged_labels.attach(leaders.rows).select(
        "node", coalesce("merged", "component").alias("component")
    )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the lowest hash within two hops."""
    min_hash_node = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    symmetric_edges = edges.toDF("origin", "node").union(edges.select("b", "a"))
    one_hop = symmetric_edges.select(
        "node", explode(array("node", "origin")).alias("component")
    )
    two_hop = LookupTable(one_hop.groupBy("node").agg(min_hash_node), "node").match(
        symmetric_edges
    )
    return two_hop.groupBy(col("origin").alias("node")).agg(min_hash_node)


def _contract_edges(leaders: LookupTable, edges: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    source_relabeled = leaders.match(edges.toDF("node", "other")).select(
        "other", "component"
    )
    relabeled = leaders.match(source_relabeled.toDF("node", "first")).filter(
        "first != component"
    )
    return relabeled.select(
        least("first", "component").alias("a"),
        greatest("first", "component").alias("b"),
    ).distinct()
