"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
polylogarithmic number of iterations regardless of graph diameter, and the edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundcast.operators.lookup import join_lookup
from roundcast.sources.scratch import checkpoint

_NODE_BYTES = 32


def _with_min_neighbour(
    edges: DataFrame, max_nodes: int
) -> tuple[DataFrame, DataFrame]:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least")
    )
    return (
        join_lookup(edges, min_neighbours, ["node"], max_nodes * _NODE_BYTES),
        min_neighbours,
    )


def _contract_edges(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Run one large-star/small-star iteration on edges directed from higher to lower node ID."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    edges_with_min, _ = _with_min_neighbour(symmetric_edges, max_nodes)
    large_star = (
        edges_with_min.filter(F.col("neighbour") > F.col("node"))
        .select(F.col("neighbour").alias("node"), F.col("least").alias("neighbour"))
        .distinct()
    )
    star_edges, min_neighbours = _with_min_neighbour(large_star, max_nodes)
    relinked = star_edges.filter(F.col("neighbour") != F.col("least")).select(
        "neighbour", "least"
    )
    return min_neighbours.union(relinked).toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.select("node", F.lit(1).alias("outgoing")).union(
        edges.select("neighbour", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("outgoing").alias("outgoing"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("outgoing") == 1) & (F.col("n") > 1)).isEmpty()


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, the lowest node ID it reaches."""
    edges = checkpoint(
        df.filter(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("neighbour"),
        )
    )
    max_nodes = 2 * edges.count()
    while not _is_star_forest(edges):
        edges = checkpoint(_contract_edges(edges, max_nodes))
    roots = edges.select("neighbour").distinct().select("neighbour", "neighbour")
    return edges.union(roots).toDF("node", "component")
