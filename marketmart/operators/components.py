"""Connected components by alternating star contraction (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, when

from marketmart.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    Input edges must have ``root < node``. A component's minimum node gets no output row. The
    iteration count grows with the logarithm of the node count, not with path length. Each iteration
    is materialized to truncate lineage, so losing an executor costs at most one iteration.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, root)")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Materialize one side so Spark can split skewed join partitions; window partitions can't split.
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("root")).alias("least")
    )
    return edges.join(materialize(min_neighbours), "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("root") > col("node")
    )
    return larger_neighbours.selectExpr("root AS node", "least AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    src_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    new_edges = _with_min_neighbour(edges).select(
        src_node.alias("node"), col("least").alias("root")
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    nodes = neighbours.agg(count("*").alias("n"), F.min("root").alias("least"))
    return nodes.filter((col("least") < col("node")) & (col("n") > 1)).isEmpty()
