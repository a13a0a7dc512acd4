"""Connected components by alternating large-star and small-star steps.

Implements the algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
edges never grows, and a chain of n nodes converges in O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from ratoon.operators.joins import join_groups
from ratoon.operators.sizing import broadcast_if_small
from ratoon.workspace import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given as an edge list with two id columns.

    Returns ``node`` and ``component``, the minimum id in the node's component. The node with that minimum id is
    omitted, as are isolated nodes.
    """
    src, dst = edges.columns
    graph = edges.where(col(src) != col(dst)).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    graph = materialize(graph.distinct(), "graph_edges")
    while True:
        graph, metrics = materialize_with_metrics(
            _small_star(_large_star(graph)), "stars", moved=count_if("moved")
        )
        if not metrics["moved"]:
            return graph.select(
                col("high").alias("node"), col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return join_groups(
        edges, broadcast_if_small(min_neighbours), ["low"], "left"
    ).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_moved = col("low") != col("least")
    return (
        join_groups(edges, broadcast_if_small(min_neighbours), ["high"])
        .groupBy(
            when(is_moved, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
        )
        .agg(bool_or(is_moved | col("moved")).alias("moved"))
    )
