"""Distributed connected components for graphs of any size.

Implements the alternating large-star and small-star algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, and the number of edges never increases.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.operators.keys import aggregate_by_key
from playtrace.session import materialize, create_scratch_folder


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable from it, including itself.

    Edges have endpoints ``low`` and ``high``, with ``low < high``. Each ``group_cols`` group is a
    separate graph. The neighbours of a high-degree node are never collected; each step is an
    aggregation and a join, which Spark can split across tasks.
    """
    edges = edges.select(*group_cols, "low", "high")
    previous_folder = None
    while not _is_star_forest(edges, group_cols):
        folder = create_scratch_folder(edges.sparkSession, "components")
        edges = materialize(
            _small_star(_large_star(edges, group_cols), group_cols), folder
        )
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    node = F.explode(F.array("low", "high"))
    return edges.select(
        *group_cols, node.alias("node"), F.col("low").alias("component")
    ).distinct()


def _min_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return aggregate_by_key(edges, [*group_cols, "high"], lowest=F.min("low"))


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, group_cols).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, [*group_cols, "low"], "left").select(
        *group_cols, F.coalesce("lowest", "low").alias("low"), "high"
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(_min_neighbours(edges, group_cols), [*group_cols, "high"])
        .select(*group_cols, F.col("lowest").alias("low"), new_high.alias("high"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check for convergence: every node that has a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        *group_cols, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*group_cols, "node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
