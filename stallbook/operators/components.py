"""Connected components of a graph given as an edge table.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). These steps shorten paths geometrically, never grow the edge list, and
need only a min aggregate per node, so no node's adjacency list is ever collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from stallbook.operators.joins import skew_aware_join
from stallbook.scratch import materialize


def connected_components(
    edges: DataFrame, group_cols: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Label each `node` with the minimum node id of its `component`, within each group.

    The minimum node itself has no row in the output.
    """
    endpoints = [
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    ]
    edges = materialize(
        edges.select(*group_cols, *endpoints).where("high != low").distinct()
    )
    while not _is_star_forest(edges, group_cols):
        edges = materialize(_small_star(_large_star(edges, group_cols), group_cols))
    return edges.withColumnsRenamed({"high": "node", "low": "component"})


def _find_min_neighbours(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return edges.groupBy(*group_cols, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Replace each edge's `low` endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = _find_min_neighbours(edges, group_cols).withColumnRenamed(
        "high", "low"
    )
    return skew_aware_join(edges, min_neighbours, [*group_cols, "low"]).select(
        *group_cols, "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    child_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_aware_join(
            edges,
            _find_min_neighbours(edges, group_cols),
            [*group_cols, "high"],
            "inner",
        )
        .select(*group_cols, child_node.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, group_cols: Sequence[str]) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot(list(group_cols), ["high", "low"], "end", "node")
    degrees = endpoints.groupBy(*group_cols, "node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("hangs")
    )
    return degrees.where("hangs AND degree > 1").isEmpty()
