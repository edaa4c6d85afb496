"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from the larger `node` to the smaller `parent`. Each step aggregates to find each node's minimum neighbour
and joins it back to the edges, so no task has to hold the entire neighbourhood of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulcast.session import materialize


def _min_parent_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the `smallest` parent of every node that has one, with the node column renamed to `join_key`.

    Without the rebalance, a join would reuse this aggregation's partitioning and could not split skewed partitions.
    """
    return (
        edges.groupBy("node")
        .agg(F.min("parent"))
        .toDF(join_key, "smallest")
        .hint("rebalance")
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_parent_per_node(edges, "parent"), "parent", "left")
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parent_per_node(edges, "node"), "node")
    return joined.select(
        node.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("edges") > 1)).count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `node` and `component` (the minimum reachable node) for every node that can reach a smaller one.

    `pairs` has two id columns. Ordering, duplicates, self-loops and nulls do not affect the result.
    """
    left, right = map(F.col, pairs.columns)
    edges = (
        pairs.filter(left != right)
        .select(F.greatest(left, right), F.least(left, right))
        .toDF("node", "parent")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(small_star(large_star(edges)), replacing=edges)
    return edges.toDF("node", "component")
