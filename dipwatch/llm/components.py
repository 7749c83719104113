"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dipwatch.llm.tables import Workspace, aggregate_for_skew_join


def connected_components(workspace: Workspace, input_edges: DataFrame) -> DataFrame:
    """Given edges between ``a`` and ``b``, assign each ``node`` the smallest node in its component as ``parent``.

    Root nodes are omitted from the output. Adjacency lists are never collected: each step is a min aggregation and a
    join, so node degree is not limited.
    """
    directed = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = workspace.save(directed.where("node != parent").distinct())
    while not _is_star_forest(edges):
        large_star_edges = workspace.save(_large_star(edges))
        workspace.discard(edges)
        edges = workspace.save(_small_star(large_star_edges))
        workspace.discard(large_star_edges)
    return edges


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    joined = edges.join(
        _min_parent_per_node(edges).withColumnRenamed("node", "parent"),
        "parent",
        "left",
    )
    return joined.select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(_min_parent_per_node(edges), "node")
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "parent", F.lit(False)).alias(
            "end", "is_child"
        )
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.max("is_child").alias("is_child")
    )
    return degrees.where("is_child AND degree > 1").isEmpty()
