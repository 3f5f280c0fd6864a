"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's smallest node.

    ``edges_df`` has two columns of node ids. Each iteration makes a node's smallest neighbour its
    parent and moves edge endpoints to their parents, until every component is a star (Liu and
    Tarjan, 2019). Path lengths halve in each iteration, the edge count never grows, and skew-aware
    joins distribute the edges of high-degree nodes across all tasks.
    """
    edges = _stored(edges_df.toDF("one", "other").withColumn("moved", lit(True)))
    while not edges.filter("moved").isEmpty():
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = skew_aware_join(edges, parents, "high", spread_by="low")
        joined = skew_aware_join(
            joined, parents.toDF("low", "above"), "low", spread_by="high", how="left"
        )
        is_parent_edge = col("low") == col("parent")
        edges = _stored(
            joined.select(
                when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
                coalesce("above", "low").alias("other"),
                (~is_parent_edge | col("above").isNotNull()).alias("moved"),
            )
        )
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _stored(edges: DataFrame) -> DataFrame:
    endpoints = greatest("one", "other").alias("high"), least("one", "other").alias(
        "low"
    )
    non_loop_edges = edges.filter(col("one") != col("other"))
    return materialize(
        non_loop_edges.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
