"""Graph traversal over chains of linked rows of any length.

Both operators use pointer jumping, which doubles the jump length in each iteration, so a chain of n
edges takes about log2(n) joins. Each iteration is materialized before the next one begins.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from siftyard.plans.evaluation import union_all
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join


def find_roots(nodes_df: DataFrame, key: str, parent: str) -> DataFrame:
    """Follow ``parent`` pointers and return ``(key, status, root_id, depth)`` for every node.

    ``status`` is "rooted" if the path reaches a node with no parent, "broken" if it references a
    missing node and "loop" if it enters a cycle. Only rooted nodes have a root and a depth.
    """
    has_parent = col(parent).isNotNull()
    is_unresolved = col("status").isNull()
    initial_pointers_df = nodes_df.select(
        col(key).alias("node"),
        coalesce(parent, key).alias("ahead"),
        has_parent.cast("long").alias("depth"),
        when(~has_parent, "rooted").alias("status"),
    )
    # Most nodes are leaves, so defer them: they need only one jump once their parents are resolved.
    parents_df = nodes_df.select(col(parent).alias("node")).distinct()
    current_df = materialize(initial_pointers_df.join(parents_df, "node", "left_semi"))
    resolved_dfs, prev_unresolved_count = [], None
    while True:
        resolved_dfs.append(current_df.filter(~is_unresolved))
        unresolved_df = current_df.filter(is_unresolved)
        unresolved_count = unresolved_df.count()
        # Each iteration resolves the node nearest the end of any unresolved acyclic path, so an
        # unchanged count means that all remaining paths lead to cycles.
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        current_df = materialize(
            _jump_pointers(unresolved_df, union_all([*resolved_dfs, unresolved_df]))
        )
    resolved_parents_df = union_all(
        [*resolved_dfs, unresolved_df.withColumn("status", lit("loop"))]
    )
    is_rooted = col("status") == "rooted"
    return _jump_pointers(initial_pointers_df, resolved_parents_df).select(
        col("node").alias(key),
        "status",
        when(is_rooted, col("ahead")).alias("root_id"),
        when(is_rooted, col("depth")).cast("int").alias("depth"),
    )


def find_reachable_nodes(edges_df: DataFrame, start_nodes_df: DataFrame) -> DataFrame:
    """Return the start nodes and every ``node`` reachable from them via ``(node, next)`` edges.

    Each node must have at most one outgoing edge, and the chains must not merge or contain cycles.
    """
    visited_df = materialize(start_nodes_df.select("node"))
    jumps_df = materialize(edges_df)
    while True:
        frontier_df = materialize(
            jumps_df.join(visited_df, "node", "left_semi").selectExpr("next AS node")
        )
        if frontier_df.isEmpty():
            return visited_df
        visited_df = visited_df.union(frontier_df)
        next_jumps_df = jumps_df.selectExpr("node AS next", "next AS beyond")
        doubled_jumps_df = skew_aware_join(
            jumps_df, next_jumps_df, "next", spread_by="node"
        )
        jumps_df = materialize(doubled_jumps_df.selectExpr("node", "beyond AS next"))


def _jump_pointers(nodes_df: DataFrame, pointers_df: DataFrame) -> DataFrame:
    """Advance each node's pointer to its target's pointer, updating depth and status."""
    targets_df = pointers_df.select(
        col("node").alias("ahead"), struct("ahead", "depth", "status").alias("target")
    )
    status = when(col("target").isNull(), "broken").otherwise(col("target.status"))
    return skew_aware_join(
        nodes_df, targets_df, "ahead", spread_by="node", how="left"
    ).select(
        "node",
        coalesce("target.ahead", "ahead").alias("ahead"),
        (col("depth") + coalesce("target.depth", lit(0))).alias("depth"),
        coalesce("status", status).alias("status"),
    )
