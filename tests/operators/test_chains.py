import random

from siftyard.operators.chains import find_roots, find_reachable_nodes
from tests.support import assert_rows


def walk_to_root(parents, start):
    node, visited = start, set()
    while node in parents and node not in visited:
        if parents[node] is None:
            return start, "rooted", node, len(visited)
        visited.add(node)
        node = parents[node]
    return start, "loop" if node in visited else "broken", None, None


def test_roots_match_sequential_traversal(spark):
    parents = {0: None} | {node: node - 1 for node in range(1, 70)}
    parents |= {
        100: 100,
        101: 102,
        102: 103,
        103: 101,
        104: 103,
        200: -1,
        201: 200,
        300: None,
    }
    rng = random.Random(2)
    for node in range(1_000, 1_400):
        parents[node] = rng.choice([5, rng.choice(list(parents))])
    nodes_df = spark.createDataFrame(list(parents.items()), "id int, parent int")
    assert_rows(
        find_roots(nodes_df, "id", "parent"),
        [walk_to_root(parents, node) for node in parents],
    )


def test_empty_table_has_no_roots(spark):
    assert_rows(
        find_roots(spark.createDataFrame([], "id int, parent int"), "id", "parent"), []
    )


def test_excludes_unreachable_nodes(spark):
    edges = [(node, node + 1) for node in range(11)] + [(50, 6), (60, 61)]
    start_nodes_df = spark.createDataFrame([(2,), (99,)], "node int")
    reachable_df = find_reachable_nodes(
        spark.createDataFrame(edges, "node int, next int"), start_nodes_df
    )
    assert_rows(reachable_df, [(node,) for node in (*range(2, 12), 99)])
