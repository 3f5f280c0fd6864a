import pytest
from pyspark.sql.functions import desc

from siftyard.operators import relations
from tests.support import assert_rows


@pytest.fixture
def parents(spark):
    return spark.createDataFrame(
        [("p", 2.0), ("q", 3.0), ("childless", 4.0)], "id string, weight double"
    )


@pytest.fixture
def children(spark):
    rows = [
        ("a", "p", 1.0),
        ("b", "p", 5.0),
        ("c", "q", 2.0),
        ("d", "gone", 9.0),
        ("e", None, 9.0),
    ]
    return spark.createDataFrame(rows, "id string, parent_id string, points double")


def test_has_parent_excludes_orphans(parents, children):
    result_df = relations.has_parent(children, parents, "id")
    assert_rows(
        result_df.select("id", "parent.weight"), [("a", 2.0), ("b", 2.0), ("c", 3.0)]
    )


@pytest.mark.parametrize(
    "mode, score", [("sum", 6.0), ("avg", 3.0), ("min", 1.0), ("max", 5.0)]
)
def test_has_child_aggregates_child_scores(parents, children, mode, score):
    result_df = relations.has_child(
        parents, children, "id", score="points", score_mode=mode
    )
    assert_rows(result_df.drop("weight"), [("p", 2, score), ("q", 1, 2.0)])


def test_has_child_respects_min_and_max_children(parents, children):
    assert_rows(
        relations.has_child(parents, children, "id", min_children=2).select("id"),
        [("p",)],
    )
    assert_rows(
        relations.has_child(parents, children, "id", max_children=1).select("id"),
        [("q",)],
    )


def test_child_hits_total_is_not_limited_by_size(parents, children):
    hits_df = relations.child_hits(parents, children, "id", [desc("points")], size=1)
    assert_rows(
        hits_df.select("parent_id", "id", "total_matches"),
        [("p", "b", 2), ("q", "c", 1)],
    )


def test_nested_hits_preserve_array_index(spark):
    df = spark.createDataFrame(
        [([1, None, 7, 8, 9],), ([],), (None,)], "items array<int>"
    )
    hits_df = relations.nested_hits(df, "items", lambda item: item > 5, size=2)
    assert_rows(hits_df.drop("items"), [(2, 7, 3), (3, 8, 3)])


def test_duplicate_lookup_keys_match_each_item_once(spark):
    lookup_df = spark.createDataFrame(
        [(1, [7, 7, 8, None, 99]), (2, []), (3, None)], "me int, ids array<int>"
    )
    items_df = spark.createDataFrame(
        [(1, 7), (2, 8), (3, 7), (4, 7), (5, None), (6, 9)], "id int, by int"
    )
    assert_rows(
        relations.filter_by_terms_lookup(items_df, "by", lookup_df, "ids", "id"),
        [(1, 7), (2, 8), (3, 7), (4, 7)],
    )
    latest_df = relations.get_latest_items_per_owner(
        lookup_df, "me", "ids", items_df, "by", "id", size=3
    )
    assert_rows(latest_df, [(1, 1, 4, 7, 4), (1, 2, 3, 7, 4), (1, 3, 2, 8, 4)])
