import pytest
from pyspark.sql.functions import lit

from siftyard.operators.projection import nest_columns, select_paths
from tests.support import assert_rows


@pytest.fixture
def rows(spark):
    schema = "id int, parts array<struct<name:string, size:int>>, box struct<low:int, high:int>"
    return spark.createDataFrame(
        [(1, [("a", 2), None], (1, 5)), (2, [], None), (3, None, None)], schema
    )


def test_excludes_override_includes_and_nulls_are_preserved(rows):
    projected_df = select_paths(rows, ["parts.*", "b?x"], ["*.name", "box.low"])
    assert projected_df.dtypes == [
        ("parts", "array<struct<size:int>>"),
        ("box", "struct<high:int>"),
    ]
    assert_rows(projected_df, [([(2,), None], (5,)), ([], None), (None, None)])


def test_drops_struct_with_no_selected_fields(rows):
    assert select_paths(rows, excludes=["parts.*", "box"]).columns == ["id"]
    assert select_paths(rows, includes=[]).columns == []


def test_dotted_names_become_nested_structs(spark):
    nested_df = spark.range(1).select(
        *nest_columns({"a.b.c": lit(1), "e": lit(3), "a.d": lit(2)})
    )
    assert_rows(nested_df, [(((1,), 2), 3)])
    assert_rows(nested_df.select("a.b.c", "a.d", "e"), [(1, 2, 3)])


def test_nest_columns_rejects_conflicting_paths(spark):
    with pytest.raises(ValueError, match="both a value and an object"):
        nest_columns({"a": "x", "a.b": "y"})
