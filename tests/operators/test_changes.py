import pytest
from pyspark.sql.functions import col, lit

from siftyard.operators import changes
from tests.support import assert_rows


@pytest.fixture
def table(spark):
    rows = [(1, "kettle", 4), (2, "whisk", 0), (3, "sieve", -1), (4, "ladle", None)]
    return spark.createDataFrame(rows, "id int, name string, stock int")


def test_replace_upserts_rows_and_nulls_omitted_columns(spark, table):
    replacements_df = spark.createDataFrame(
        [(1, "urn"), (9, "pan")], "id int, name string"
    )
    replaced_df = changes.replace_by_key(table, replacements_df, "id").filter(
        "id IN (1, 2, 9)"
    )
    assert_rows(replaced_df, [(1, "urn", None), (2, "whisk", 0), (9, "pan", None)])


def test_patch_can_set_nulls_and_add_columns(spark, table):
    patches_df = spark.createDataFrame(
        [(1, None, "red"), (9, 1, "blue")], "id int, stock int, tint string"
    )
    patched_df = changes.patch_by_key(table, patches_df, "id").filter("id IN (1, 2, 9)")
    assert_rows(patched_df, [(1, "kettle", None, "red"), (2, "whisk", 0, None)])


def test_delete_ignores_unmatched_and_duplicate_keys(spark, table):
    keys_df = spark.createDataFrame([(1,), (1,), (9,), (None,)], "id int")
    assert_rows(
        changes.delete_by_key(table, keys_df, "id").select("id"), [(2,), (3,), (4,)]
    )


def test_null_predicate_leaves_row_unchanged(table):
    out_of_stock = col("stock") <= 0
    assert_rows(changes.delete_where(table, out_of_stock).select("id"), [(1,), (4,)])
    swapped_df = changes.update_where(
        table, out_of_stock, {"id": col("stock"), "stock": col("id")}
    )
    assert_rows(swapped_df.drop("name"), [(1, 4), (0, 2), (-1, 3), (4, None)])


def test_conditions_use_pre_update_values(spark, table):
    updates_df = spark.createDataFrame(
        [(key, 5) for key in (1, 2, 3, 9, None)], "id int, taken int"
    )
    stock = col("stock")
    updated_df = changes.update_by_key(
        table,
        updates_df,
        "id",
        {"stock": stock - col("taken")},
        delete_if=stock < 0,
        skip_if=stock == 0,
        insert={"name": lit("new")},
    )
    outcomes = {
        1: "updated",
        2: "unchanged",
        3: "deleted",
        4: "unchanged",
        9: "inserted",
    }
    assert_rows(updated_df.select("id", "outcome"), outcomes.items())
    assert_rows(
        changes.apply_update_results(updated_df, table.columns),
        [(1, "kettle", -1), (2, "whisk", 0), (4, "ladle", None), (9, "new", None)],
    )


def test_latest_per_key_treats_null_as_oldest(spark):
    df = spark.createDataFrame([(1, None), (1, 2), (1, 1), (2, None)], "id int, at int")
    assert_rows(changes.latest_per_key(df, ["id"], ["at"]), [(1, 2), (2, None)])
