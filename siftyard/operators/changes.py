"""Set-based changes to a keyed table. Each function returns a new DataFrame and writes nothing.

Unless noted otherwise, functions expect at most one change per key. Deduplicate requests first,
with ``latest_per_key`` or an aggregation; this also prevents hot keys from skewing the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from siftyard.functions.columns import ColumnOrName, as_column
from siftyard.functions.predicates import none_of
from siftyard.operators.ranking import top_per_group


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting lowest."""
    newest_first = [as_column(column).desc_nulls_last() for column in order_by]
    return top_per_group(df, keys, newest_first, 1).drop("rank")


def find_unmatched_rows(
    source_df: DataFrame, target_df: DataFrame, key: str
) -> DataFrame:
    """Return source rows whose key is not in the target. Only the target's key column is read."""
    return source_df.join(
        target_df.select(key).join(source_df, key, "left_semi"), key, "left_anti"
    )


def delete_by_key(target_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Delete rows with the given keys. Unmatched and duplicate keys are ignored."""
    return target_df.join(keys_df.select(key).distinct(), key, "left_anti").select(
        target_df.columns
    )


def replace_by_key(target_df: DataFrame, source_df: DataFrame, key: str) -> DataFrame:
    """Upsert by key, fully replacing matched rows. Columns missing from the source become null."""
    return delete_by_key(target_df, source_df, key).unionByName(
        source_df, allowMissingColumns=True
    )


def patch_by_key(target_df: DataFrame, patches_df: DataFrame, key: str) -> DataFrame:
    """Update matched rows with the patch values, including nulls, and add any new columns."""
    patch_cols = [name for name in patches_df.columns if name != key]
    joined_df = target_df.join(
        patches_df.select(key, struct(*patch_cols).alias("_patch")), key, "left"
    )
    patch = col("_patch")
    new_values = {
        name: when(patch.isNotNull(), patch[name]).otherwise(
            col(name) if name in target_df.columns else None
        )
        for name in patch_cols
    }
    return joined_df.withColumns(new_values).drop("_patch")


def delete_where(target_df: DataFrame, condition: Column) -> DataFrame:
    """Delete rows that match the condition. Rows where it evaluates to null are kept."""
    return target_df.filter(none_of(condition))


def update_where(
    target_df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows that match the condition. All expressions are evaluated on the original row."""
    return target_df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_by_key(
    target_df: DataFrame,
    requests_df: DataFrame,
    key: str,
    assignments: Mapping[str, Column],
    *,
    delete_if: Column | None = None,
    skip_if: Column | None = None,
    insert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute new values for the requested keys from the original row and the request's columns.

    ``delete_if`` and ``skip_if`` are evaluated on the original row. Unmatched keys are ignored
    unless ``insert`` provides values for a new row. The result keeps the request's columns and the
    deleted rows, and adds an ``outcome``: unchanged, updated, deleted or inserted. Pass it to
    ``apply_update_results`` to get the updated table.
    """
    requests_df = requests_df.filter(col(key).isNotNull()).withColumn(
        "_requested", lit(True)
    )
    joined_df = target_df.withColumn("_existed", lit(True)).join(
        requests_df, key, "left"
    )
    if insert is not None:
        # Unlike a full outer join, this avoids shuffling the target when there are few requests.
        joined_df = joined_df.unionByName(
            find_unmatched_rows(requests_df, target_df, key), allowMissingColumns=True
        )
    outcome = when(col("_requested").isNull(), "unchanged")
    outcome = outcome.when(col("_existed").isNull(), "inserted")
    for condition, outcome_value in ((delete_if, "deleted"), (skip_if, "unchanged")):
        if condition is not None:
            outcome = outcome.when(condition, outcome_value)
    with_outcome_df = joined_df.withColumn("outcome", outcome.otherwise("updated"))
    insert_values = insert or {}
    new_values = {
        name: when(col("outcome") == "updated", assignments.get(name, col(name)))
        .when(col("outcome") == "inserted", insert_values.get(name))
        .when(col("outcome") == "unchanged", col(name))
        for name in {**assignments, **insert_values}
    }
    return with_outcome_df.withColumns(new_values).drop("_existed", "_requested")


def apply_update_results(results_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop deleted rows from an ``update_by_key`` result and select the given columns."""
    return results_df.filter(col("outcome") != "deleted").select(*columns)
