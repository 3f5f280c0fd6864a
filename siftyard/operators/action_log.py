"""Replay an ordered action log against a keyed table.

The result is equivalent to applying the actions sequentially, but no key's history has to fit in
one task, and document payloads are excluded from every sort. An action has the table's key, the
columns that order the log without ties, and:

* ``op``: index, create, update or delete;
* ``document``: a struct with a subset of the table's columns;
* ``given``: the names of the explicitly set fields, so that an update can set a null.

The log is read more than once; ``materialize`` it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    inline,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_add,
    when,
)

from siftyard.operators.chains import find_reachable_nodes
from siftyard.operators.changes import find_unmatched_rows
from siftyard.operators.ordering import add_prefix_max, add_row_number, add_prefix_sum
from siftyard.plans.evaluation import union_all
from siftyard.plans.scratch import materialize
from siftyard.plans.skew import skew_aware_join

# A key with up to this many versioned updates is replayed as an array within a single row.
SHORT_HISTORY_THRESHOLD = 2_000


def validate_actions(
    target_df: DataFrame, actions_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add an ``error`` column that is set for each failed action.

    A create fails if the key exists at that point, and an update fails if it does not. A key exists
    after an index or create but not after a delete, so the most recent of those determines its
    state. An existing target row counts as an index action that precedes the whole log.
    """
    op = col("op")
    existing_keys_df = target_df.select(key).join(
        actions_df.select(key).distinct(), key, "left_semi"
    )
    history_df = union_all(
        [
            actions_df.select(key, *order_by, op),
            existing_keys_df.withColumn("op", lit("index")),
        ]
    )
    numbered_df = add_row_number(history_df, "_step", [key, *order_by])
    # The encoded state increases with each step and is odd if the key exists afterwards.
    encoded_state = when(
        op != "update", 2 * col("_step") + (op != "delete").cast("int")
    )
    key_exists = (col("_decider") % 2).eqNullSafe(1)
    error = when(key_exists, when(op == "create", "already_exists")).when(
        op == "update", "missing"
    )
    failures_df = (
        add_prefix_max(numbered_df, "_decider", encoded_state, "_step", [key])
        .select(*order_by, error.alias("error"))
        .filter(col("error").isNotNull())
    )
    return actions_df.join(materialize(failures_df), list(order_by), "left")


def apply_actions(
    target_df: DataFrame,
    valid_actions_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Apply actions that passed validation and return the updated table.

    Each field takes its value from the last action that sets it, using a plain aggregation.
    ``version_col`` starts at 0 and increments once per action. Unchanged rows are not shuffled when
    the net changes are small enough for Spark to broadcast.
    """
    fields = valid_actions_df.schema["document"].dataType.names
    sort_key = struct(*order_by)
    sets_all_fields = col("op").isin("index", "create")
    latest_values = (
        max_by(
            struct(col("document")[name].alias("value")),
            when(sets_all_fields | array_contains("given", name), sort_key),
        ).alias(name)
        for name in fields
    )
    net_changes_df = materialize(
        valid_actions_df.groupBy(key).agg(
            max_by(col("op") == "delete", sort_key).alias("_deleted"),
            count("*").alias("_actions"),
            struct(*latest_values).alias("_set"),
        )
    )
    merged_df = union_all(
        [
            target_df.join(net_changes_df, key, "left"),
            find_unmatched_rows(net_changes_df, target_df, key),
        ]
    )
    new_values = {
        name: when(col("_set")[name].isNull(), col(name)).otherwise(
            col("_set")[name].value
        )
        for name in fields
    }
    new_values[version_col] = coalesce(version_col, lit(-1)) + coalesce(
        "_actions", lit(0)
    )
    remaining_df = merged_df.filter(~col("_deleted").eqNullSafe(True))
    return remaining_df.withColumns(new_values).select(target_df.columns)


def validate_versioned_updates(
    target_df: DataFrame,
    updates_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    version_col: str,
    expected_version_col: str,
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Return ``(key, *order_by, outcome, version_after)`` for updates that use optimistic locking.

    An update is "applied" if its expected version matches the key's current version, which is then
    incremented. Otherwise it is a "conflict", or "missing" if the key is not in the target.
    """
    log_df = updates_df.select(
        key, *order_by, col(expected_version_col).alias("_expected")
    )
    history_flags_df = log_df.groupBy(key).agg(
        (count("*") > short_history_threshold).alias("_long")
    )
    initial_versions_df = materialize(
        target_df.select(key, col(version_col).cast("long").alias("_start")).join(
            history_flags_df, key
        )
    )
    log_df = skew_aware_join(
        log_df, initial_versions_df, key, spread_by=struct(*order_by), how="left"
    )
    result_dfs = [
        log_df.filter("_long IS NULL"),
        _replay_sequentially(log_df.filter("NOT _long"), key, order_by),
    ]
    if not initial_versions_df.filter("_long").isEmpty():
        result_dfs.append(_replay_as_chain(log_df.filter("_long"), key, order_by))
    is_applied = col("_expected") == col("_before")
    return union_all(result_dfs).select(
        key,
        *order_by,
        when(is_applied, "applied")
        .when(~is_applied, "conflict")
        .otherwise("missing")
        .alias("outcome"),
        (col("_before") + is_applied.cast("long")).alias("version_after"),
    )


def _replay_sequentially(
    log_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``_before``, the version before each update, by folding over each key's history."""

    def append_next_version(acc: Column, update: Column) -> Column:
        current_version = element_at(acc, -1)
        return concat(
            acc,
            array(
                current_version + (update["_expected"] == current_version).cast("long")
            ),
        )

    history = sort_array(collect_list(struct(*order_by, "_expected"))).alias("_step")
    versions = aggregate("_step", array("_start"), append_next_version).alias("_before")
    versioned_updates = F.slice(arrays_zip("_step", versions), 1, size("_step"))
    replayed_df = (
        log_df.groupBy(key, "_start")
        .agg(history)
        .select(key, inline(versioned_updates))
    )
    return replayed_df.select(key, "_step.*", "_before")


def _replay_as_chain(log_df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add ``_before``, the version before each update, for histories of any length.

    An update's successor is the first later update that expects the next version. These edges do
    not depend on which updates were applied, so they are all computed at once. The applied updates
    are those reachable from the first update that expects the initial version.
    """
    numbered_df = add_row_number(log_df, "node", [key, *order_by])
    eligible_df = numbered_df.filter("_expected >= _start").withColumn(
        "_backwards", -col("node")
    )
    candidates_df = eligible_df.withColumn("_offer", col("_backwards"))
    probes_df = eligible_df.withColumn("_expected", try_add("_expected", lit(1)))
    matched_df = add_prefix_max(
        union_all([candidates_df, probes_df]),
        "_found",
        col("_offer"),
        "_backwards",
        [key, "_expected"],
    )
    edges_df = matched_df.filter("_offer IS NULL AND _found IS NOT NULL").selectExpr(
        "node", "-_found next"
    )
    start_nodes_df = (
        eligible_df.filter("_expected = _start")
        .groupBy(key)
        .agg(F.min("node").alias("node"))
    )
    applied_df = find_reachable_nodes(edges_df, start_nodes_df).withColumn(
        "_applied", lit(1)
    )
    flagged_df = materialize(numbered_df.join(applied_df, "node", "left"))
    applied_counts_df = add_prefix_sum(
        flagged_df, "_before", col("_applied"), "node", [key]
    )
    return applied_counts_df.withColumn("_before", col("_start") + col("_before"))
