"""Queries across related rows: parent-child joins, nested arrays and ID lookups.

Related tables use the same name for their unique ``key``, and a child references its parent through
``parent_id``. Filter either side first to search it, and nest the calls to span several levels.
Children are always pre-aggregated or salted before the join, since they may be heavily skewed
towards one parent.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    row_number,
    struct,
    when,
)

from siftyard.functions.columns import ColumnOrName, find_indexes
from siftyard.functions.predicates import any_of, in_range, none_of
from siftyard.operators.ranking import top_per_group
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.skew import skew_aware_join

_SCORE_AGGREGATIONS = {"sum": F.sum, "avg": avg, "min": F.min, "max": F.max}


def with_relation(nodes_df: DataFrame, join_field: str = "join_field") -> DataFrame:
    """Flatten a mixed table's ``(name, parent)`` struct into ``relation`` and ``parent_id``."""
    join_col = col(join_field)
    return nodes_df.withColumns(
        {"relation": join_col["name"], "parent_id": join_col.parent}
    ).drop(join_field)


def validate_parent_links(
    nodes_df: DataFrame, key: str, parent_relations: Mapping[str, str | None]
) -> DataFrame:
    """Add ``link``, the validation status of each node's reference to its direct parent.

    ``parent_relations`` maps each relation to its parent relation, or None for a root. The status
    is the first that applies: unknown_relation, root, no_parent, absent_parent, wrong_parent, ok.
    """
    relation = col("relation")
    has_no_parent = col("parent_id").isNull()
    parents_df = nodes_df.select(
        col(key).alias("parent_id"), struct("relation").alias("_parent")
    )
    root_relations = [
        name for name, parent in parent_relations.items() if parent is None
    ]
    valid_parent_conditions = (
        (relation == name) & (col("_parent.relation") == parent)
        for name, parent in parent_relations.items()
        if parent is not None
    )
    link_status = (
        when(none_of(relation.isin(list(parent_relations))), "unknown_relation")
        .when(has_no_parent & relation.isin(root_relations), "root")
        .when(has_no_parent, "no_parent")
        .when(col("_parent").isNull(), "absent_parent")
        .when(any_of(*valid_parent_conditions), "ok")
        .otherwise("wrong_parent")
    )
    joined_df = skew_aware_join(
        nodes_df, parents_df, "parent_id", spread_by=key, how="left"
    )
    return joined_df.select(*nodes_df.columns, link_status.alias("link"))


def has_parent(children_df: DataFrame, parents_df: DataFrame, key: str) -> DataFrame:
    """Return the given parents' children, each with the full ``parent`` row, including any score."""
    parent_structs_df = parents_df.select(
        col(key).alias("parent_id"), struct("*").alias("parent")
    )
    joined_df = skew_aware_join(
        children_df, parent_structs_df, "parent_id", spread_by=key
    )
    return joined_df.select(*children_df.columns, "parent")


def has_child(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    *,
    min_children: int = 1,
    max_children: int | None = None,
    score: ColumnOrName | None = None,
    score_mode: Literal["sum", "avg", "min", "max"] = "sum",
) -> DataFrame:
    """Return the parents with at least one of the given children, within inclusive count bounds.

    Adds ``matching_children`` and, if a child ``score`` is given, the aggregated ``score``.
    """
    score_aggs = (
        [] if score is None else [_SCORE_AGGREGATIONS[score_mode](score).alias("score")]
    )
    child_stats_df = (
        children_df.groupBy(col("parent_id").alias(key))
        .agg(count("*").alias("matching_children"), *score_aggs)
        .filter(in_range("matching_children", start=min_children, through=max_children))
    )
    return parents_df.join(child_stats_df, key)


def child_hits(
    parents_df: DataFrame,
    children_df: DataFrame,
    key: str,
    order: Sequence[ColumnOrName],
    size: int = 3,
) -> DataFrame:
    """Return each given parent's top children, with ``rank`` and the parent's ``total_matches``."""
    child_counts_df = has_child(parents_df.select(key), children_df, key).toDF(
        "parent_id", "total_matches"
    )
    return top_per_group(children_df, ["parent_id"], order, size).join(
        child_counts_df, "parent_id"
    )


def nested_hits(
    df: DataFrame, array_col: str, predicate: Callable[[Column], Column], size: int = 3
) -> DataFrame:
    """Explode the first ``size`` matching array elements of each row, without a shuffle.

    Adds the element as ``hit``, its index ``hit_no`` and the row's ``total_matches``.
    """
    return (
        evaluate_once(df, _matching=find_indexes(array_col, predicate))
        .withColumn("hit_no", explode(F.slice("_matching", 1, size)))
        .withColumns(
            {"hit": get(array_col, "hit_no"), "total_matches": F.size("_matching")}
        )
        .drop("_matching")
    )


def filter_by_terms_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, array_col: str, key: str
) -> DataFrame:
    """Return the rows whose ``column`` appears in ``array_col`` of any row in ``lookup_df``."""
    terms_df = lookup_df.select(explode(array_col).alias(column)).distinct()
    return skew_aware_join(df, terms_df, column, spread_by=key, how="left_semi").select(
        df.columns
    )


def get_latest_items_per_owner(
    owners_df: DataFrame,
    owner_col: str,
    array_col: str,
    items_df: DataFrame,
    source_col: str,
    key: str,
    size: int = 10,
) -> DataFrame:
    """For each owner, return the items with the highest keys from the sources in ``array_col``.

    Returns ``(owner_col, rank, key, source_col, total)``, where ``total`` counts all items from the
    owner's sources. Each source is pre-aggregated to its count and latest items, so the work per
    source ID is constant, regardless of how many items the source has.
    """
    items_df = items_df.filter(col(source_col).isNotNull())
    latest_df = top_per_group(
        items_df.select(source_col, key), [source_col], [desc(key)], size
    )
    source_summary_df = (
        latest_df.groupBy(source_col)
        .agg(collect_list(key).alias("_newest"))
        .join(items_df.groupBy(source_col).count(), source_col)
    )
    owner_sources_df = owners_df.select(
        owner_col, explode(array_distinct(array_col)).alias(source_col)
    )
    # Each window partition is bounded in size, since it was exploded from a single row.
    owner_window = Window.partitionBy(owner_col)
    recency_rank = row_number().over(owner_window.orderBy(array_max("_newest").desc()))
    return (
        skew_aware_join(
            owner_sources_df, source_summary_df, source_col, spread_by=owner_col
        )
        .withColumns(
            {"total": F.sum("count").over(owner_window), "_freshness": recency_rank}
        )
        .filter(col("_freshness") <= size)
        .withColumn(key, explode("_newest"))
        .transform(top_per_group, [owner_col], [desc(key)], size)
        .select(owner_col, "rank", key, source_col, "total")
    )
