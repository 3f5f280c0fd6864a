import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, md5, spark_partition_id, uuid

from siftyard.plans import skew
from siftyard.plans.concurrency import run_in_parallel
from siftyard.plans.evaluation import evaluate_once
from siftyard.plans.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from siftyard.plans.sizes import repartition_if_small
from siftyard.plans.skew import skew_aware_join
from siftyard.sources.files import exists
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the join keys are 0 and a third are null."""
    return spark.range(9_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 9_000, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(at_scale, skewed, table, how):
    joined_df = skew_aware_join(skewed, table, "key", spread_by="id", how=how)
    assert_same_rows(joined_df.collect(), skewed.join(table, "key", how).collect())


def test_hot_and_null_keys_are_distributed_across_partitions(at_scale, skewed, table):
    joined_df = skew_aware_join(skewed, table, "key", spread_by="id", how="left")
    rows_per_partition = Counter(
        partition
        for partition, _ in joined_df.select(spark_partition_id(), "value").collect()
    )
    assert re.search(r"SortMergeJoin \[key#\w+, _salt#", get_executed_plan(joined_df))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_salt_count_is_proportional_to_hot_key_frequency(spark, configure):
    counts_df = spark.range(3_001, numPartitions=1).selectExpr(
        "id", "if(id = 0, 1000, 1) AS count"
    )
    configure("spark.sql.shuffle.partitions", "4000")
    assert Counter(
        num_salts for _, num_salts in skew.find_hot_keys(counts_df).collect()
    ) == {8_000: 1, 8: 3_000}


def test_skew_aware_join_broadcasts_small_table(skewed, table):
    plan = get_executed_plan(
        skew_aware_join(skewed, table, "key", spread_by="id", how="left")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "limit, joins", [("-1", [1, 2]), ("4k", [1, 2]), ("10m", [0, 1])]
)
def test_vocabulary_join_adapts_to_broadcast_threshold(
    spark, configure, monkeypatch, limit, joins
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    monkeypatch.setattr(skew, "MOST_COMMON_WORDS", 10)
    tokens_df = spark.range(3_000).selectExpr(
        "id", "array('the', md5(string(id)), null)[id % 3] word"
    )
    counts_df = tokens_df.filter("id > 9 AND word IS NOT NULL").groupBy("word").count()
    vocabulary_df = materialize(counts_df.toDF("word", "occurrences"))
    joined_df = skew.join_vocabulary(tokens_df, vocabulary_df, "id")
    plan = get_executed_plan(joined_df)
    assert [
        plan.count(strategy) for strategy in ("SortMergeJoin", "BroadcastHashJoin")
    ] == joins
    assert ("_salt" in plan, "Union" in plan) == (limit == "-1", limit == "4k")
    assert_same_rows(
        joined_df.collect(), tokens_df.join(vocabulary_df, "word", "left").collect()
    )


def test_repartitions_only_tables_with_few_splits(spark):
    assert "Exchange" in get_executed_plan(
        repartition_if_small(spark.range(200_000), "id")
    )
    assert "Exchange" not in get_executed_plan(
        repartition_if_small(spark.range(10**12), "id")
    )


def test_filter_does_not_recompute_expensive_column(spark):
    hashed_df = evaluate_once(spark.range(9), digest=md5(col("id").cast("string")))
    assert (
        get_executed_plan(hashed_df.filter("digest > '5' AND digest < 'c'")).count(
            "md5"
        )
        == 1
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5).withColumn("drawn", uuid()))
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert (
        all(checkpoint_dir in path for path in materialized_df.inputFiles())
        and materialized_df.count() == 5
    )


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    existing_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = run_in_parallel(spark, scratch_folder, [spark, spark])
        assert all(exists(spark, path) for path in scoped_dirs)
    assert exists(spark, existing_dir) and not any(
        exists(spark, path) for path in scoped_dirs
    )


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda size: 1 / size, [1, 0])


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
