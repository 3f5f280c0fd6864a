import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from siftyard.operators import ordering
from tests.support import assert_same_rows


@pytest.fixture(autouse=True)
def many_pieces(configure, monkeypatch):
    """Force the small test tables to span many blocks and range partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(ordering, "BLOCK_SIZE", 64)


@pytest.fixture(scope="module")
def rows(spark):
    """Return 3,000 rows, half of them in one group, with nulls and many ties."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["a", "B", "é", '"', "", None]
    values = [None, *range(-20, 20)]
    data = [(row_id, rng.choice(groups), rng.choice(values)) for row_id in range(3_000)]
    return spark.createDataFrame(data, "id long, team string, value int")


@pytest.mark.parametrize("group", [[], ["team"]])
def test_row_numbers_match_window_function(rows, group):
    window = Window.partitionBy(*group).orderBy(desc_nulls_last("value"), "id")
    numbered_df = ordering.add_row_number(
        rows, "n", [desc_nulls_last("value"), "id"], group
    )
    assert_same_rows(
        numbered_df.collect(), rows.withColumn("n", row_number().over(window)).collect()
    )


def test_prefix_aggregates_match_window_functions(rows):
    window = (
        Window.partitionBy("team")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sparse_id = when(col("id") % 400 == 7, col("id"))
    summed_df = ordering.add_prefix_sum(rows, "sum", col("value"), "id", ["team"])
    result_df = ordering.add_prefix_max(summed_df, "max", sparse_id, "id", ["team"])
    prefix_sum = coalesce(F.sum("value").over(window), lit(0))
    assert_same_rows(
        result_df.collect(),
        rows.select("*", prefix_sum, F.max(sparse_id).over(window)).collect(),
    )


def test_row_numbering_distributes_skewed_group_across_partitions(rows):
    numbered_df = ordering.add_row_number(rows, "n", ["id"], ["team"]).select(
        "team", "n", spark_partition_id()
    )
    rows_per_partition = Counter(
        partition for team, _, partition in numbered_df.collect() if team == "hot"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_row_numbering_distributes_duplicates_across_partitions(spark):
    numbered_df = ordering.add_row_number(
        spark.range(800, numPartitions=8).select(lit(0)), "n", ["0"]
    )
    assert len(numbered_df.inputFiles()) > 4
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, 801))
