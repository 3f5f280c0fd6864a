from pyspark.sql import functions as F

from siftyard.streaming.merged_table import MergedTable
from siftyard.streaming.runner import append_batch
from tests.support import assert_rows


def make_counter_table(spark, table_dir):
    def sum_hits(df):
        return df.groupBy("id").agg(F.sum("hits").alias("hits"))

    return MergedTable(spark, str(table_dir), "id long, hits long", sum_hits)


def hits(spark, num_rows):
    return spark.range(num_rows, numPartitions=1).selectExpr("id", "1L AS hits")


def test_table_is_compacted_only_after_change_threshold(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.initialise(hits(spark, 20_000))
    for batch_id, batch_size in enumerate([1, 1, 10_000, 1]):
        assert len(list(tmp_path.glob("*-full"))) == 1
        table.merge(hits(spark, batch_size), batch_id)
    assert len(list(tmp_path.glob("*-full"))) == 2
    assert_rows(table.read().groupBy("hits").count(), [(5, 1), (2, 9_999), (1, 10_000)])


def test_replayed_and_uncommitted_batches_are_merged_exactly_once(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    for batch_id in (0, 0, 1, 1):
        table.merge(hits(spark, 1), batch_id)
    assert_rows(table.read(), [(0, 2)])
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_rows(table.read(), [(0, 1)])
    reopened_table = make_counter_table(spark, tmp_path)
    reopened_table.merge(hits(spark, 1), 1)
    assert_rows(table.read(), [(0, 2)])


def test_append_batch_skips_committed_and_overwrites_uncommitted_batches(
    spark, tmp_path
):
    for batch_size in (1, 2):
        append_batch(hits(spark, batch_size), str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path)).count() == 1
    (tmp_path / "_batches/0").unlink()
    append_batch(hits(spark, 3), str(tmp_path), 0)
    assert spark.read.parquet(str(tmp_path)).count() == 3
