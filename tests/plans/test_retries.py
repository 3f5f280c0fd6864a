"""Test that results are unchanged when tasks fail mid-execution and are retried."""

import pytest
from pyspark import TaskContext

from siftyard.jobs.employee_streams import run_envelope_publish
from siftyard.models.splits import assign_train_test_split
from siftyard.operators.ordering import add_row_number
from siftyard.plans.skew import skew_aware_join
from siftyard.streaming.envelopes import unpack_envelopes
from siftyard.streaming.topics import FolderTopic
from tests.support import assert_rows, make_table


def fail_first_attempt(df):
    """Return the same rows, failing each task's first attempt after it yields its batches."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt fails on purpose")

    return df.mapInArrow(inject_failure, df.schema)


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: add_row_number(df, "n", ["id"], ["key"]),
        lambda df: assign_train_test_split(df, "id", "key"),
        lambda df: skew_aware_join(
            df, df.groupBy("key").count(), "key", spread_by="id"
        ),
    ],
    ids=["numbering", "split", "salted join"],
)
def test_task_retries_do_not_change_results(spark, at_scale, operator):
    df = spark.range(2_000, numPartitions=3).selectExpr("id", "least(id % 9, 3) AS key")
    assert_rows(operator(fail_first_attempt(df)), operator(df).collect())


def test_task_retries_do_not_publish_duplicates(spark, tmp_path):
    employees_df = make_table(
        spark, "employee_records", *({"salary": n} for n in range(2_500))
    )
    topic = FolderTopic(str(tmp_path))
    run_envelope_publish(fail_first_attempt(employees_df), topic)
    published_df = unpack_envelopes(topic.read(spark), ["salary"]).select("salary")
    assert_rows(published_df, [(n,) for n in range(2_500)])
