"""Check that every query handles empty input tables."""

import pytest

from siftyard.cli import get_queries

# Expected row counts for queries that return their buckets even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "order_amount_histogram": 21,
    "order_amount_metrics": 4,
    "order_range_buckets": 5,
    "recipe_named_buckets": 2,
    "distinct_salesmen_approx": 1,
    "search_query_analyzer": 3,
    "stream_microbatch_reports": 1,
}


@pytest.mark.parametrize("name", get_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert len(
        get_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
