import json

import pytest
from pyspark.sql.functions import format_string

from siftyard.operators.packing import pack_json
from tests.support import get_executed_plan


@pytest.mark.parametrize("batch_rows", [1, 3, 5, 100])
@pytest.mark.parametrize("large_types", [False, True])
def test_pack_json_fills_arrays_across_arrow_batches(
    spark, configure, batch_rows, large_types
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure("spark.sql.execution.arrow.useLargeVarTypes", large_types)
    packed_df = pack_json(
        spark.range(12, numPartitions=1), format_string('"é%d"', "id"), size=5
    )
    actual = [(row.row_count, json.loads(row.packed)) for row in packed_df.collect()]
    texts = [f"é{n}" for n in range(12)]
    assert actual == [(5, texts[:5]), (5, texts[5:10]), (2, texts[10:])]
    assert "Exchange" not in get_executed_plan(packed_df)
