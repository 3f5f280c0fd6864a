import json
import math

import pytest
from pyspark.sql.functions import current_timestamp

from siftyard.sources.tables import read_table
from siftyard.streaming.envelopes import (
    RECORD_COLUMNS,
    pack_envelopes,
    unpack_envelopes,
)
from tests.support import assert_rows, assert_same_rows, make_table


def unpack_payloads(spark, payloads, *columns):
    rows = (
        {"message_id": message_id, "payload": payload}
        for message_id, payload in enumerate(payloads)
    )
    records_df = unpack_envelopes(
        make_table(spark, "employee_envelopes", *rows), columns
    )
    return records_df.select("message_id", "record_no", *columns)


@pytest.mark.parametrize("count", [0, 7, 95])
def test_pack_unpack_round_trip(spark, tiny_sample_dir, count):
    edge_case_df = make_table(
        spark, "employee_records", *[{"record_id": "r", "name": '"é",\n%s\\'}] * 3
    )
    records = read_table(spark, tiny_sample_dir, "employee_records").take(count)
    employees_df = make_table(spark, "employee_records", *records).union(edge_case_df)
    messages_df = pack_envelopes(employees_df, size=10).withColumn(
        "sent_at", current_timestamp()
    )
    envelopes = [json.loads(row.payload) for row in messages_df.collect()]
    assert len({envelope["batch_id"] for envelope in envelopes}) == len(envelopes)
    assert len(envelopes) <= 2 * math.ceil((count + 3) / 10)
    assert all(
        1 <= len(envelope["records"]) == envelope["record_count"] <= 10
        for envelope in envelopes
    )
    assert len(envelopes[0]["records"][0]) == 6
    records = unpack_envelopes(messages_df).select(RECORD_COLUMNS)
    assert_same_rows(records.collect(), employees_df.collect())


def test_malformed_payloads_yield_no_records(spark):
    # These payloads are intentionally malformed.
    payloads = [
        None,
        "",
        "junk",
        "{}",
        '{"records": {}}',
        '{"records": [{}, {',
        '[{"records": [{}]}]',
    ]
    payloads += [
        '{"records": [{}]} x',
        '{"records": [{}]}, "x": 1',
        "{'records': [{}]}",
    ]
    payloads += [
        '{"records": [{"employee": {"name": "a\n}}]}',
        '{"records": [{}], "x": NaN}',
    ]
    assert_rows(unpack_payloads(spark, payloads, "name"), [])


def test_type_mismatch_does_not_affect_other_fields(spark):
    salaries = ["5", "", 5.5, True, [5], {"salary": 5}, 2**31, None]
    records = [
        {"compensation": {"salary": s, "bonus_eligible": True}} for s in salaries
    ]
    records += [
        {"employee": invalid_value, "compensation": {"bonus_eligible": True}}
        for invalid_value in ("x", [{}])
    ]
    result_df = unpack_payloads(
        spark, [json.dumps({"records": records})], "name", "salary", "bonus_eligible"
    )
    assert_rows(
        result_df,
        [(0, record_no, None, None, True) for record_no in range(len(records))],
    )


@pytest.mark.parametrize(
    "stray", [None, 7, "text", "", [], [{"employee": {"name": "inner"}}]]
)
def test_non_object_element_yields_record_with_null_fields(spark, stray):
    valid_record = {"employee": {"name": "Ona"}}
    payload = json.dumps(
        {"batch_timestamp": "soon", "records": [valid_record, stray, valid_record]}
    )
    assert_rows(
        unpack_payloads(spark, [payload], "name"),
        [(0, 0, "Ona"), (0, 1, None), (0, 2, "Ona")],
    )
