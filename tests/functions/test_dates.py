from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array, unix_micros

from siftyard.functions import dates
from tests.support import evaluate


def micros(*parts):
    return round(datetime(*parts, tzinfo=UTC).timestamp() * 1e6)


@pytest.fixture(params=["UTC", "America/New_York"], autouse=True)
def session_zone(request, configure):
    configure("spark.sql.session.timeZone", request.param)


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate(spark, dates.parse_day, ["2024-02-29", *invalid])
    assert parsed == [date(2024, 2, 29)] + [None] * len(invalid)


def test_timestamps_are_normalized_to_utc(spark):
    cases = {
        "2019-06-01T10:00:00": micros(2019, 6, 1, 10),
        "2019-06-01T10:00:00.25Z": micros(2019, 6, 1, 10, 0, 0, 250_000),
        "2019-06-01T00:30:00+02:00": micros(2019, 5, 31, 22, 30),
        "2019-06-01": micros(2019, 6, 1),
        "2019-06-01 10:00:00": None,
        "2019-06-01T24:00:00": None,
        "2019-06-01T10:00:60": None,
        "2019-06-31T10:00:00": None,
        "2019-06-01T10:00": None,
    }
    parsed = evaluate(
        spark,
        lambda text: unix_micros(dates.parse_date_or_timestamp(text)),
        list(cases),
    )
    assert parsed == list(cases.values())


def test_out_of_range_epoch_millis_are_null(spark):
    values = [1_000, -1_000, 2**63 - 1]
    actual = evaluate(
        spark, lambda n: unix_micros(dates.from_epoch_millis(n)), values, "long"
    )
    assert actual == [1_000_000, -1_000_000, None]


def test_days_until_is_negative_after_reference_date(spark):
    days = evaluate(
        spark,
        lambda d: dates.days_until(date(2025, 1, 1), d),
        ["2024-12-30", "2025-01-04"],
    )
    assert days == [2, -3]


def test_formatting_uses_utc_in_dst_gap(spark):
    def apply_formatters(value):
        timestamp = dates.parse_timestamp(value)
        formatters = (dates.utc_second_text, dates.utc_iso_text, dates.utc_month_text)
        return array(*(formatter(timestamp) for formatter in formatters))

    assert evaluate(
        spark, apply_formatters, ["2024-03-10T02:30:00.999Z", "2024-04-01T00:00:00Z"]
    ) == [
        ["2024-03-10 02:30:00", "2024-03-10T02:30:00Z", "2024-03"],
        ["2024-04-01 00:00:00", "2024-04-01T00:00:00Z", "2024-04"],
    ]


def test_add_months_utc_preserves_time_of_day(spark):
    def add_six_months(value):
        return unix_micros(dates.add_months_utc(dates.parse_timestamp(value), 6))

    assert evaluate(spark, add_six_months, ["2023-08-31T01:02:03Z"]) == [
        micros(2024, 2, 29, 1, 2, 3)
    ]


def test_minute_and_second_ignores_timezone_offset(spark):
    values = ["2024-01-01T10:20:30.5+05:45", "soon"]
    assert evaluate(spark, dates.minute_and_second, values) == ["20:30", None]
