from datetime import UTC, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import lit

from siftyard.functions import predicates as p
from tests.support import evaluate


def filter_values(spark, predicate, values, data_type="string"):
    mask = evaluate(spark, lambda value: p.holds(predicate(value)), values, data_type)
    return [value for value, is_match in zip(values, mask) if is_match]


def test_negation_keeps_rows_with_missing_values(spark):
    arrays = [["a"], ["b", None], [], None]
    actual = filter_values(
        spark, lambda v: p.none_of(p.contains_any(v, ["a"])), arrays, "array<string>"
    )
    assert actual == arrays[1:]


def test_has_values_requires_non_null_element(spark):
    assert filter_values(
        spark, p.has_values, [[""], [None], [], None], "array<string>"
    ) == [[""]]


def test_at_least_treats_null_as_false(spark):
    def matches_two_of_three(value):
        return p.at_least(2, value > 1, value > 2, lit(None).cast("boolean"))

    assert filter_values(spark, matches_two_of_three, [2, 3, None], "int") == [3]


def test_open_and_closed_ranges(spark):
    values = [0, 1, 2, 3, None]
    assert filter_values(
        spark, lambda v: p.in_range(v, above=0, through=2), values, "int"
    ) == [1, 2]
    assert filter_values(
        spark, lambda v: p.in_range(v, start=0, below=2), values, "int"
    ) == [0, 1]
    assert filter_values(spark, p.in_range, values, "int") == [0, 1, 2, 3]


def test_time_bounds_round_to_format_granularity(spark):
    midnight = datetime(2021, 5, 2, tzinfo=UTC)
    times = [
        midnight - timedelta(hours=3),
        midnight - timedelta(microseconds=1),
        midnight,
    ]

    def filter_times(time_format, **bounds):
        return filter_values(
            spark,
            lambda v: p.in_time_range(v, time_format, **bounds),
            times,
            "timestamp",
        )

    assert filter_times("%d.%m.%Y", through="01.05.2021") == times[:2]
    assert filter_times("%d.%m.%Y", after="01.05.2021") == times[2:]
    assert (
        filter_times("%d.%m.%Y", before="02.05.2021", zone=timezone(timedelta(hours=2)))
        == times[:1]
    )
    assert (
        filter_times(
            "%Y%m%d %H%z", start="20210501 22-0100", through="20210501 22-0100"
        )
        == times[1:2]
    )
    with pytest.raises(ValueError, match="at least the day"):
        p.in_time_range("created", "%Y", start="2021")


def test_patterns_match_entire_value(spark):
    values = ["Tea", "Teas", "Tea\n", "tea", "Iced Tea", "T%_\\", "Txy\\"]
    assert filter_values(spark, lambda v: p.fits_wildcard(v, "Tea?"), values) == [
        "Teas",
        "Tea\n",
    ]
    assert filter_values(spark, lambda v: p.fits_wildcard(v, "*%_\\"), values) == [
        "T%_\\"
    ]
    assert filter_values(spark, lambda v: p.fits_regexp(v, "Tea|Iced"), values) == [
        "Tea"
    ]
    assert filter_values(spark, lambda v: p.has_prefix(v, "Tea"), values) == values[:3]


@pytest.mark.parametrize(
    "test", [p.equals, p.has_prefix, p.fits_wildcard, p.fits_regexp]
)
def test_case_insensitive_matching(spark, test):
    actual = filter_values(
        spark, lambda v: test(v, "Thé", ignore_case=True), ["THÉ", "the", None]
    )
    assert actual == ["THÉ"]


def test_contains_any_word_matches_whole_words_only(spark):
    titles = ["Green TEA!", "Teapot", "tea's time", "Crème", None]
    assert filter_values(
        spark, lambda v: p.contains_any_word(v, "Tea, coffee"), titles
    ) == ["Green TEA!"]
    assert filter_values(spark, lambda v: p.contains_any_word(v, "CRÈME"), titles) == [
        "Crème"
    ]
    assert filter_values(spark, lambda v: p.contains_any_word(v, "?"), titles) == []
