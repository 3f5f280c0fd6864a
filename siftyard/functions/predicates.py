"""Non-scoring filter predicates for documents.

A predicate does not match a missing value, so its negation does. Simple conditions remain ordinary
Spark predicates so they can be pushed down to the Parquet scan; only ``none_of`` and ``at_least``
need to treat null as false. For a multi-valued field, wrap the predicate in ``some``.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime, timedelta, tzinfo
from functools import reduce
from operator import and_, ge, gt, le, lt, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import arrays_overlap, coalesce, exists, lit, lower

from siftyard.functions.columns import ColumnOrName, as_column, total
from siftyard.functions.text import words

# The interval a time bound covers, keyed by the finest ``strptime`` directive in its format.
_PRECISIONS = {
    "%f": timedelta(microseconds=1),
    "%S": timedelta(seconds=1),
    "%M": timedelta(minutes=1),
    "%H": timedelta(hours=1),
    "%d": timedelta(days=1),
}


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def all_of(*conditions: Column) -> Column:
    """Combine conditions with AND. With no conditions, every row matches."""
    return reduce(and_, conditions, lit(True))


def any_of(*conditions: Column) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions, lit(False))


def none_of(*conditions: Column) -> Column:
    """Check that no condition is true. Rows with missing values match."""
    return ~holds(any_of(*conditions))


def at_least(min_count: int, *conditions: Column) -> Column:
    """Check that at least ``min_count`` conditions are true."""
    return total(condition.cast("int") for condition in conditions) >= min_count


def some(array: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Check whether any array element satisfies the predicate.

    Separate calls can match different elements. To require that the same element satisfies two
    conditions, combine them in one predicate.
    """
    return holds(exists(array, predicate))


def equals(value: ColumnOrName, wanted: Any, *, ignore_case: bool = False) -> Column:
    """Check whether the entire value equals a string, number, boolean or timestamp."""
    if ignore_case:
        return lower(value) == lower(lit(wanted))
    return as_column(value) == wanted


def is_in(value: ColumnOrName, wanted: Iterable[Any]) -> Column:
    """Check whether the value is in ``wanted``, such as a list of ids."""
    return as_column(value).isin(list(wanted))


def contains_any(array: ColumnOrName, wanted: Sequence[Any]) -> Column:
    """Check whether the array contains any value in ``wanted``."""
    return arrays_overlap(array, lit(list(wanted)))


def has_values(array: ColumnOrName) -> Column:
    """Check whether the array contains a non-null element."""
    return some(array, lambda element: element.isNotNull())


def in_range(
    value: ColumnOrName,
    *,
    above: Any = None,
    start: Any = None,
    below: Any = None,
    through: Any = None,
) -> Column:
    """Check whether the value is within the given bounds.

    ``start`` and ``through`` are inclusive; ``above`` and ``below`` are exclusive.
    """
    value = as_column(value)
    bounds = [(gt, above), (ge, start), (lt, below), (le, through)]
    bound_checks = (
        compare(value, bound) for compare, bound in bounds if bound is not None
    )
    return all_of(value.isNotNull(), *bound_checks)


def in_time_range(
    instant: ColumnOrName,
    time_format: str,
    *,
    after: str | None = None,
    start: str | None = None,
    before: str | None = None,
    through: str | None = None,
    zone: tzinfo = UTC,
) -> Column:
    """Check whether the timestamp is within bounds given in a ``strptime`` format.

    Each bound covers a full day, hour, minute or second, depending on the format's precision:
    ``through`` includes that entire interval and ``after`` excludes it. ``zone`` applies only to
    bounds without an offset, never to the data.
    """
    precision = next(
        (
            interval
            for directive, interval in _PRECISIONS.items()
            if directive in time_format
        ),
        None,
    )
    if precision is None:
        raise ValueError(f"{time_format!r} must name at least the day")

    def parse_bound(
        text: str | None, shift: timedelta = timedelta()
    ) -> datetime | None:
        if text is None:
            return None
        parsed = datetime.strptime(text, time_format)
        return parsed.replace(tzinfo=parsed.tzinfo or zone) + shift

    in_inclusive_bounds = in_range(
        instant, start=parse_bound(start), below=parse_bound(through, precision)
    )
    return in_inclusive_bounds & in_range(
        instant, start=parse_bound(after, precision), below=parse_bound(before)
    )


def has_prefix(
    value: ColumnOrName, prefix: str, *, ignore_case: bool = False
) -> Column:
    """Check whether the untokenized value starts with the prefix."""
    if ignore_case:
        return lower(value).startswith(lower(lit(prefix)))
    return as_column(value).startswith(prefix)


def fits_wildcard(
    value: ColumnOrName, pattern: str, *, ignore_case: bool = False
) -> Column:
    """Match the entire value against a wildcard: ``?`` is one character, ``*`` is zero or more."""
    like_pattern = (
        re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%").replace("?", "_")
    )
    value = as_column(value)
    return value.ilike(like_pattern) if ignore_case else value.like(like_pattern)


def fits_regexp(
    value: ColumnOrName, pattern: str, *, ignore_case: bool = False
) -> Column:
    """Match the entire value against a Java regular expression."""
    flags = "(?iu)" if ignore_case else ""
    return as_column(value).rlike(rf"{flags}\A(?:{pattern})\z")


def contains_any_word(text: ColumnOrName, query: str) -> Column:
    """Check whether the text contains any query word, ignoring case. Needs no index or shuffle."""
    has_match = arrays_overlap(words(text), words(lit(query)))
    if not query.isascii():
        return has_match
    # Prefilter with a substring search to avoid tokenizing most rows.
    query_tokens = re.findall(r"\w+", query.lower())
    return any_of(*(lower(text).contains(token) for token in query_tokens)) & has_match
