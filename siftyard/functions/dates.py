"""Strict date parsing and UTC formatting, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    datediff,
    expr,
    lit,
    substring,
    substring_index,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_date,
    unix_micros,
    when,
)

from siftyard.functions.columns import ColumnOrName, as_column

# ISO 8601 timestamp components. Spark's built-in casts also accept many looser formats.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
# Valid epoch millisecond range: the start of year 1 to the end of year 9999.
_FIRST_MILLI = -62_135_596_800_000
_LAST_MILLI = 253_402_300_799_999


def parse_day(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid input."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction][Z|+HH:mm|-HH:mm]``, returning null for invalid input.

    Timestamps without an offset are interpreted as UTC.
    """
    text = as_column(text)
    return (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z"))
        )
        .try_cast("timestamp")
    )


def parse_date_or_timestamp(text: ColumnOrName) -> Column:
    """Parse like ``parse_timestamp``, but also accept a date-only string as midnight UTC."""
    midnight = timestamp_seconds(unix_date(parse_day(text)).cast("long") * 86_400)
    # Check the fifth character first to skip regex matching for most non-date strings.
    return when(substring(text, 5, 1) == "-", coalesce(midnight, parse_timestamp(text)))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    millis = as_column(millis)
    return timestamp_millis(when(millis.between(_FIRST_MILLI, _LAST_MILLI), millis))


def days_until(as_of: date, date_str: ColumnOrName) -> Column:
    """Return the number of days from a ``yyyy-MM-dd`` string to ``as_of``.

    The result is negative for dates after ``as_of`` and null for invalid input.
    """
    return datediff(lit(as_of), parse_day(date_str))


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``TIMESTAMP_NTZ``."""
    return timestamp_add("MICROSECOND", unix_micros(instant), expr(_EPOCH))


def add_months_utc(instant: ColumnOrName, months: int) -> Column:
    """Add calendar months in UTC, preserving the time of day and clamping the day to month end."""
    shifted = timestamp_add("MONTH", lit(months), to_utc_ntz(instant))
    return concat(shifted.cast("string"), lit("Z")).cast("timestamp")


def utc_second_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return substring_index(to_utc_ntz(instant).cast("string"), ".", 1)


def utc_iso_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ``."""
    return concat(translate(utc_second_text(instant), " ", "T"), lit("Z"))


def utc_month_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM`` in UTC."""
    return substring_index(to_utc_ntz(instant).cast("date").cast("string"), "-", 2)


def minute_and_second(text: ColumnOrName) -> Column:
    """Extract ``mm:ss`` from an ISO timestamp string, ignoring its offset; null if invalid."""
    return when(parse_timestamp(text).isNotNull(), substring(text, 15, 5))
