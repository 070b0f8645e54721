"""Strict date parsing and UTC date arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    length,
    lit,
    pmod,
    regexp_extract,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:Z|{_OFFSET_PATTERN})?)?\z"
)


def parse_strict_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date. Anything else is null, even if Spark's cast would accept it."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time, fractional seconds and offset (UTC by default).

    Returns null for other formats, invalid times and timestamps outside the years 1 to 9999.
    """
    local_datetime = regexp_extract(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?", 0)
    suffix = when(length(text) == 10, "T00:00:00Z").otherwise("Z")
    offset = when(
        text.rlike(rf"{_OFFSET_PATTERN}\z"), substring(text, -6, 6)
    ).otherwise("00:00")
    instant = concat(local_datetime, suffix).try_cast("timestamp") - offset.cast(
        "interval hour to minute"
    )
    is_boundary_year = text.startswith("0001") | text.startswith("9999")
    in_range = ~is_boundary_year | unix_seconds(instant).between(
        MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN) & in_range, instant)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        timestamp_seconds(seconds),
    )


def utc_day(instant: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(instant), "month")


def format_month(day: Column) -> Column:
    """Format a date as 'YYYY-MM'."""
    return substring(day.cast("string"), 1, 7)


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, lit(3600)))


def day_start(day: Column | str) -> Column:
    """Return 00:00:00 UTC on the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def day_end(day: Column | str) -> Column:
    """Return 23:59:59 UTC on the given date, the end-of-range value sent to the marketplace APIs."""
    return timestamp_seconds(unix_seconds(day_start(day)) + SECONDS_PER_DAY - 1)


def shift_days(instant: Column | str, days: Column | int) -> Column:
    """Shift a timestamp by a number of 24-hour days, ignoring daylight saving time."""
    return timestamp_micros(unix_micros(instant) + days * lit(MICROS_PER_DAY))


def format_utc_timestamp(instant: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC, with fractional seconds if nonzero."""
    micros_of_day = pmod(unix_micros(instant), lit(MICROS_PER_DAY))
    midnight = utc_day(instant).cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", micros_of_day, midnight).cast("string")


def format_api_timestamp(instant: Column | str) -> Column:
    """Format a timestamp for the order search API: UTC, truncated to seconds, with a fixed suffix."""
    truncated = substring(format_utc_timestamp(instant), 1, 19)
    return concat(translate(truncated, " ", "T"), lit(".000-00:00"))
