"""Date and month expressions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trim,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Month formats accepted in reports. A trailing time is ignored, and year 0 is rejected.
_YYYYMM = r"\A(?!0000)\d{6}\z"
_YYYYMMDD = r"\A(?!0000)\d{8}(?:[T ]|\z)"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]|\z)"

_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_MINUTE_WITHOUT_SECONDS = r"\A(.{16})(?=[Z+-])"


def parse_month(text: Column) -> Column:
    """Parse ``text`` to the first day of its month, or null if the month or optional day is invalid."""
    text = trim(text)
    year = text.substr(1, 4)
    month = text.substr(5, 2)
    day = text.substr(7, 2)
    date_str = (
        when(text.rlike(_YYYYMM), concat_ws("-", year, month))
        .when(text.rlike(_ISO_DATE), text.substr(1, 10))
        .when(text.rlike(_YYYYMMDD), concat_ws("-", year, month, day))
    )
    return trunc(date_str.try_cast("date"), "month")


def month_format(text: Column) -> Column:
    """Return the format that ``parse_month`` detects in ``text``: yyyymm, yyyymmdd, iso or rejected."""
    return (
        when(parse_month(text).isNull(), "rejected")
        .when(trim(text).rlike(_YYYYMM), "yyyymm")
        .when(trim(text).rlike(_YYYYMMDD), "yyyymmdd")
        .otherwise("iso")
    )


def parse_timestamp_sql(text: str) -> str:
    """Build SQL that parses ``text`` as an ISO 8601 timestamp with an offset; any other input yields null."""
    with_seconds = f"regexp_replace({text}, r'{_MINUTE_WITHOUT_SECONDS}', '$1:00')"
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP}', try_cast({with_seconds} AS TIMESTAMP), NULL)"


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def month_index(date_col: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def first_month_from(instant: Column) -> Column:
    """Return the first day of the earliest month that starts at or after a timestamp."""
    month = utc_month(instant)
    return add_months(month, (utc_midnight(month) < instant).cast("int"))


def count_month_starts(start: Column, end: Column) -> Column:
    """Count the months that start between the ``start`` and ``end`` timestamps, inclusive."""
    return month_index(utc_month(end)) - month_index(first_month_from(start)) + 1
