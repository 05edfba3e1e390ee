"""Arithmetic on ``timestamp_ntz`` values that represent UTC.

Spark's ``unix_micros``, ``timestampdiff`` and ``date_trunc`` interpret such values in the session
time zone, which shifts results around daylight-saving transitions. These helpers do not.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    expr,
    timestamp_micros,
    to_date,
    unix_micros,
    weekday,
    when,
)

from tillmark.functions.columns import ColumnOrName, as_column

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Regex patterns for a date (year zero is invalid), a time of day and a UTC offset.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def timedelta_to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return expr(f"INTERVAL {timedelta_to_micros(duration)} MICROSECONDS")


def count_intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    """Return the number of whole intervals from ``start`` to ``end``, truncated toward zero."""
    return call_function(
        "div", as_column(end) - as_column(start), interval_literal(interval)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return count_intervals_between(start, end, timedelta(microseconds=1))


def epoch_micros(time: ColumnOrName) -> Column:
    return micros_between(expr(_EPOCH_SQL), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return expr(_EPOCH_SQL) + as_column(micros) * interval_literal(
        timedelta(microseconds=1)
    )


def to_timestamp_ltz(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the ``timestamp`` type, which watermarks require."""
    return timestamp_micros(epoch_micros(time))


def from_timestamp_ltz(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(unix_micros(instant))


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = to_date(time)
    return date_sub(day, weekday(day))


def parse_naive_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS``; null for other formats and invalid timestamps."""
    text = as_column(text)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_offset_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``YYYY-MM-DDTHH:MM:SS`` plus ``Z`` or an offset of up to 18 hours to UTC."""
    text = as_column(text)
    is_well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}\z"
    )
    return when(is_well_formed, from_timestamp_ltz(text.try_cast("timestamp")))
