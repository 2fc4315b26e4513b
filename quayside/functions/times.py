"""Date and time expressions. All timestamps are timezone-naive, so results don't depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    substring_index,
    weekday,
    when,
)

_YEAR = "(?:19|2[0-9])[0-9]{2}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}(?![^ T])"
_SLASHED_DATE = rf"(?s)\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})(?![^ T]).*"


def format_timestamp(timestamp: Column | datetime) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', truncated to whole seconds."""
    if isinstance(timestamp, datetime):
        return lit(timestamp.strftime("%Y-%m-%d %H:%M:%S"))
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_order_date(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` or ``M/d/yyyy`` date in the years 1900 to 2999. Return null otherwise."""
    return (
        when(text.rlike(_ISO_DATE), substring(text, 1, 10))
        .when(
            text.rlike(_SLASHED_DATE), regexp_replace(text, _SLASHED_DATE, "$3-$1-$2")
        )
        .try_cast("date")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since 1970-01-01."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as 'yyyy-MM'."""
    return substring_index(timestamp.cast("date").cast("string"), "-", 2)
