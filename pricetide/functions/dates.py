"""Turning textual dates and times of messages into temporal values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A time's trailing 'Z' or numeric offset such as +05:30, -0400 or +05.
_HAS_ZONE = r"[T ].*(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_NO_SECONDS = r"([T ][0-9]{2}:[0-9]{2})(?=$|Z|[+-])"
_HOUR_OFFSET = r"([T ].*[+-][0-9]{2})$"


def utc_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp: 'T' or a space, optional time, optional 'Z' or
    offset (converted to UTC); fractions beyond microseconds are truncated and
    unparsable text gives null. Text without a zone is read as UTC, whatever the
    session time zone."""
    t = F.regexp_replace(F.regexp_replace(F.trim(text), _NO_SECONDS, "$1:00"), _HOUR_OFFSET, "$1:00")
    zoned = (
        F.when(t.rlike(_HAS_ZONE), t)
        .when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00Z")))
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.try_to_timestamp(zoned)


def utc_wall_time(time: Column) -> Column:
    """A time without zone as the timestamp it means in UTC, whatever the session time zone."""
    return F.to_timestamp(F.concat(time.cast("timestamp_ntz").cast("string"), F.lit("Z")))


def utc_date(ts: Column) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def calendar_date(text: Column) -> Column:
    """The calendar date in the first ten characters of a date or time text."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), day.try_cast("date"))


def parse_dates(df: DataFrame, col: str, ts_col: str = "ts", day_col: str = "day") -> DataFrame:
    """Adds the UTC timestamp of text column ``col`` and its calendar day."""
    ts = utc_timestamp(F.col(col))
    return df.withColumns({ts_col: ts, day_col: utc_date(ts)})
