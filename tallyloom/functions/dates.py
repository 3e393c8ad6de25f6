"""Column expressions for dates and wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, substring_index, when

from tallyloom.frames import ColumnLike, column


def parse_iso_date(text: ColumnLike) -> Column:
    """Parse a strict YYYY-MM-DD date; return null if the format or calendar date is invalid."""
    date_str = column(text)
    return when(
        date_str.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), date_str.try_cast("date")
    )


def format_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp like ``2023-03-09 17:05:00``, truncating fractional seconds."""
    return substring_index(column(timestamp).cast("string"), ".", 1)


def hour_start(timestamp: ColumnLike) -> Column:
    """Truncate a wall-clock timestamp to the hour."""
    ts = column(timestamp)
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def microseconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the difference ``end - start`` between two wall-clock timestamps in whole microseconds."""
    seconds = (
        (column(end) - column(start)).cast("interval second").cast("decimal(19,6)")
    )
    return (seconds * 1_000_000).cast("bigint")
