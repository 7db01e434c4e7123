"""Date and time helpers for the log. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
    weekday,
)

HOUR = 3600
DAY = 24 * HOUR

# A work day starts with the morning shift, at 07:00.
WORK_DAY_OFFSET = 7 * HOUR


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds."""
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def timestamp_lit(timestamp: datetime) -> Column:
    """Create a timestamp literal from a naive UTC datetime."""
    return timestamp_seconds(lit(to_epoch_seconds(timestamp)))


def format_log_time(timestamp: datetime) -> str:
    """Format a datetime as the log's yyyyMMddHHmmss string, which sorts chronologically."""
    return f"{timestamp.year:04d}{timestamp:%m%d%H%M%S}"


def parse_fourteen_digits(col_name: str) -> Column:
    """Parse a string of exactly 14 digits as a bigint. Other input gives null or a negative value.

    A plain cast would accept a sign and surrounding spaces. Prepending a 1 invalidates those.
    """
    cast_expr = f"try_cast('1' || {col_name} AS bigint) - {10**14}"
    return expr(f"if(octet_length({col_name}) = 14, {cast_expr}, NULL)")


def log_time_to_epoch_seconds(col_name: str) -> Column:
    """Convert a yyyyMMddHHmmss integer to epoch seconds, or null if it is not a valid timestamp.

    This runs on every log scan, so it uses arithmetic instead of the much slower date parser.
    """
    year, month, day, hour, minute, second = (
        f"{col_name} div {10**shift} % {10**width}"
        for shift, width in ((10, 4), (8, 2), (6, 2), (4, 2), (2, 2), (0, 2))
    )
    month_start = f"add_months(DATE '1969-12-01', int(({year} - 1970) * 12 + {month}))"
    return expr(f"""CASE WHEN {year} > 0 AND {month} > 0 AND {month} <= 12
            AND {day} > 0 AND ({day} <= 28 OR {day} <= day(last_day({month_start})))
            AND {hour} < 24 AND {minute} < 60 AND {second} < 60
        THEN (unix_date({month_start}) + {day} - 1) * {DAY}
            + {hour} * {HOUR} + {minute} * 60 + {second}
        END""")


def work_day_number(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a work day, expressed as days since the epoch."""
    return floor((epoch_seconds - WORK_DAY_OFFSET) / DAY).cast("int")


def work_day(col_name: str = "insp_dt") -> Column:
    """Return the date of the work day that contains the timestamp."""
    return date_from_unix_date(work_day_number(unix_seconds(col_name)))


def to_utc_date(col_name: str = "insp_dt") -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(time_bucket(DAY, col_name).cast("int"))


def to_date_key(date_col: Column) -> Column:
    """Convert a date to a yyyyMMdd integer, the ingestion date format. Works for any year."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.day(date_col)


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))


def time_bucket(bucket_seconds: int, col_name: str = "insp_dt") -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor(unix_seconds(col_name) / bucket_seconds)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)
