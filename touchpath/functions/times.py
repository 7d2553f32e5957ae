"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_micros

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return expr(f"timestamp_micros({to_micros(aware_dt - EPOCH)}L)")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds elapsed between two timestamp columns."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def bucket_offset(column: str, width: timedelta) -> Column:
    """Return the microseconds elapsed since the start of the timestamp's bucket."""
    return expr(f"pmod(unix_micros({column}), {to_micros(width)}L)")


def time_bucket(column: str, width: timedelta) -> Column:
    """Return the timestamp's bucket index relative to the epoch (negative before the epoch)."""
    width_sql = f"{to_micros(width)}L"
    return expr(
        f"(unix_micros({column}) - pmod(unix_micros({column}), {width_sql})) div {width_sql}"
    )


def bucket_start(column: str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its bucket."""
    return timestamp_micros(time_bucket(column, width) * to_micros(width))


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(column, DAY).cast("int"))


def parse_compact_date(column: str) -> str:
    """Return SQL that parses a ``yyyyMMdd`` string, yielding null unless it is a valid date of exactly eight digits."""
    parts = f"substr({column}, 1, 4), substr({column}, 5, 2), substr({column}, 7, 2)"
    well_formed = rf"{column} rlike r'^(?!0000)[0-9]{{8}}\z'"
    return f"if({well_formed}, try_cast(concat_ws('-', {parts}) as date), null)"
