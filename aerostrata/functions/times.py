"""Wall-clock arithmetic on ``timestamp_ntz``.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone, so their results shift around
daylight saving transitions. These helpers are time zone independent. Column arguments are names or SQL expressions.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Collection
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Earlier than every real date, so bucket indexes are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0000-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return expr(
        f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        if value
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def _interval_sql(duration: timedelta) -> str:
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def interval_literal(duration: timedelta) -> Column:
    """Return an interval literal."""
    return expr(_interval_sql(duration))


def time_bucket(time: str, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from a midnight origin."""
    return expr(f"(({time}) - {_ORIGIN}) DIV {_interval_sql(width)}")


def time_bucket_ceil(time: str, width: timedelta) -> Column:
    """Return the index of the first bucket that starts at or after ``time``."""
    return time_bucket(f"({time}) + {_interval_sql(width - MICROSECOND)}", width)


def time_bucket_start(bucket: str, width: timedelta) -> Column:
    """Return the start timestamp of a bucket."""
    return expr(f"{_ORIGIN} + {_interval_sql(width)} * ({bucket})")


def micros_between(start: str, end: str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return expr(f"(({end}) - ({start})) DIV {_interval_sql(MICROSECOND)}")


def micros_to_minutes(micros: Column) -> Column:
    """Convert microseconds to fractional minutes."""
    return micros / (MINUTE // MICROSECOND)


def add_minutes(time: str, minutes: str) -> Column:
    """Add a whole number of minutes to ``time``. The result is null if either input is null."""
    return expr(f"({time}) + INTERVAL '1' MINUTE * ({minutes})")


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping fractional seconds."""
    return substring_index(time.cast("string"), ".", 1)


def date_key(time: str) -> Column:
    """Return the integer ``yyyymmdd`` date key of ``time``, or 0 for null."""
    return expr(day_number_sql(time))


def day_number_sql(time: str) -> str:
    """Return the :func:`date_key` expression as a SQL string."""
    return f"coalesce(year({time}) * 10000 + month({time}) * 100 + day({time}), 0)"


def date_filter_sql(time: str, days: Collection[int]) -> str:
    """Build a SQL predicate that tests whether the :func:`date_key` of ``time`` is in ``days``. It is never null.

    Consecutive date keys are merged into timestamp ranges, which avoids a per-row date conversion.
    """

    def ts_sql(day: int, time_of_day: str) -> str:
        return f"TIMESTAMP_NTZ '{day // 10000:+05d}-{day // 100 % 100}-{day % 100} {time_of_day}'"

    date_keys = set(days) - {0}
    starts, ends = (
        sorted(day for day in date_keys if day + step not in date_keys)
        for step in (-1, 1)
    )
    ranges = [
        f"{time} >= {ts_sql(a, '00:00:00')} AND {time} <= {ts_sql(b, '23:59:59.999999')}"
        for a, b in zip(starts, ends)
    ]
    in_ranges = " OR ".join(ranges) or "false"
    return (
        f"({time} IS NULL OR {in_ranges})"
        if 0 in days
        else f"({time} IS NOT NULL AND ({in_ranges}))"
    )


def datetime_to_date_key(time: datetime) -> int:
    """Return the :func:`date_key` of a Python datetime."""
    return time.year * 10000 + time.month * 100 + time.day


def date_key_to_timestamp(day: int) -> Column:
    """Convert a ``yyyymmdd`` date key to the timestamp at the start of that day."""
    return expr(
        f"make_timestamp_ntz({day // 10000}, {day // 100 % 100}, {day % 100}, 0, 0, 0)"
    )


def date_keys_in_month(month: int) -> range:
    """Return the date keys in a ``yyyymm`` month. Month 0 contains only the null date key, 0."""
    return (
        range(month * 100 + 1, month * 100 + monthrange(*divmod(month, 100))[1] + 1)
        if month
        else range(1)
    )
