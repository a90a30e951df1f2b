"""Column expressions for timestamps and dates.

All timestamps in the library are ``timestamp_ntz`` values in UTC. These functions avoid time zone
conversions, so results do not depend on the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept partial dates, padding and time zone names, which the logs never use.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_TEXT = rf"\A{_DATE}\z"
_TIME_TEXT = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?(?:Z|[+-]\d\d:\d\d)?\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string as a UTC timestamp, or null if invalid. A missing offset means UTC."""
    local_time = text.try_cast("timestamp_ntz")
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    utc_time = F.when(has_offset, local_time - offset).otherwise(local_time)
    return F.when(text.rlike(_TIME_TEXT), utc_time)


def parse_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` string as a date, returning null for invalid input."""
    return F.when(text.rlike(_DATE_TEXT), text.try_cast("date"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as an ISO-8601 string, preserving microseconds."""
    return F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))


def time_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a timestamp literal, treating naive datetimes as UTC."""
    if dt.utcoffset() is not None:
        dt = dt.replace(tzinfo=None) - dt.utcoffset()
    return F.expr(f"timestamp_ntz '{dt.isoformat()}'")


def load_time(now: datetime | None = None) -> Column:
    """Return the load timestamp as a literal, so retried tasks write the same value."""
    return time_literal(now or datetime.now(timezone.utc))


def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"interval {count:d} seconds")


def to_whole_seconds(timestamp: Column) -> Column:
    """Return the seconds elapsed since 0001-01-01, truncating any fraction."""
    return (timestamp - time_literal(datetime.min)).cast("long")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to decimal seconds with microsecond precision."""
    return interval.cast("decimal(18,6)")


def as_instant(timestamp: Column) -> Column:
    """Convert to ``timestamp_ltz``, which watermarks require, independently of the session time zone."""
    return F.timestamp_seconds(
        interval_to_seconds(timestamp - time_literal(datetime(1970, 1, 1)))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed; for example, 0.9 s to 1.1 s gives 1."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def time_bucket(timestamp: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp."""
    return F.floor(to_whole_seconds(timestamp) / width_seconds)


def time_bucket_start(timestamp: Column, width_seconds: int) -> Column:
    """Return the start of the fixed-width time bucket containing a timestamp."""
    return time_literal(datetime.min) + time_bucket(timestamp, width_seconds) * seconds(
        width_seconds
    )


def day_of(column: str) -> Column:
    """Return the date of a timestamp."""
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return F.trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of the month containing a timestamp or date."""
    return F.trunc(day_of(column), "month")


PERIOD_STARTS = {"day": day_of, "week": week_of, "month": month_of}
GRAINS = tuple(PERIOD_STARTS)


def enclosing_periods(column: str, grains: tuple[str, ...] = GRAINS) -> Column:
    """Generate a (``grain``, ``period_start``) row for each period containing a date."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            PERIOD_STARTS[grain](column).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
