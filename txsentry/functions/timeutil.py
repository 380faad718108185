"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Text ending in a time followed by Z or an offset carries its own zone.
_ZONED = r"\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*([zZ]|[+-]\d{2}(:?\d{2})?)\s*$"


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("long")


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_timestamp_sql(value: str) -> str:
    """SQL parsing ISO 8601 text ``value`` as a timestamp; text without a zone is read as UTC.

    Text with ``Z`` or an offset after its time gives that instant. Text
    without one is parsed as a local date-time and placed in UTC, whatever
    the session zone. Unparsable text and times without a date give NULL.
    """
    local = f"try_cast(trim({value}) AS TIMESTAMP_NTZ)"
    as_utc = (f"make_timestamp(year({local}), month({local}), day({local}), hour({local}), minute({local}), "
              f"date_part('SECOND', {local}), 'UTC')")
    return (f"CASE WHEN NOT {value} RLIKE r'^\\s*[+-]?\\d{{4}}' THEN NULL "
            f"WHEN endswith({value}, 'Z') THEN try_cast({value} AS TIMESTAMP) "
            f"WHEN {value} RLIKE r'{_ZONED}' THEN try_cast(trim({value}) AS TIMESTAMP) "
            f"ELSE {as_utc} END")


def utc_timestamp_from_text(column: str) -> Column:
    """The text column ``column`` parsed as a timestamp; see :func:`utc_timestamp_sql`."""
    return F.expr(utc_timestamp_sql(f"`{column}`"))


def millis_between(later: Column, earlier: Column) -> Column:
    """Milliseconds from ``earlier`` to ``later`` as a double, to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
