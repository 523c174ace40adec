"""Date expressions for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, lit, month, trunc, year

from tillhouse.schema import TIMESTAMP


def day_of(timestamp_column: str) -> Column:
    return col(timestamp_column).cast("date")


def month_start(timestamp_column: str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp_column), "month")


def date_key(date_column: str) -> Column:
    """Return the date dimension key as a yyyymmdd integer."""
    return (
        year(date_column) * 10_000 + month(date_column) * 100 + dayofmonth(date_column)
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` alone would interpret it in the system time zone."""
    return lit(timestamp.isoformat()).cast(TIMESTAMP)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)
