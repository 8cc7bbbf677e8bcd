"""Date and timestamp expressions, always evaluated in UTC."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date_sql(timestamp_col: str) -> str:
    """Return the SQL expression for `utc_date`."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp_col}) / 86400)))"


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(timestamp_col))


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return F.pmod(F.floor(F.unix_seconds(timestamp_col) / 3600), F.lit(24))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the signed difference `end_col - start_col` in fractional seconds."""
    return (F.unix_micros(end_col) - F.unix_micros(start_col)) / 1_000_000


def week_start(date_col: Column) -> Column:
    """Return the Monday of a date's week."""
    return F.date_sub(date_col, F.weekday(date_col))


def is_in_trailing_days(date_col: str, end_date: date, days: int) -> Column:
    """Check whether a date is in the window of `days` days ending on `end_date`, inclusive."""
    return F.col(date_col).between(end_date - timedelta(days=days - 1), end_date)
