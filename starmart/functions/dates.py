"""Date and time helpers that are independent of the session time zone."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def midnight_utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def timestamp_sql(instant: datetime) -> str:
    """Format a timezone-aware datetime as a SQL timestamp literal."""
    if instant.tzinfo is None:
        raise ValueError(f"{instant} has no time zone, so it is not an instant")
    return f"TIMESTAMP '{instant.astimezone(timezone.utc).isoformat()}'"


def floor_div_sql(dividend: str, divisor: int) -> str:
    """Return SQL for exact integer floor division, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def utc_date_sql(timestamp_col: str) -> str:
    """Return SQL for the UTC date of a timestamp column."""
    epoch_days = floor_div_sql(f"unix_micros({timestamp_col})", MICROS_PER_DAY)
    return f"date_from_unix_date(cast({epoch_days} AS int))"


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_date_sql(timestamp_col))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour in UTC."""
    micros = F.unix_micros(timestamp_col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def order_quarter() -> Column:
    """Return the first day of the calendar quarter of ``order_date``."""
    return F.trunc("order_date", "quarter").alias("order_quarter")


def order_year() -> Column:
    """Return the calendar year of ``order_date``."""
    return F.year("order_date").alias("order_year")


def quarter_number(date_col: str) -> Column:
    """Return a sequential quarter index, so that subtracting two gives the quarters elapsed."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def quarters_between(start_date: date, end_date: date) -> list[date]:
    """List the first day of each quarter, from that of ``start_date`` to that of ``end_date``."""
    start, end = (day.year * 4 + (day.month - 1) // 3 for day in (start_date, end_date))
    return [date(index // 4, index % 4 * 3 + 1, 1) for index in range(start, end + 1)]
