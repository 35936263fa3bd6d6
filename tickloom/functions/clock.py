"""Arithmetic on wall-clock (TIMESTAMP_NTZ) timestamps. Each function takes a column name or a SQL expression.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts times around daylight-saving
transitions. Interval arithmetic from a fixed origin avoids this.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, window

MINUTES_PER_DAY = 24 * 60
MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY

# A Monday at midnight before any valid timestamp, so periods counted from it align with hours, days and weeks.
ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def minute_number(timestamp: str) -> Column:
    """Return the number of whole minutes since `ORIGIN`."""
    return expr(f"(({timestamp}) - {ORIGIN}) div INTERVAL 1 MINUTE")


def minute_of_day(timestamp: str) -> Column:
    """Return the number of whole minutes since midnight."""
    return expr(f"hour({timestamp}) * 60 + minute({timestamp})")


def minute_start(timestamp: str) -> Column:
    """Truncate `timestamp` to the minute. Much cheaper than `period_start`, but drops rows with a null timestamp."""
    return window(expr(timestamp), "1 minute").start


def period_start(timestamp: str, minutes: int | str) -> Column:
    """Truncate `timestamp` to the start of its `minutes`-long period. Days start at midnight and weeks on Monday."""
    interval = f"(INTERVAL 1 MINUTE * {minutes})"
    return expr(f"{ORIGIN} + {interval} * ((({timestamp}) - {ORIGIN}) div {interval})")


def calendar_date(timestamp: str) -> Column:
    """Return the calendar date, which differs from the trade date during a night session."""
    return expr(f"CAST({timestamp} AS DATE)")


def collect_distinct_dates(df: DataFrame, timestamp: str) -> list[datetime.date]:
    """Collect the sorted, distinct, non-null dates of `timestamp`. Only one value per day reaches the driver."""
    return sorted(
        date
        for (date,) in df.select(calendar_date(timestamp)).distinct().dropna().collect()
    )
