"""Timestamp bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
HOUR_US = 3_600 * SECOND_US
DAY_US = 24 * HOUR_US


def _period_sql(timestamp_col: str, period_us: int) -> str:
    micros = f"unix_micros({timestamp_col})"
    return f"(({micros} - pmod({micros}, {period_us})) DIV {period_us})"


def period_number(timestamp_col: str, period_us: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    return F.expr(_period_sql(timestamp_col, period_us))


def utc_hour(timestamp_col: str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return F.expr(
        f"timestamp_micros({_period_sql(timestamp_col, HOUR_US)} * {HOUR_US})"
    )


def utc_date(timestamp_col: str) -> Column:
    return F.expr(f"date_from_unix_date({_period_sql(timestamp_col, DAY_US)})")


def utc_week(timestamp_col: str) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp_col), "week")
