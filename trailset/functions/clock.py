"""Date and time-bucketing expressions for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, least, lit, to_date, trunc

from trailset.settings import Day, as_date


def day_literal(day: Day) -> Column:
    return lit(as_date(day).isoformat()).cast("date")


def start_of_day(day: Column) -> Column:
    """Convert a date to a timestamp at midnight."""
    return day.cast("timestamp_ntz")


def format_day(col_name: str) -> Column:
    """Format a date or timestamp column as ``YYYY-MM-DD``."""
    return col(col_name).cast("date").cast("string")


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to its ``day``, ``week`` or ``month`` for use as a partition value.

    The result is clamped to the years 1 to 9999 so that partition values still sort correctly as strings.
    """
    start = day if grain == "day" else trunc(day, grain)
    return least(greatest(start, day_literal(date.min)), day_literal(date.max))


def floor_to_minutes(col_name: str, minutes: int) -> Column:
    """Round a timestamp column down to a multiple of ``minutes`` since midnight."""
    minute_of_day = f"hour(`{col_name}`) * 60 + minute(`{col_name}`)"
    offset = f"make_dt_interval(0, 0, int(({minute_of_day}) div {minutes} * {minutes}))"
    return start_of_day(to_date(col_name)) + expr(offset)
