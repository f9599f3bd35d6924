"""Day, week and cutoff expressions. Timestamps are timezone-naive, and the session time zone has no effect."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    extract,
    floor,
    lit,
    sequence,
)

from greenhorn.settings import Settings


def start_of_day(day: date, offset_days: int = 0) -> Column:
    """Return the midnight timestamp of ``day`` plus ``offset_days``."""
    return lit(day + timedelta(offset_days)).cast("timestamp_ntz")


def elapsed_days(start_col: str, end_col: str) -> Column:
    """Return the number of whole 24-hour periods from ``start_col`` to ``end_col``, truncated toward zero.

    A timestamp less than 24 hours *before* the start therefore falls on day 0. This matters for votes,
    whose timestamps are truncated to midnight.
    """
    return extract(lit("DAY"), col(end_col) - col(start_col)).cast("long")


def judge_date(signup_col: str, settings: Settings) -> Column:
    """Return the end date of a user's observation period."""
    return date_add(col(signup_col).cast("date"), settings.period_days)


def week_index(timestamp: str | Column, settings: Settings) -> Column:
    """Return the index of the week containing a date or timestamp; negative before the origin."""
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    return floor(datediff(timestamp.cast("date"), lit(settings.origin)) / 7)


def week_start(week_col: str, settings: Settings) -> Column:
    """Return the start date for a week index."""
    return date_add(lit(settings.origin), (col(week_col) * 7).cast("int"))


def is_complete_week(week_col: str, settings: Settings) -> Column:
    """Check whether a week lies entirely between the origin and the activity cutoff."""
    return col(week_col).between(0, settings.last_week)


def complete_weeks(settings: Settings) -> Column:
    """Return an array of the indices of all complete weeks."""
    weeks = sequence(lit(0), lit(settings.last_week)) if settings.weeks else array()
    return weeks.cast("array<bigint>")
