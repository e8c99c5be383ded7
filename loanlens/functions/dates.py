"""Date expressions used by the risk reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_between(end: Column, start: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; null when either is null."""
    return F.datediff(end, start)


def month_start(day: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(day, "month")


def next_month_start(day: Column) -> Column:
    """First day of the following calendar month."""
    return F.add_months(month_start(day), 1)


def in_month_of(paid: Column, due: Column) -> Column:
    """Whether ``paid`` lies in the calendar month of ``due``.

    Half-open test ``month_start(due) <= paid < next_month_start(due)``;
    null when either date is null, so an unknown answer stays unknown.
    """
    return (paid >= month_start(due)) & (paid < next_month_start(due))


def add_days(day: Column, days: Column) -> Column:
    """``day`` plus ``days`` days; ``days`` is cast to INT as date_add needs."""
    return F.date_add(day, days.cast("int"))


def load_time(moment: dt.datetime) -> Column:
    """``moment`` as a time without a zone, whatever zones the driver and the session are in."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")
