"""Date expressions: the reporting period and its month arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortscan.model import Period


def period_start(report_date: Column | str, months: int = 3) -> Column:
    """Start of the ``months``-month period ending on ``report_date``.

    Keeps the day number of the report date in the earlier month and lets surplus days roll
    forward (2020-05-31 gives 2020-03-02), unlike ``add_months``, which clamps to 2020-02-29.
    """
    d = F.col(report_date) if isinstance(report_date, str) else report_date
    return F.date_add(F.add_months(F.trunc(d, "MM"), -months), F.dayofmonth(d) - 1)


def in_period(date: Column | str, period: Period) -> Column:
    """``start < date <= end``: the period excludes its start and includes its end.

    Both bounds are literals, so Catalyst pushes them into the Parquet scan as
    ``GreaterThan``/``LessThanOrEqual`` filters.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (d > F.lit(period.start)) & (d <= F.lit(period.end))


def month_start(date: Column | str) -> Column:
    """First day of the date's month (null for a null date)."""
    d = F.col(date) if isinstance(date, str) else date
    return F.trunc(d, "MM")
