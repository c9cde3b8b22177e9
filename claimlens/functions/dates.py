"""Date arithmetic on Columns: age brackets, plan years, rolling periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE_BRACKETS = (("0-18", 0, 18), ("19-26", 19, 26), ("27-40", 27, 40), ("41-64", 41, 64))
OLDEST_BRACKET = "65+"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def age_bracket(service_date: Column, birth_date: Column) -> Column:
    """Bracket of the age in calendar years (birthdays ignored); anything else is '65+'."""
    age = F.year(service_date) - F.year(birth_date)
    expr = None
    for label, lo, hi in AGE_BRACKETS:
        cond = age.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OLDEST_BRACKET)


def iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def plan_year_bounds(start: Column, month: int = 3, day: int = 1) -> tuple[Column, Column]:
    """First and last day of the contract plan year holding ``start``.

    The year runs from month/day to the day before the next start, so a
    March start ends on Feb 28 or, in leap years, Feb 29.
    """
    y = F.year(start)
    this_start = F.make_date(y, F.lit(month), F.lit(day))
    first_year = F.when(start >= this_start, y).otherwise(y - 1)
    first = F.make_date(first_year, F.lit(month), F.lit(day))
    last = F.date_sub(F.make_date(first_year + 1, F.lit(month), F.lit(day)), 1)
    return first, last


def plan_year_label(start: Column, end: Column, month: int = 3, day: int = 1) -> Column:
    """'YYYY-MM-DD_YYYY-MM-DD' of the plan year wholly containing [start, end]; else NULL."""
    first, last = plan_year_bounds(start, month, day)
    return F.when(start.isNotNull() & end.isNotNull() & (end <= last), F.concat(iso(first), F.lit("_"), iso(last)))


def period_label_bounds(label: Column) -> tuple[Column, Column]:
    """Start and end dates of a 'YYYY-MM-DD_YYYY-MM-DD' label."""
    return (
        F.substring(label, 1, 10).try_cast("date"),
        F.substring_index(label, "_", -1).try_cast("date"),
    )


def rolling_period_index(claim_date: Column, anchor: Column, months: int = 12) -> Column:
    """Index k >= 0 of the period add_months(A, -(k+1)N) < d <= add_months(A, -kN)."""
    diff = (F.year(anchor) - F.year(claim_date)) * 12 + (F.month(anchor) - F.month(claim_date))
    k0 = F.floor(diff / F.lit(months)).cast("int")
    return F.when(claim_date > F.add_months(anchor, -k0 * months), k0 - 1).otherwise(k0)


def window_start(reference_date: dt.date, days: int, snap_to_month: bool = False) -> dt.date:
    """R minus ``days``, optionally moved back to the first of its month (a parameter, not data)."""
    d = reference_date - dt.timedelta(days=days)
    return d.replace(day=1) if snap_to_month else d
