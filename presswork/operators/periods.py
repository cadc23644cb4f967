"""Reporting periods: half-open [start, end) date ranges, computed from an
as-of date. Weeks start on Monday. 'This week', 'this year' and the 'last N'
periods have no end."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(at: dt.date | dt.datetime) -> Column:
    """A point in time without zone, the same whatever zone the Python process runs in."""
    return F.lit(at.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    name: str
    start: dt.date | None
    end: dt.date | None

    def contains(self, ts: Column) -> Column:
        cond = F.lit(True)
        if self.start is not None:
            cond = cond & (ts >= moment(self.start))
        if self.end is not None:
            cond = cond & (ts < moment(self.end))
        return F.coalesce(cond, F.lit(False))


def add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    year, month = d.year + y, m + 1
    last = [31, 29 if year % 4 == 0 and (year % 100 != 0 or year % 400 == 0) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
    return dt.date(year, month, min(d.day, last[month - 1]))


def year(y: int) -> Period:
    return Period(str(y), dt.date(y, 1, 1), dt.date(y + 1, 1, 1))


def month(y: int, m: int) -> Period:
    start = dt.date(y, m, 1)
    return Period(f"month_{y}_{m:02d}", start, add_months(start, 1))


def named_period(name: str, as_of: dt.date) -> Period:
    """The period called ``name`` relative to ``as_of``.

    Names: today, yesterday, this_week, last_week, this_month, last_month,
    this_year, last_year, last_<N>_days, last_<N>_months, month_<yyyy>_<mm>.
    """
    day = dt.timedelta(days=1)
    monday = as_of - dt.timedelta(days=as_of.weekday())
    first = as_of.replace(day=1)
    if name == "today":
        return Period(name, as_of, as_of + day)
    if name == "yesterday":
        return Period(name, as_of - day, as_of)
    if name == "this_week":
        return Period(name, monday, None)
    if name == "last_week":
        return Period(name, monday - 7 * day, monday)
    if name == "this_month":
        return Period(name, first, add_months(first, 1))
    if name == "last_month":
        return Period(name, add_months(first, -1), first)
    if name == "this_year":
        return Period(name, dt.date(as_of.year, 1, 1), None)
    if name == "last_year":
        return Period(name, dt.date(as_of.year - 1, 1, 1), dt.date(as_of.year, 1, 1))
    parts = name.split("_")
    if len(parts) == 3 and parts[0] == "last" and parts[1].isdigit():
        n = int(parts[1])
        if parts[2] == "days":
            return Period(name, as_of - n * day, None)
        if parts[2] == "months":
            return Period(name, add_months(as_of, -n), None)
    if len(parts) == 3 and parts[0] == "month" and parts[1].isdigit() and parts[2].isdigit():
        p = month(int(parts[1]), int(parts[2]))
        return Period(name, p.start, p.end)
    raise ValueError(f"unknown period {name!r}")
