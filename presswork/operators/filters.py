"""Row filters and labelled counts for dashboards and ad-hoc questions.

Filters are plain predicates, so Catalyst pushes equality and range parts
down into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswork.operators.periods import moment

# Filter operators of filter_rows.
FILTER_OPS = ("eq", "neq", "gt", "lt", "is", "ilike")


def filter_predicate(col: str, op: str, value) -> Column:
    """One filter: equal, not equal, greater, less, IS (NULL or a flag) or
    case-insensitive contains."""
    c = F.col(col)
    if op == "eq":
        return c == F.lit(value)
    if op == "neq":
        return c != F.lit(value)
    if op == "gt":
        return c > F.lit(value)
    if op == "lt":
        return c < F.lit(value)
    if op == "is":
        return c.isNull() if value is None else c.eqNullSafe(F.lit(value))
    if op == "ilike":
        return F.lower(c).contains(str(value).lower())
    raise ValueError(f"unknown filter operator {op!r} (known: {', '.join(FILTER_OPS)})")


def filter_rows(
    df: DataFrame,
    filters: list[tuple[str, str, object]] = (),
    date_col: str | None = None,
    start: dt.date | dt.datetime | None = None,
    end: dt.date | dt.datetime | None = None,
) -> DataFrame:
    """Rows meeting every ``(column, op, value)`` filter and the date range.

    A filter whose value is None is skipped (except ``is``). The date range is
    half-open, ``[start, end)``; either side may be open.
    """
    cond = F.lit(True)
    for col, op, value in filters:
        if value is None and op != "is":
            continue
        cond = cond & filter_predicate(col, op, value)
    if date_col is not None:
        if start is not None:
            cond = cond & (F.col(date_col) >= _bound(start))
        if end is not None:
            cond = cond & (F.col(date_col) < _bound(end))
    return df.where(cond)


def _bound(value) -> Column:
    return moment(value) if isinstance(value, dt.date) else F.lit(value)


def lookup_rows(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``: a point lookup pushed to the scan."""
    return df.where(F.col(key) == F.lit(value))


def count_by(df: DataFrame, dims: list[str], measures: dict[str, Column] | None = None) -> DataFrame:
    """Row count (and optional aggregate measures) per combination of ``dims``;
    NULL is a group of its own."""
    aggs = [F.count(F.lit(1)).alias("count")] + [m.alias(n) for n, m in (measures or {}).items()]
    return df.groupBy(*dims).agg(*aggs)


def labelled_counts(df: DataFrame, probes: dict[str, Column]) -> DataFrame:
    """One row of counts, one column per labelled predicate, in one pass."""
    return df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in probes.items()])
