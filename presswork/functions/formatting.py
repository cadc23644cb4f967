"""Brazilian display formats for reports.

Every number is rounded half up once, to the digits shown; its sign follows
the rounded value. ``plus`` also marks zero and positive values, for changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number_text(c: Column, digits: int, before: str, after: str, missing: str, plus: bool) -> Column:
    r = F.round(c, digits)
    sign = F.when(r < 0, F.lit("-")).otherwise(F.lit("+" if plus else ""))
    grouped = F.translate(F.format_number(F.abs(r), digits), ",.", ".,")
    return F.coalesce(F.concat(sign, F.lit(before), grouped, F.lit(after)), F.lit(missing))


def brl(c: Column, missing: str = "N/D", plus: bool = False) -> Column:
    """'R$ 1.234,56' money text; negatives start with '-R$ '; NULL gives ``missing``."""
    return _number_text(c, 2, "R$ ", "", missing, plus)


def pct_text(c: Column, digits: int = 1, missing: str = "N/D", plus: bool = False) -> Column:
    """'12,3%' percent text; NULL gives ``missing``."""
    return _number_text(c, digits, "", "%", missing, plus)


def count_text(c: Column, missing: str = "N/D", plus: bool = False) -> Column:
    """'1.234' count text; NULL gives ``missing``."""
    return _number_text(c, 0, "", "", missing, plus)


def month_text(c: Column) -> Column:
    """'MM/yyyy' month text."""
    return F.date_format(c, "MM/yyyy")


def day_text(c: Column) -> Column:
    """'dd/MM/yyyy' date text."""
    return F.date_format(c, "dd/MM/yyyy")
