"""Reshaping operators: list columns to bridge rows, rule-based repair and
categorisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_id_list(df: DataFrame, key_cols: list[str], list_col: str, out: str = "element") -> DataFrame:
    """One row per distinct (key, element) of a comma-separated id list.

    Elements are trimmed; blanks and '0' are dropped.
    """
    elems = df.select(*key_cols, F.explode_outer(F.split(F.col(list_col), ",")).alias("_raw"))
    trimmed = elems.select(*key_cols, F.trim(F.col("_raw")).alias(out))
    return trimmed.where(F.col(out).isNotNull() & (F.col(out) != "") & (F.col(out) != "0")).distinct()


def repair_exclusive(
    df: DataFrame,
    groups: list[list[str]],
    check,
    variant_col: str = "variant",
) -> DataFrame:
    """Repair rows that break an exclusivity check by narrowing column groups.

    ``check(values)`` takes a dict column-name -> Column and returns a boolean
    Column. A row that passes as it is keeps its values with variant 0. Other
    rows try each group in turn, always from the original row: within a
    group the first non-NULL column, in the group's order, keeps its value and
    the rest become NULL. The first variant that passes is taken, numbered
    from 1; a row that no variant fixes keeps its values with a NULL variant.
    """
    cols = sorted({c for g in groups for c in g})
    original = {c: F.col(c) for c in cols}

    def variant(group: list[str]) -> dict[str, Column]:
        first = F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(c)) for c in group])
        v = dict(original)
        for c in group:
            v[c] = F.when(first == c, F.col(c))
        return v

    candidates = [variant(g) for g in groups]
    passes = [check(original)] + [check(v) for v in candidates]
    chosen = F.coalesce(*[F.when(p, F.lit(i)) for i, p in enumerate(passes)])
    out = df.withColumn(variant_col, chosen)
    for c in cols:
        expr = F.col(c)
        for i, v in reversed(list(enumerate(candidates, start=1))):
            expr = F.when(F.col(variant_col) == i, v[c]).otherwise(expr)
        out = out.withColumn("_rep_" + c, expr)
    for c in cols:
        out = out.withColumn(c, F.col("_rep_" + c)).drop("_rep_" + c)
    return out


def at_most_one(columns: list[str]):
    """An exclusivity check: at most one of ``columns`` is non-NULL."""

    def check(values: dict[str, Column]) -> Column:
        n = sum((F.when(values[c].isNotNull(), 1).otherwise(0) for c in columns), F.lit(0))
        return n <= 1

    return check


@dataclass(frozen=True)
class TextRule:
    """A categorisation rule: any of ``include`` patterns, none of ``exclude``.

    Patterns are SQL ILIKE patterns ('%' any run), matched against the whole value.
    """

    number: int
    category: int
    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()

    def matches(self, text: Column) -> Column:
        inc = F.lit(False)
        for p in self.include:
            inc = inc | text.ilike(p)
        exc = F.lit(False)
        for p in self.exclude:
            exc = exc | text.ilike(p)
        return F.coalesce(inc & ~exc, F.lit(False))


def first_matching_rule(text: Column, rules: list[TextRule]) -> tuple[Column, Column]:
    """(category, rule number) of the first rule that matches, else NULLs."""
    cat = F.lit(None).cast("bigint")
    num = F.lit(None).cast("int")
    for r in reversed(rules):
        m = r.matches(text)
        cat = F.when(m, F.lit(r.category).cast("bigint")).otherwise(cat)
        num = F.when(m, F.lit(r.number)).otherwise(num)
    return cat, num
