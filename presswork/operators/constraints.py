"""Constraint enforcement: split a table into accepted and rejected rows.

Each rule is a named predicate that is true when a row breaks it. All rules
are evaluated in one pass, so a rejected row lists every rule it breaks and
the split does not depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named constraint; ``broken`` is true on rows that violate it."""

    name: str
    broken: Column


def violations(rules: list[Rule]) -> Column:
    """Names of the broken rules, in alphabetical order; empty when none."""
    ordered = sorted(rules, key=lambda r: r.name)
    if not ordered:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(r.broken, F.lit(r.name)) for r in ordered]))


def enforce(df: DataFrame, rules: list[Rule], column: str = "violations") -> DataFrame:
    """Add the ``violations`` array and an ``accepted`` flag to every row."""
    return df.withColumn(column, violations(rules)).withColumn("accepted", F.size(F.col(column)) == 0)


@dataclass
class Split:
    """The two sides of an enforced table."""

    accepted: DataFrame
    rejected: DataFrame


def split(checked: DataFrame, column: str = "violations") -> Split:
    """Accepted and rejected rows of an :func:`enforce` result."""
    return Split(
        accepted=checked.where(F.col("accepted")).drop(column, "accepted"),
        rejected=checked.where(~F.col("accepted")).drop("accepted"),
    )


def quarantine(rejected: DataFrame, table: str, legacy_id: str = "id", column: str = "violations") -> DataFrame:
    """Quarantine rows: table, legacy id as text and the reasons."""
    return rejected.select(
        F.lit(table).alias("table_name"),
        F.col(legacy_id).cast("string").alias("legacy_id"),
        F.col(column).alias("reasons"),
    )
