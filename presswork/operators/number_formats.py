"""Read amounts whose columns mix '1.234,56' and '1,234.56'.

A single cell such as '1.234' does not say whether its mark separates
thousands or decimals, but the other cells of its column usually do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from presswork.functions.convert import decimal_mark, has_open_mark, to_decimal, to_decimal_by_mark


def number_formats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how its cells write numbers, counted over all rows.

    ``decimal_mark`` is the mark that more cells prove, NULL when none does or
    as many prove the other. ``ambiguous`` cells prove nothing by themselves
    and are read by the column's mark. ``lost`` cells have no value without it.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text")) for c in columns]))
    each = df.select(cells.alias("cell")).select("cell.*").withColumn("mark", decimal_mark("text"))
    counted = each.groupBy("column_name").agg(
        F.count_if(F.col("text").rlike("[0-9]")).alias("cells"),
        F.count_if(F.col("mark") == ",").alias("comma"),
        F.count_if(F.col("mark") == ".").alias("point"),
        F.count_if(has_open_mark("text")).alias("ambiguous"),
        F.count_if(to_decimal("text").isNull() & to_decimal_by_mark("text", F.col("mark")).isNotNull()).alias("lost"),
    )
    mark = F.when(F.col("comma") > F.col("point"), ",").when(F.col("point") > F.col("comma"), ".")
    return counted.withColumn("decimal_mark", mark)


def read_numbers(df: DataFrame, columns: list[str], precision: int = 18, scale: int = 2) -> DataFrame:
    """``df`` with the named text columns as decimals, each by its own column's format."""
    marks = {r.column_name: r.decimal_mark for r in number_formats(df, columns).collect()}  # one row per column
    read = lambda c: to_decimal_by_mark(c, F.lit(marks.get(c)).cast("string"), precision, scale)
    return df.withColumns({c: read(c) for c in columns})
