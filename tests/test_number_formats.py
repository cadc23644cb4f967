"""Amounts with thousands marks, lossy encoding repair and counted writes."""

from decimal import Decimal

from pyspark.sql import functions as F

from presswork.functions.text import repair_mojibake_lossy
from presswork.operators.number_formats import number_formats, read_numbers
from presswork.sources.sinks import write_tables


def test_columns_are_read_by_the_marks_that_their_cells_prove(spark):
    comma = ["1.234,56", "1.234", "12,5", "R$ 1.234.567", "-3,00", "7", None, "", "0.5"]
    point = ["1,234.56", "1,234", "12.5", "1,234,567", "-3.00", "x", "1234.567", "0,5", "8%"]
    df = spark.createDataFrame(list(zip(range(9), comma, point, ["1.234"] * 9, strict=True)), "id int, a string, b string, c string")
    got = {r.column_name: r for r in number_formats(df, ["a", "b", "c"]).collect()}
    assert [tuple(got["a"])[1:], tuple(got["b"])[1:]] == [(7, 4, 1, 1, 2, ","), (8, 1, 5, 1, 2, ".")]
    assert tuple(got["c"])[1:] == (9, 0, 0, 9, 0, None)
    rows = read_numbers(df, ["a", "b", "c"]).orderBy("id").collect()
    number = lambda *values: [None if v is None else Decimal(v) for v in values]
    assert [r.a for r in rows] == number("1234.56", "1234", "12.5", "1234567", "-3", "7", None, None, "0.5")
    assert [r.b for r in rows] == number("1234.56", "1234", "12.5", "1234567", "-3", None, "1234.57", "0.5", "8")
    assert {r.c for r in rows} == {Decimal("1.23")}


def test_lossy_repair_drops_only_what_cannot_be_read(spark):
    # Deliberately damaged text, made up for the test.
    said = ["SÃO JoÃ£o", "JoÃ£o", "CÃ¢mara ☃", "â☃", "plain ☃", "a�b", None, ""]
    got = spark.createDataFrame(list(enumerate(said)), "id int, s string").orderBy("id").select(repair_mojibake_lossy(F.col("s")).alias("s"))
    assert [r.s for r in got.collect()] == ["SO João", "João", "Câmara ", "â☃", "plain ☃", "ab", None, ""]


def test_tables_written_together_report_their_rows(spark, scratch):
    tables = {f"{scratch}/t{n}": spark.range(n).repartition(3) for n in (0, 1, 50, 7)}
    assert write_tables(tables) == {f"{scratch}/t{n}": n for n in (0, 1, 50, 7)}
    assert all(spark.read.parquet(path).count() == int(path.rsplit("t", 1)[1]) for path in tables)
