import html
import random
import uuid

from pyspark.sql import functions as F

from presswork.functions import convert, formatting, keys, text


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def many(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, " + schema)
    return [r.r for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def test_clean_string(spark):
    assert many(spark, convert.clean_string, ["  a ", "", "None", "null", "NULL", None, "\t x "]) == [
        "a", None, None, None, "NULL", None, "x"]


def test_booleans(spark):
    vals = ["1", "true", " T ", "yes", "s", "sim", "2", "3", "nao", "", "none", "NULL", None, "false"]
    assert many(spark, convert.to_bool, vals) == [True] * 7 + [False, False, None, None, None, None, False]
    assert many(spark, convert.to_flag, ["", None, "sim"]) == [False, False, True]


def test_integers(spark):
    assert many(spark, convert.to_int, ["3.9", "-3.9", "3,9", "1e3", " 7 ", "abc", "1d", None, ""]) == [
        3, -3, None, 1000, 7, None, None, None, None]


def test_decimals_and_money(spark):
    vals = ["8%", "R$ 12,50", "1.234,56", "-5.00", "12", "", None, "12.345", "abc"]
    dec = many(spark, convert.to_decimal, vals)
    assert [None if d is None else str(d) for d in dec] == ["8.00", "12.50", None, "-5.00", "12.00", None, None, "12.35", None]
    money = many(spark, convert.to_money, vals)
    assert [str(m) for m in money] == ["8.00", "12.50", "0.00", "0.00", "12.00", "0.00", "0.00", "12.35", "0.00"]


def test_timestamps(spark):
    vals = ["2024-01-05 10:20:30", "2024-01-05T10:20:30Z", "2024-01-05", "0000-00-00 00:00:00", "05/04/2026",
            "2024-02-30 00:00:00", "", None, "20240105"]
    out = many(spark, convert.to_timestamp, vals)
    assert [None if o is None else o.isoformat() for o in out] == [
        "2024-01-05T10:20:30", "2024-01-05T10:20:30", "2024-01-05T00:00:00", None, None, None, None, None, None]


def test_instalment_digits(spark):
    q = many(spark, convert.first_digit_run, ["0", "3x", "", "10 vezes", "1x de 50,00", None])
    assert q == [0, 3, None, 10, 1, None]


def test_uuid5_matches_python(spark):
    assert one(spark, lambda c: keys.uuid5(c), "customers:123") == "942f0840-e832-56f2-a52c-ad4426306290"
    rnd = random.Random(7)
    names = [f"t{rnd.randint(0, 9)}:{rnd.randint(0, 10**9)}" for _ in range(200)] + ["ação:é", "x:" + "y" * 300]
    got = many(spark, keys.uuid5, names)
    want = [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]
    assert got == want


def test_legacy_key_skips_unusable_ids(spark):
    out = many(spark, lambda c: keys.legacy_key("orders", c), [123, 0, None], "v bigint")
    assert out == [str(uuid.uuid5(uuid.NAMESPACE_DNS, "orders:123")), None, None]


def test_mojibake_strict(spark):
    vals = ["JoÃ£o", "SÃO PAULO", "Câmara", "plain", None, "Ã☃"]
    assert many(spark, text.repair_mojibake, vals) == ["João", "SÃO PAULO", "Câmara", "plain", None, "Ã☃"]
    assert many(spark, text.mojibake_repaired, vals) == [True, False, False, False, False, False]


def test_html_entities_match_stdlib(spark):
    vals = ["F&amp;A", "&eacute;&ccedil;&#233;&#x41;", "no entity", "&notanentity;", "&amp;amp;", None, "&NotEqualTilde;"]
    got = many(spark, text.html_unescape, vals)
    assert got == [None if v is None else html.unescape(v) for v in vals]


def test_clean_text_vectors(spark):
    names = ["F&amp;A", "D\\'VYMME", "********", "Maria    da   Silva", "  -JoÃ£o Silva-. ",
             "Ana ana@mail.test (11) 99999-8888", "null", "x\x01y", "Café \\\"Bar\\\""]
    out = many(spark, lambda c: text.clean_text(c, name_like=True), names)
    assert out == ["F&A", "D'VYMME", None, "Maria da Silva", "João Silva", "Ana (", None, "x y", 'Café "Bar"']
    once = many(spark, lambda c: text.clean_text(c, name_like=True), names)
    twice = many(spark, lambda c: text.clean_text(c, name_like=True), [o for o in once])
    assert once == twice


def test_contacts_only_in_names(spark):
    v = "Rua A rua@correio.test 123456789"
    assert one(spark, lambda c: text.clean_text(c), v) == v
    assert one(spark, lambda c: text.clean_text(c, name_like=True), v) == "Rua A"


def test_strip_symbols(spark):
    vals = ["CartÃ£o_Visita", "100% Papel", "Normal", "A@B$C"]
    assert many(spark, text.strip_symbols, vals) == ["Cartão Visita", "100 Papel", "Normal", "A B C"]


def test_decode_mixed(spark):
    df = spark.createDataFrame([(1, "João".encode("latin1")), (2, "João".encode("utf-8")), (3, b"plain")], "i int, b binary")
    out = [r.t for r in df.select("i", text.decode_mixed(F.col("b")).alias("t")).orderBy("i").collect()]
    assert out == ["João", "João", "plain"]


def test_brl_format(spark):
    vals = [1234.5, -0.5, 0.0, 1234567.891, None, 0.005]
    out = many(spark, lambda c: formatting.brl(c), vals, "v double")
    assert out == ["R$ 1.234,50", "-R$ 0,50", "R$ 0,00", "R$ 1.234.567,89", "N/D", "R$ 0,01"]
