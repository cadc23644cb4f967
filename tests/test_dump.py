"""Restoring SQL dumps. The dumps, and the values that look like parts of one, are made up for these tests."""

import random

import pytest

from presswork.sources.dump import audit_dump, dump_ingest, end_state, restore_dump

ODD_VALUES = [
    None, "", "NULL", "it's", "a\\", "\\'", "x;\n-- y", "x;\n# y", "/* z", "*/", "(1, 'a');\nINSERT INTO `t` VALUES (9, 'b');", "a\n\nb", "`", '"', "--", "), (",
    "CREATE TABLE `u` (", "\r\n", "é東", "\\n", "''",
]


def quoted(value):
    return "NULL" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def dump_text(tables, rows_each):
    out = []
    for name, rows in tables.items():
        out.append(f"-- it's the table `{name}`\nCREATE TABLE `{name}` (\n  `id` bigint NOT NULL,\n  `a b` varchar(10) DEFAULT 'x,)',\n  `c` decimal(10,2),\n  PRIMARY KEY (`id`)\n) ENGINE=x;\n")
        for at in range(0, len(rows), rows_each):
            values = ", ".join(f"({i}, {quoted(a)}, {quoted(c)})" for i, a, c in rows[at : at + rows_each])
            out.append(f"-- rows; of '{name}\nINSERT INTO `{name}` VALUES {values};\nUNLOCK TABLES;\n")
    return "".join(out)


def made_up_tables():
    draw = random.Random(2)
    row = lambda i: (i, draw.choice(ODD_VALUES), draw.choice(ODD_VALUES) if i % 3 else "-5.00")
    return {"t": [row(i % 50) for i in range(120)], "u": [row(i) for i in range(40)], "empty": []}


@pytest.mark.parametrize("rows_each, block", [(1, 100_000), (25, 100_000), (7, 157), (1000, 61)])
def test_whole_dump_comes_back_row_for_row(spark, scratch, rows_each, block):
    tables = made_up_tables()
    with open(f"{scratch}/dump.sql", "w", encoding="utf-8", newline="") as f:
        f.write(dump_text(tables, rows_each))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        got = restore_dump(spark, f"{scratch}/dump.sql", f"{scratch}/raw").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    key = lambda r: tuple((x is None, x or "") for x in r)
    for name, rows in tables.items():
        want = sorted(((str(i), a, c) for i, a, c in rows), key=key)
        assert sorted((tuple(r.valores) for r in got if r.tabela == name), key=key) == want
        stored = spark.read.parquet(f"{scratch}/raw/{name}.parquet")
        assert stored.columns == ["id", "a b", "c"]
        assert sorted(map(tuple, stored.collect()), key=key) == want
    assert all(r.id == r.valores[0] for r in got)


def test_listed_columns_and_rows_on_lines_of_their_own(spark, scratch):
    with open(f"{scratch}/dump.sql", "wb") as f:
        f.write(b"CREATE TABLE t (a int, b text);\nINSERT INTO t (b, a) VALUES\n('x;', 1), -- one\n('S\xc3O', 2),\n(_binary 'z', 3)\n;\nSET x = 1;\n")
    got = dump_ingest(spark, f"{scratch}/dump.sql", "t", scratch)
    assert sorted(map(tuple, got.collect())) == [("1", "x;"), ("2", "SÃO"), ("3", "z")]
    audit = audit_dump(spark, f"{scratch}/dump.sql", scratch).first()
    assert (audit.create_tables, audit.inserts, audit.invalid_utf8, audit.passed) == (1, 1, 1, True)


def test_unreadable_insert_is_an_error(spark, scratch):
    with open(f"{scratch}/dump.sql", "w") as f:
        f.write("CREATE TABLE t (a int);\nINSERT INTO t SELECT 1;\n")
    with pytest.raises(Exception, match="cannot read this part of the dump"):
        dump_ingest(spark, f"{scratch}/dump.sql", "t", scratch)


def test_states_between_lines():
    assert end_state(b"(1, 'a", b"") == b"'"
    assert end_state(b"b\\', '", b"'") == b""
    assert end_state(b"b'), ('c -- d') -- it's", b"'") == b""
    assert end_state(b"x /* y", b"") == b"/*"
    assert end_state(b"y */ 'z' # '", b"/*") == b""
    assert end_state(b"5 - 3 / 2 'a''", b"") == b"'"


def test_restored_tables_are_packed_tightly(spark, scratch):
    with open(f"{scratch}/packed.sql", "w") as f:
        f.write("CREATE TABLE t (a int);\nINSERT INTO t VALUES (1), (2);\n")
    restored = restore_dump(spark, f"{scratch}/packed.sql", f"{scratch}/packed")
    assert restored.count() == 2 and all(f.endswith(".zstd.parquet") for f in restored.inputFiles())
