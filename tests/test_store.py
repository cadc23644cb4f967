"""Stored tables that change in part, and comparing snapshots. All rows are made up for these tests."""

import pytest

from presswork.operators.changes import changed_rows
from presswork.plans.incremental import load_changes
from presswork.sources.store import Reference, TableStore, not_stored, refresh_together


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, a string, b string")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def store(spark, scratch):
    found = TableStore(spark, f"{scratch}/store", rows_per_bucket=10)
    found.replace({"t": table(spark, [(i, f"a{i}", None) for i in range(200)])})
    return found


def test_change_writes_only_its_buckets_and_nothing_twice(spark, store):
    change = table(spark, [(5, None, "new"), (6, "a6", None), (1000, "x", "y")])
    gone = spark.createDataFrame([(7,), (5000,)], "id long")
    before = store.state()
    written = store.change("t", change, gone)
    assert 1 <= len(written) <= 3 < before[1]["t"][0].buckets
    want = {i: (i, f"a{i}", None) for i in range(200)} | {5: (5, None, "new"), 1000: (1000, "x", "y")}
    del want[7]
    assert rows_of(store.read("t")) == sorted(want.values(), key=str)
    after = store.state()
    assert after[0] == before[0] + 1
    assert store.change("t", change, gone) == [] and store.state() == after


def test_changed_rows_name_the_columns(spark):
    before = table(spark, [(1, "x", None), (2, None, "x"), (3, "same", None), (4, "gone", "")])
    after = table(spark, [(1, None, "x"), (2, None, " x"), (3, "same", None), (5, "new", None)])
    got = {r.id: (r.change, r.columns) for r in changed_rows(before, after).collect()}
    assert got == {1: ("updated", ["a", "b"]), 2: ("updated", ["b"]), 4: ("deleted", []), 5: ("inserted", [])}
    assert changed_rows(after, after).count() == 0


def test_loading_changes_gives_the_new_snapshot_and_then_nothing(spark, store):
    tonight = {"t": table(spark, [(i, f"a{i}" if i % 50 else "changed", None) for i in range(3, 210)])}
    changes = load_changes(store, tonight)
    assert {r.mudanca for r in changes.collect()} == {"inserted", "deleted", "updated"}
    assert rows_of(store.read("t")) == rows_of(tonight["t"])
    version = store.state()[0]
    assert load_changes(store, tonight).count() == 0 and store.state()[0] == version


def test_refresh_that_leaves_orphans_publishes_nothing(spark, scratch):
    orders = lambda ids: spark.createDataFrame([(i,) for i in ids], "id long")
    lines = lambda pairs: spark.createDataFrame(pairs, "id long, pedido long")
    store = TableStore(spark, f"{scratch}/pair")
    store.replace({"orders": orders([1, 2]), "lines": lines([(10, 1), (11, 2), (12, 0), (13, 99), (14, None)])})
    check = [Reference("lines", "pedido", "orders")]
    known = {"orders": orders([1, 2, 3])}
    new = {"orders": orders([2, 3]), "lines": lines([(11, 2), (15, 3), (13, 99)])}
    version = store.state()[0]
    for part in ({"orders": new["orders"]}, {"lines": new["lines"]}):
        report = refresh_together(store, part, check, known).first()
        assert (report.orphans, report.published) == (1, False) and store.state()[0] == version
    assert not refresh_together(store, new, check, known, dry_run=True).first().published and store.state()[0] == version
    assert refresh_together(store, new, check, known).first().published
    assert rows_of(store.read("lines")) == [(11, 2), (13, 99), (15, 3)] and store.read("orders").count() == 2


def test_new_rows_are_found_without_carrying_whole_rows(spark):
    stored = spark.createDataFrame([(1, "a", None), (2, None, "b"), (3, "c", "d")], "id bigint, x string, y string").selectExpr("*", "0 _bucket")
    incoming = spark.createDataFrame([(1, "a", None), (2, "b", None), (4, "c", "d")], "id int, x string, y string").selectExpr("*", "0 _bucket")
    found = not_stored(incoming, stored, "id")
    assert found.columns == ["id", "_bucket"] and sorted(r.id for r in found.collect()) == [2, 4]


def test_a_branch_starts_with_the_same_tables_and_goes_its_own_way(spark, scratch):
    first = TableStore(spark, f"{scratch}/first")
    first.replace({"t": spark.range(5)})
    branch = first.branch(f"{scratch}/branch")
    assert branch.read("t").count() == 5 and branch.state()[1] == first.state()[1]
    branch.replace({"t": spark.range(2)})
    assert (first.read("t").count(), branch.read("t").count()) == (5, 2)
