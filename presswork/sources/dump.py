"""SQL dumps read back into raw rows, in parallel and without losing a row.

A dump is read line by line from splittable files. Whether a line begins inside
a quoted value or a comment depends on everything before it, so each block of a
file is first read for every state it could begin in. The blocks' results, a few
short rows each, are combined in order; then every block knows its true state
and is read a second time, for its rows. A statement's rows may be spread over
lines and blocks. A line that a value carries over a block's end is put together
from its parts.

Statements have to begin on a line of their own, as dump tools write them;
anything that looks like an INSERT but cannot be read is an error, never skipped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.operators.totals import side_by_side
from presswork.sources.sinks import new_run_id

_TEXT = rb"'(?:[^'\\]++|\\.|'')*+'"
_COMMENT = rb"/\*(?:[^*]++|\*(?!/))*+\*/"

# What a line can begin or end in besides plain text, and how each of them ends.
CLOSERS = {
    b"'": re.compile(rb"(?:[^'\\]++|\\.|'')*+'", re.S),
    b'"': re.compile(rb'(?:[^"\\]++|\\.|"")*+"', re.S),
    b"`": re.compile(rb"[^`]*+`", re.S),
    b"/*": re.compile(rb"(?:[^*]++|\*(?!/))*+\*/", re.S),
}
PLAIN = b""
LINE_COMMENT = rb"(?:--(?=\s|\Z)|#)"
CLOSED = re.compile(rb"(?:[^'\"`/#\-]++|" + _TEXT + rb'|"(?:[^"\\]++|\\.|"")*+"|`[^`]*+`|' + _COMMENT + rb"|/(?!\*)|-(?!-(?:\s|\Z)))*+", re.S)

LEAD = re.compile(rb"(?:\s++|" + _COMMENT + rb";?|" + LINE_COMMENT + rb"[^\n]*+)*+", re.S)
INSERT = re.compile(rb"(?:INSERT(?:\s+IGNORE)?|REPLACE)\s+INTO\s+`?([^`\s(]+)`?\s*(?:\(([^)]*)\)\s*)?VALUES\s*", re.I)
CREATE = re.compile(rb"CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?`?([^`\s(]+)`?\s*\(\s*", re.I)
NO_COLUMN = rb"(?!(?i:PRIMARY|UNIQUE|KEY|INDEX|FULLTEXT|SPATIAL|CONSTRAINT|FOREIGN|CHECK)\b)"
COLUMN = re.compile(NO_COLUMN + rb"(`[^`]+`|[^`\s(),;]+)(?:[^,()']++|" + _TEXT + rb"|\((?:[^()']++|" + _TEXT + rb")*+\))*+,?", re.S)
ROW = re.compile(rb"\(((?:" + _TEXT + rb"|[^'()]++|\([^()']*+\))*+)\)\s*+([,;]?)", re.S)
VALUE = re.compile(rb"(?:_[a-z0-9]+\s*)?" + _TEXT + rb"|[^',\s](?:[^',(]++|\([^()]*+\))*+", re.S)
ESCAPE = re.compile(rb"\\(.)|''", re.S)

# Escapes that stand for control characters; any other escaped character stands for itself.
CONTROL_ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"0": b"\x00", b"Z": b"\x1a", b"b": b"\b"}


def end_state(line: bytes, state: bytes) -> bytes:
    """The state at the end of a line that begins in ``state``."""
    at = 0
    while True:
        if state:
            closed = CLOSERS[state].match(line, at)
            if not closed:
                return state
            at = closed.end()
        at = CLOSED.match(line, at).end()
        if at == len(line) or line[at : at + 1] in b"#-":
            return PLAIN
        state = b"/*" if line[at : at + 1] == b"/" else line[at : at + 1]
        at += len(state)


def ends_statement(line: bytes, state: bytes = PLAIN) -> bool:
    """Whether a line that begins in ``state`` and ends in plain text ends a statement too."""
    return line.rstrip().endswith(b";") and (bool(state) or LEAD.match(line).end() < len(line))


def decode(text: bytes) -> str:
    """UTF-8 where valid, else latin1; old dumps hold both."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode("latin-1")


def read_value(token: bytes) -> str | None:
    if not token.endswith(b"'"):
        return None if token.strip().upper() == b"NULL" else decode(token.strip())
    inner = token[token.index(b"'") + 1 : -1]
    if b"\\" in inner or b"''" in inner:
        inner = ESCAPE.sub(lambda m: CONTROL_ESCAPES.get(m[1], m[1]) if m[1] else b"'", inner)
    return decode(inner)


def names(listed: bytes | None) -> list[str] | None:
    return [decode(c.strip(b" \t\r\n`")) for c in listed.split(b",")] if listed else None


class Reader:
    """Reads whole lines of statements; ``header`` is the beginning of the statement that a line goes on with."""

    def __init__(self, header: bytes = b""):
        self.header = header

    def read(self, line: bytes) -> Iterator[tuple[str, str, list[str | None] | None, list[str] | None]]:
        """(kind, table, values, listed columns) of all that begins in a line; kinds are create, column, insert and row."""
        at = LEAD.match(line).end()
        for kind, pattern in (("insert", INSERT), ("create", CREATE)):
            if begun := pattern.match(line, at):
                self.header, at = begun[0], begun.end()
                yield kind, decode(begun[1]), None, None
        insert, create = INSERT.match(self.header), CREATE.match(self.header)
        if insert:
            table, listed = decode(insert[1]), names(insert[2])
            while row := ROW.match(line, at):
                yield "row", table, [*map(read_value, VALUE.findall(row[1]))], listed
                at = LEAD.match(line, row.end()).end()
                if row[2] == b";":
                    break
        while create and (column := COLUMN.match(line, at)):
            yield "column", decode(create[1]), [decode(column[1].strip(b"`"))], None
            at = LEAD.match(line, column.end()).end()
        rest = line[at : at + 60].upper()
        if ends_statement(line):
            self.header = b""
        if rest.startswith((b"INSERT", b"REPLACE INTO")) or (insert and rest.strip(b"; \r\n")):
            raise ValueError(f"cannot read this part of the dump: {decode(line[at : at + 60])!r}")


def _lines(spark: SparkSession, path: str) -> DataFrame:
    read = spark.read.option("lineSep", "\n").text(path)
    return read.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], bytes]]:
    for batch in batches:
        for file, block, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield (file, block), line


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every block and state it could begin in: the state it ends in, the last
    statement begun in it, and whether any line begins in plain text."""
    kinds = {"file": pa.string(), "block": pa.int64(), "start": pa.binary(), "end": pa.binary(), "header": pa.binary(), "fresh": pa.bool_()}
    ends: dict = {}
    for block, line in _blocks(batches):
        known = ends.setdefault(block, {s: (s, None, False) for s in (PLAIN, *CLOSERS)})
        after = {s: end_state(line, s) for s in {state for state, *_ in known.values()}}
        body = LEAD.match(line).end()
        begun = INSERT.match(line, body) or CREATE.match(line, body)
        for start, (state, header, fresh) in known.items():
            header = begun[0] if begun and not state else header
            header = b"" if not after[state] and ends_statement(line, state) else header
            known[start] = after[state], header, fresh or not state
    rows = [(*block, start, *end) for block, known in ends.items() for start, end in known.items()]
    yield pa.RecordBatch.from_pylist([dict(zip(kinds, r, strict=True)) for r in rows], pa.schema(kinds))


def block_starts(ends: list) -> dict[tuple[str, int], tuple[bytes, bytes, int]]:
    """For each block its state, the statement it goes on with, and the block where its first line began."""
    found, blocks = {}, {}
    for r in ends:
        blocks.setdefault((r.file, r.block), {})[bytes(r.start)] = r
    before = None
    for file, block in sorted(blocks):
        if before is None or before[0] != file:
            state, header, owner = PLAIN, b"", block
        found[file, block] = state, header, owner
        end = blocks[file, block][state]
        state, header, owner = bytes(end.end), header if end.header is None else bytes(end.header), block if end.fresh else owner
        before = file, block
    return found


_ENTRY = {
    "kind": pa.string(), "tabela": pa.string(), "valores": pa.list_(pa.string()), "listed": pa.list_(pa.string()),
    "file": pa.string(), "block": pa.int64(), "n": pa.int64(), "header": pa.binary(), "part": pa.binary(),
}
_ENTRY_TYPE = "kind string, tabela string, valores array<string>, listed array<string>, file string, block long, n long, header binary, part binary"
_BATCH_ROWS = 2000


def _batched(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held = []
    for entry in entries:
        held.append(entry)
        if len(held) == _BATCH_ROWS:
            yield _batch(held)
            held = []
    if held:
        yield _batch(held)


def _batch(held: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held, strict=True), _ENTRY.values(), strict=True)], list(_ENTRY))


def _entries(starts):
    """All entries of the lines that lie whole in a block, and the parts of the others."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        now, n, held, reader, owner = None, 0, [], None, 0
        for block, line in _blocks(batches):
            if block != now:
                yield from part(now, held, reader, owner)
                now, n, held = block, 0, []
                state, header, owner = starts.value[block]
                reader, carried = Reader(header), bool(state)
                owner = owner if carried else block[1]
            held.append(line)
            before, state = state, end_state(line, state)
            if state:
                continue
            if carried:
                yield from part(now, held, reader, owner)
                carried = False
                if ends_statement(line, before):
                    reader.header = b""
            else:
                for entry in reader.read(b"\n".join(held)):
                    n += 1
                    yield *entry, *now, n, None, None
            held, owner = [], now[1]
        yield from part(now, held, reader, owner)

    def part(now, held, reader, owner) -> Iterator[tuple]:
        if held:
            yield "part", None, None, None, now[0], owner, now[1], reader.header, b"\n".join(held)

    return lambda batches: _batched(entries(batches))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of lines put together from their parts."""

    def entries() -> Iterator[tuple]:
        for batch in batches:
            for r in batch.to_pylist():
                whole = b"\n".join(p["part"] for p in r["parts"])
                for n, entry in enumerate(Reader(r["parts"][0]["header"]).read(whole)):
                    yield *entry, r["file"], r["block"], (1 << 40) + n, None, None

    return _batched(entries())


def read_dump(spark: SparkSession, path: str, work: str) -> DataFrame:
    """Everything in the dump file(s) at ``path``: one row per statement, column and row, by ``kind``.

    The entries are written to the folder ``work`` first, divided by table.
    """
    lines = _lines(spark, path)
    ends = lines.mapInArrow(_ends, "file string, block long, start binary, end binary, header binary, fresh boolean").collect()
    starts = spark.sparkContext.broadcast(block_starts(ends))
    base = f"{work}/dump-{new_run_id()}"
    lines.mapInArrow(_entries(starts), _ENTRY_TYPE).write.partitionBy("kind", "tabela").parquet(f"{base}/blocks", compression="zstd")
    found = spark.read.schema(_ENTRY_TYPE).parquet(f"{base}/blocks")
    parts = found.where(F.col("kind") == "part").groupBy("file", "block").agg(F.array_sort(F.collect_list(F.struct("n", "header", "part"))).alias("parts"))
    parts.mapInArrow(_joined, _ENTRY_TYPE).write.partitionBy("kind", "tabela").parquet(f"{base}/joined", compression="zstd")
    return found.where(F.col("kind") != "part").unionByName(spark.read.schema(_ENTRY_TYPE).parquet(f"{base}/joined"))


def table_columns(entries: DataFrame) -> dict[str, list[str]]:
    """The columns of each created table, in order; else those that its first INSERT lists."""
    place = F.struct("file", "block", "n")
    created = entries.where(F.col("kind") == "column").select("tabela", place.alias("at"), F.posexplode("valores").alias("k", "coluna"))
    found: dict[str, list[str]] = {}
    for r in created.orderBy("at").collect():
        if r.coluna not in found.setdefault(r.tabela, []):
            found[r.tabela].append(r.coluna)
    listed = entries.where((F.col("kind") == "row") & F.col("listed").isNotNull()).groupBy("tabela").agg(F.first("listed").alias("listed"))
    return {r.tabela: list(r.listed) for r in listed.collect()} | found


def table_rows(entries: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The rows of one table with its column names; every value as text.

    A row with more or fewer values than columns is an error.
    """
    rows = entries.where((F.col("kind") == "row") & (F.col("tabela") == table))
    own = F.coalesce("listed", F.lit(columns))
    whole = F.when(F.size("valores") == F.size(own), F.col("valores")).otherwise(
        F.raise_error(F.concat(F.lit(f"{table}: a row has "), F.size("valores").cast("string"), F.lit(" values"))).cast("array<string>")
    )
    rows = rows.select(own.alias("own"), whole.alias("valores"))
    return rows.select(*[F.get("valores", F.array_position("own", c).cast("int") - 1).alias(c) for c in columns])


def dump_ingest(spark: SparkSession, path: str, table: str, work: str) -> DataFrame:
    """Raw rows of ``table`` from the dump at ``path``; every value as text."""
    entries = read_dump(spark, path, work)
    columns = table_columns(entries.where(F.col("tabela") == table)).get(table)
    if not columns:
        raise ValueError(f"the dump neither creates the table {table} nor lists its columns")
    return table_rows(entries, table, columns)


def restore_dump(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Restore every table of the dump at ``path`` to ``<target>/<table>.parquet``.

    Returns one row per dumped row: its table (``tabela``), its first value
    (``id``) and all its values in column order. Tables are written in parallel.
    """
    entries = read_dump(spark, path, f"{target}/_work")
    columns = table_columns(entries)
    with ThreadPoolExecutor(4) as pool:
        write = lambda t: table_rows(entries, t, columns[t]).write.mode("errorifexists").parquet(f"{target}/{t}.parquet", compression="zstd")
        list(pool.map(write, columns))
    stored = [
        spark.read.parquet(f"{target}/{t}.parquet").select(F.lit(t).alias("tabela"), F.col(f"`{c[0]}`").alias("id"), F.array(*[F.col(f"`{x}`") for x in c]).alias("valores"))
        for t, c in columns.items()
    ]
    whole = stored[0] if stored else spark.createDataFrame([], "tabela string, id string, valores array<string>")
    for more in stored[1:]:
        whole = whole.union(more)
    return whole


def audit_dump(spark: SparkSession, path: str, work: str, min_bytes: int = 1) -> DataFrame:
    """Audit the dump at ``path`` before ingest: size, CREATE TABLE and INSERT
    statements, and lines that are not valid UTF-8."""
    size = spark.read.format("binaryFile").load(path).agg(F.coalesce(F.sum("length"), F.lit(0)).alias("bytes"))
    invalid = _lines(spark, path).agg(F.count_if(~F.is_valid_utf8(F.col("value").cast("string"))).alias("invalid_utf8"))
    kinds = read_dump(spark, path, work).agg(
        F.count_if(F.col("kind") == "create").alias("create_tables"), F.count_if(F.col("kind") == "insert").alias("inserts")
    )
    passed = (F.col("bytes") >= min_bytes) & (F.col("create_tables") >= 1) & (F.col("inserts") >= 1)
    return side_by_side(size, kinds, invalid).select(F.col("bytes").cast("bigint"), "create_tables", "inserts", "invalid_utf8", passed.alias("passed"))
