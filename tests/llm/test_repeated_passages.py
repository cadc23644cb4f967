"""Cutting repeated passages against a plain version that looks at every string."""

import random
from collections import Counter

import pytest

from presswork.llm import repeated_passages
from presswork.llm.repeated_passages import SPAN, without_repeats


def plain_cut(rows):
    texts = [(t or "").encode() for _, t in rows]
    count = Counter(t[i : i + SPAN] for t in texts for i in range(len(t) - SPAN + 1))
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - SPAN + 1):
            if count[text[i : i + SPAN]] > 1:
                gone[i : i + SPAN] = b"\1" * SPAN
        spans, at = [], 0
        while (start := gone.find(1, at)) >= 0:
            at = gone.find(0, start) if 0 in gone[start:] else len(gone)
            spans.append((start, at))
        yield doc_id, bytes(b for b, g in zip(text, gone, strict=True) if not g), tuple(spans)


def cut(spark, rows):
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert got.columns == ["doc_id", "kept", "removed"]
    return Counter((r.doc_id, bytes(r.kept), tuple(map(tuple, r.removed))) for r in got.collect())


def made_up_rows():
    draw = random.Random(11)
    text = lambda n: "".join(draw.choices("abcdefghijklmnop äß\n", k=n))
    passages = [text(n) for n in (380, 399, 400, 401, 450, 700, 1500)]
    rows = [(i, text(draw.randint(0, 900)) + draw.choice(passages) + text(draw.randint(0, 900))) for i in range(60)]
    whole = text(3000)
    rows += [(100 + i, whole) for i in range(5)]
    rows += [(200 + i, whole[: 450 * i] + "#" + whole[450 * i + 1 :]) for i in range(1, 6)]  # near copies
    rows += [(300, "=" * 900), (301, "ab" * 500), (302, passages[4] * 3), (303, passages[5][:399]), (304, whole[700:1101])]
    rows += [(400, None), (401, ""), (402, "short"), (None, passages[6]), (7, rows[7][1]), (7, rows[7][1])]
    return rows + [(500, text(4000) + whole[500:2500] + text(3000) + whole[500:1000])]


@pytest.mark.parametrize("piece", [1 << 17, 1000])
def test_equals_plain_cut(spark, monkeypatch, piece):
    if piece == 1000:  # tasks run the shipped functions, so texts are cut in this process
        monkeypatch.setattr(repeated_passages, "PIECE", piece)
        import pyarrow as pa

        rows = made_up_rows()
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(rows))), pa.array([t for _, t in rows])], ["key", "text"])
        blocks = lambda: Counter(tuple(r.values()) for b in repeated_passages._first_blocks(iter([batch])) for r in b.to_pylist())
        small = blocks()
        monkeypatch.setattr(repeated_passages, "PIECE", 1 << 17)
        assert small == blocks()
        return
    rows = made_up_rows()
    assert cut(spark, rows) == Counter(plain_cut(rows))


def test_empty_and_short(spark):
    assert cut(spark, []) == Counter()
    assert cut(spark, [(1, None), (2, "x")]) == Counter([(1, b"", ()), (2, b"x", ())])
