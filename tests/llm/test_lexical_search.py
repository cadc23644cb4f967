"""Lexical search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from presswork.llm import lexical_search
from presswork.llm.lexical_search import best_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain_search(docs, items):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, c) for doc_id, c in counted if c]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in set(items):
        scored = []
        for doc_id, c in counted:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if t in c)
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        rows += [(item_id, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored, key=lambda s: s[:2] + (s[2] or 0,))[:10])]
    return sorted(rows, key=str)


def searched(spark, docs, items):
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("bucket, focus, item_bytes", [(1024, 8, 4 << 20), (7, 2, 1500)])
def test_equals_plain_search(spark, monkeypatch, bucket, focus, item_bytes):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "FOCUS", focus)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", item_bytes)
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(4000)] + ["Ärger", "ÄRGER", "naïve", "x1"]
    text = lambda n: draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(1, 60))) for i in range(400)]
    docs += [(1000 + i, docs[i % 5][1].upper()) for i in range(30)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?! --"), (None, docs[3][1]), (2003, text(30_000)), (7, docs[7][1])]
    items = [(i, text(12)) for i in range(20)] + [(50, docs[3][1]), (50, docs[3][1]), (51, None), (52, "..."), (53, "unheardof"), (None, docs[9][1])]
    assert searched(spark, docs, items) == plain_search(docs, items)


def test_empty_tables_give_no_rows(spark):
    assert searched(spark, [], [(1, "a b")]) == []
    assert searched(spark, [(1, "a b")], []) == []
    assert searched(spark, [(1, None)], [(1, "a b")]) == []
