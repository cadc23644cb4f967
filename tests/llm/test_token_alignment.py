"""Token alignment against a plain version over whole texts, encoded in one piece."""

import hashlib
import os
import random
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from presswork.llm import token_alignment
from presswork.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, Aligner, aligned, spell_byte_tokens, spell_pieces, split_parts


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as f, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as g:
        return f.read(), g.read()


def made_up_texts():
    draw = random.Random(3)
    parts = ["house", "Straße", "  ", " ", "\n", "\t", "1234", "don't", "é́", "東京都", "🙂", "\xa0", "　", "x\0y", "<s>", "<|endoftext|>", "...", "'s", "\r\n", "ab" * 40, " \n ", "\x1c", " "]
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 25))) for _ in range(300)]
    return texts + [" ", "  ", "a ", " a", "a▁b", "word " * 20_000, "x" * 3000]


@lru_cache
def loaded(models):
    tokenizer = Tokenizer.from_str(models[0])
    tokenizer.encode_special_tokens = True
    return tokenizer, SentencePieceProcessor(model_proto=models[1])


def ids_of_whole(models, text):
    tokenizer, pieces = loaded(models)
    return tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)


def test_encoding_in_parts_gives_the_ids_of_the_whole(models):
    aligner, texts = Aligner(*models), made_up_texts()
    parts, first = split_parts(pa.array(texts))
    assert len(parts) > 2 * len(texts)
    for i, text in enumerate(texts):
        ids = [aligner.encode([p.as_py()]) for p in parts[first[i] : first[i + 1]]]
        if "▁" not in text:
            assert tuple(sum((e[k] for (e,) in ids), []) for k in (1, 2)) == ids_of_whole(models, text)


def plain_alignment(models, rows):
    spelled = spell_byte_tokens(models[0]), spell_pieces(SentencePieceProcessor(model_proto=models[1]))
    tokenizer, pieces = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1])
    tokenizer.encode_special_tokens = True
    found = []
    for doc_id, text in rows:
        ids = (tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        if not text or any(b"".join(s[i] for i in x) != (" " + text).encode() for s, x in zip(spelled, ids, strict=True)):
            found.append((doc_id, [], [], [], []))
            continue
        owner = [[k for k, i in enumerate(x) for _ in s[i]] for s, x in zip(spelled, ids, strict=True)]
        links = [(ids[0][i], ids[1][j]) for i, j in sorted(set(zip(*owner, strict=True)))]
        last = len(owner[0])
        groups, i, j = [], 0, 0
        for at in range(1, last + 1):
            if at == last or all(o[at] != o[at - 1] for o in owner):
                k, l = (o[at] if at < last else len(x) for o, x in zip(owner, ids, strict=True))
                groups.append(f"{','.join(map(str, ids[0][i:k]))}|{','.join(map(str, ids[1][j:l]))}")
                i, j = k, l
        found.append((doc_id, *ids, groups, links))
    count = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    for doc_id, a, b, groups, links in found:
        best = sum(count[x] == most[x[0]] for x in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc_id, len(a), len(b), len(groups), len(links), best, sum(count[x] for x in links), digest


@pytest.mark.parametrize("pairs", [4 << 20, 300])
def test_equals_plain_alignment(spark, models, monkeypatch, pairs):
    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    texts = made_up_texts()
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (901, ""), (None, texts[0]), (3, texts[3])]
    got = aligned(spark.createDataFrame(rows, "doc_id long, text string"), *models)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert Counter(map(tuple, got.collect())) == Counter(plain_alignment(models, rows))


def test_empty_table(spark, models):
    assert aligned(spark.createDataFrame([], "doc_id long, text string"), *models).collect() == []
