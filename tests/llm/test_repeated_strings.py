"""Repeated strings against looking up every string of every text."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np

from strata.llm import repeated_strings, run_index


def _expected(texts: list[bytes], least: int) -> list[list[bool]]:
    counts = Counter(t[i : i + least] for t in texts for i in range(len(t) - least + 1))
    out = []
    for text in texts:
        covered = [False] * len(text)
        for i in range(len(text) - least + 1):
            if counts[text[i : i + least]] > 1:
                covered[i : i + least] = [True] * least
        out.append(covered)
    return out


def _texts(rng: random.Random, letters: str, n: int) -> list[str]:
    def fresh(size: int) -> str:
        return "".join(rng.choice(letters) for _ in range(size))

    passages = [fresh(rng.randint(5, 300)) for _ in range(8)]
    return ["".join(rng.choice(passages) if rng.random() < 0.5 else fresh(rng.randint(0, 60)) for _ in range(rng.randint(0, 8))) for _ in range(n)]


def test_index_finds_repeated_bytes():
    rng = random.Random(3)
    for letters in ("ab", "abcdefghé"):
        for least in (4, 20):
            texts = [t.encode() for t in _texts(rng, letters, 12)] + [b"", b"a" * 70, b"ab" * 40]
            got = run_index.repeated_bytes(texts, least)
            assert [part.tolist() for part in got] == _expected(texts, least)


def test_removal_equals_looking_up_every_string(spark, monkeypatch):
    rng = random.Random(4)
    texts = _texts(rng, "abcdefghijé ", 60) + [None, "", "x" * 900, "short", "é" * 250]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, texts[1] or "n" * 60, 0, "x")]  # a repeated row and a null id
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, spans string")
    data = [(t or "").encode() for _, t, *_ in rows]
    for least, crowd in ((40, 5000), (40, 2)):
        monkeypatch.setattr(repeated_strings, "CROWD", crowd)  # small: strings of frequent passages are counted by hash
        want = Counter()
        for (doc, *_), text, covered in zip(rows, data, _expected(data, least)):
            edges = np.diff(np.array([0, *covered, 0]))
            left = bytes(b for b, c in zip(text, covered) if not c)
            want[doc, len(text), sum(covered), int((edges == 1).sum()), left.decode(errors="replace"), hashlib.sha256(left).hexdigest()] += 1
        got = repeated_strings.remove_repeated_strings(docs, least).collect()
        assert Counter(map(tuple, got)) == want
        assert any(r.n_spans > 1 for r in got) and any(r.n_removed == 0 < r.n_bytes for r in got)
    assert repeated_strings.remove_repeated_strings(docs.limit(0), 40).count() == 0


def test_long_texts_are_cut_into_blocks(monkeypatch):
    monkeypatch.setattr(repeated_strings, "BLOCK", 100)
    text = "".join(random.Random(1).choice("abcd") for _ in range(1000)).encode()
    parts = list(repeated_strings.stretches(text, 40))
    strings = [i for start, size, _ in parts for i in range(start, start + size - 39)]
    assert strings == list(range(961))
