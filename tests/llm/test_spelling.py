"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from strata.llm import spelling


def _distance_one(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long_ = sorted((a, b), key=len)
    return any(long_[:i] + long_[i + 1 :] == short for i in range(len(long_)))


def _expected(texts, letters, least, times):
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)] if len(w) >= letters)
    counts = {w: n for w, n in counts.items() if n >= least}
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = [o for o in counts if _distance_one(word, o)]
        best = min(near[word], key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= times * n else None
    out = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return out


def _variants(spark, texts, *limits):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    return {r.word: tuple(r[1:]) for r in spelling.spelling_variants(docs, *limits).collect()}


def test_variants_equal_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(250)], k=60)) for _ in range(40)]
    texts += [None, "", "12 - 3", "ÀBCDÉ àbcdé ×÷×÷×", texts[0], "X" * 5000 + " " + "x" * 4999, "x" * 5000 + " " + "X" * 4999]
    want = _expected(texts, 3, 2, 3)
    assert any(form and root != form for form, root, *_ in want.values())
    assert _variants(spark, texts, 3, 2, 3) == want
    monkeypatch.setattr(spelling, "NODE_WORDS", 3)  # divides the trie's upper levels further
    assert _variants(spark, texts, 3, 2, 3) == want


def test_trie_finds_words_one_letter_away(monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_WORDS", 2)
    rng = random.Random(6)
    words = sorted({"".join(rng.choice("abcdé") for _ in range(5)) for _ in range(400)})
    trie = spelling.Trie(words)
    for size in (4, 5, 6):
        for _ in range(100):
            word = "".join(rng.choice("abcdé") for _ in range(size))
            assert trie.near(word, 1, 1) == {o for o in words if _distance_one(word, o)}


def test_no_words_give_no_rows(spark):
    assert _variants(spark, [None, "", "a b"], 3, 1, 2) == {}
    assert _variants(spark, [], 3, 1, 2) == {}
