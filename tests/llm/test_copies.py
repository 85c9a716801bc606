"""Exact and near copies against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
import xxhash

from strata.llm.exact_copies import exact_copies
from strata.llm.near_copies import close_pairs, components, near_copies
from tests.llm.helpers import documents, words

BLANK = re.compile(r"[\x20\x09-\x0D]")


def grouped(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[BLANK.sub("", text or "")].append((-len(text or ""), i))
    out = {}
    for text, members in groups.items():
        for _, i in members:
            digest = hashlib.sha256(text.encode()).hexdigest()
            out[i] = (min(members)[1], len(members), i == min(members)[1], digest)
    return out


ODD = [None, "", " \n", "a b", "ab", "a  b", "ba", "é", "é", "x" * 200_000, "x " * 200_000, "ab", "a b"]


@pytest.mark.parametrize("moduli", [None, ((7, 3), (5, 2))], ids=["real", "colliding"])
def test_exact_copies_match_brute_force(spark, moduli):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("ab ") for _ in range(rng.randint(0, 6))) for _ in range(150)]
    args = {} if moduli is None else {"moduli": moduli}
    rows = exact_copies(documents(spark, texts), **args).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == grouped(texts)


def test_exact_copies_of_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a", "a", "b"])
    twice = exact_copies(docs.union(docs)).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in twice) == [(0, 0, 4)] * 2 + [(1, 0, 4)] * 2 + [(2, 2, 2)] * 2
    assert exact_copies(docs.limit(0)).count() == 0


def simple_simhash(text, k):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    grams = [" ".join(tokens[i : i + k]) for i in range(max(len(tokens) - k + 1, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("max_bits", [2, 3])
def test_near_copies_match_brute_force(spark, max_bits):
    rng = random.Random(2)
    texts = [None, "", "One", "one", "one two", "É a b"]
    for _ in range(25):
        base = words(rng, rng.randint(60, 400))
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("  ".join(copy))
    prints = [simple_simhash(t, 3) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    rows = near_copies(documents(spark, texts), 3, max_bits).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)
    }
    assert len(set(root)) < len(texts) - 10


def test_near_copies_follow_long_chains(spark):
    masks = [(1 << n) - 1 for n in range(0, 62, 2)]
    pairs = close_pairs(spark.createDataFrame([(m,) for m in masks], "print long"), 2)
    roots = components(pairs).collect()
    assert {r["root"] for r in roots} == {0} and len(roots) == len(masks) - 1


def test_near_copies_of_no_rows(spark):
    assert near_copies(documents(spark, ["a"]).limit(0), 3, 2).count() == 0
