"""The filter audit against one that applies the filters to each document in turn."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from strata.llm import filter_overlap, queries

LONG = " ".join(f"w{i}" for i in range(200))
TEXTS = [
    LONG,
    LONG,
    None,
    "",
    " ",
    LONG + " w199",
    LONG + " #",
    "same " * 300,
    "CAPITALS " * 300,
    LONG.replace(" ", " "),
    LONG.replace(" ", "\r\n\t\v\f"),
    "é" * 97 + "ABC",
    "é" * 96 + "ABCD",
    "same " * 300,
]


def _failed(text: str) -> set[str]:
    words = re.findall("[^\x20\x09-\x0d]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }
    return {name for name, fails in tests.items() if fails}


def _expected(rows, good, toxic):
    docs = [(i, t or "", part or "") for i, t, part in rows]
    out = defaultdict(lambda: [0] * 6)
    first_fails = defaultdict(int)
    for i, text, part in docs:
        failed = _failed(text) | ({"E"} if any(text == t and j < i for j, t, _ in docs) else set())
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row, fails = out[part, "".join(order), step], name in failed
                removed = fails and not gone
                row[1] += removed
                row[2] += fails and gone
                row[3] += failed == {name}
                row[4] += removed and i in good
                row[5] += removed and i in toxic
                first_fails[part, name] += removed
                gone = gone or fails
                row[0] += not gone
    return {key: (*row, first_fails[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_equals_applying_every_order(spark):
    rows = [(i, text, [None, "", "en"][i % 3]) for i, text in enumerate(TEXTS)]
    rows += [rows[0], rows[6]]  # repeated rows
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, bits string, n int")
    labels = spark.createDataFrame(
        [(1, 1, 0), (2, 1, 1), (3, 0, 1), (3, None, None), (7, 1, None), (99, 1, 1), (None, 1, 1)],
        "doc_id long, quality int, toxic int",
    )
    got = filter_overlap.filter_overlap(docs, labels, queries.quality_failures(), "E", "lang").collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == _expected(rows, {1, 2, 7}, {2, 3})
    assert len(got) == 2 * 600
    assert filter_overlap.filter_overlap(docs.limit(0), labels, queries.quality_failures(), "E", "lang").count() == 0
