"""Groups of linked rows against following every link."""

from __future__ import annotations

import random

from strata.operators.components import components
from strata.plans import names


def _roots(nodes, pairs):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {n: top(n) for n in nodes}


def test_components_equal_following_links(spark):
    rng = random.Random(2)
    chain = list(range(100, 180))
    rng.shuffle(chain)
    pairs = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + list(zip(chain, chain[1:]))
    pairs += [(i, i + 1) for i in range(200, 240)] + [(300, n) for n in range(301, 330)] + [(7, 7), (5, 6), (6, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a int, b int")).collect()}
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    assert got == _roots(linked, pairs)
    assert components(spark.createDataFrame([], "a int, b int")).isEmpty()


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_customers_are_grouped_by_chains_of_near_names(spark):
    rng = random.Random(8)
    # made-up people: short names, so that chains form; padding and case must not matter
    rows = [(i, "".join(rng.choice("abç ") for _ in range(rng.randint(0, 5))), rng.choice(["CA", " ca\t", "TX", None, ""])) for i in range(120)]
    rows += [(200 + i, "x" * i + "q" * 30, "NV") for i in range(40)] + [(300, None, "NV"), (301, "  ", "NV"), (302, "QQQ", "nv")]
    got = {r[0]: tuple(r[1:]) for r in names.identity_groups(spark.createDataFrame(rows, "customer_id int, customer_name string, state string")).collect()}

    form = {i: (" ".join(n.split()).lower() if n else None, " ".join(s.split()).upper() if s is not None else None) for i, n, s in rows}
    pairs = [
        (a, b) for a in form for b in form
        if a < b and form[a][0] and form[b][0] and form[a][1] is not None and form[a][1] == form[b][1] and _near(form[a][0], form[b][0])
    ]
    roots = _roots(form, pairs)
    sizes = {r: sum(x == r for x in roots.values()) for r in roots.values()}
    assert got == {i: (r, sizes[r]) for i, r in roots.items()}
    assert got[239] == (200, 40)


def test_both_customer_feeds_are_grouped(spark, tables_small):
    rows = names.customer_identity_groups(spark, tables_small).collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert any(r.members > 1 for r in rows) and all(r.person_id <= r.customer_id for r in rows)
