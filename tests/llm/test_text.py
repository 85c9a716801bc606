"""Secrets, benchmark passages, repeated passages, corpus scores and toxicity."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

from strata.llm import contamination, repeated_passages
from strata.llm.contamination import benchmark_overlap
from strata.llm.language_model import corpus_scores
from strata.llm.queries import document_scores
from strata.llm.repeated_passages import remove_repeated_passages
from strata.llm.secret_scan import secrets
from strata.llm.toxicity import fit_severity, severity
from strata.sources import storage
from tests.llm.helpers import documents, prose, words

ASSIGNED = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A
)


def listed(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_secrets_match_regular_expressions(spark):
    # Made-up fragments that form keys and passwords, for this test only.
    parts = ["password", "SeCret", "token", "api_key", "apikey", "=", ":", " ", '"', "'", "abcd", "AKIA", "X9Z"]
    parts += ["ABCDEFGHIJKL", "0123456789abcdef", "é", "passw", "K", "\n", "==", "my-value"]
    rng = random.Random(6)
    texts = [None, "", "a" * 100_000] + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    rows = {r["doc_id"]: r for r in secrets(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = listed(text or "")
        assert rows[i]["spans"] == want
        assert rows[i]["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert rows[i]["n_assign"] == want.count("assign:") and rows[i]["n_hex"] == want.count("hex:")


def overlap(text, items, width):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = split(text), set(), []
    for item_id, item in items:
        theirs = split(item)
        size = min(width, len(theirs))
        windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if theirs else set()
        at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows] if windows else []
        hit.update(x for i in at for x in range(i, i + size))
        found += [str(item_id)] * bool(at)
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(own)


def test_benchmark_overlap_matches_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    items = [(i, " ".join(words(rng, rng.choice([1, 3, 13, 14, 40]), 60))) for i in range(30)]
    items += [(100, None), (101, "--"), (102, items[4][1]), (103, "É Ça")]
    texts = [None, "", "...", "é ça É ÇA"]
    for _ in range(200):
        own = words(rng, rng.randint(0, 300), 60)
        for _ in range(rng.randint(0, 2)):
            item = (rng.choice(items)[1] or "").split()
            at = rng.randint(0, len(own))
            own[at:at] = item[rng.randint(0, 3) :]
        texts.append(", ".join(own).upper())
    table = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    want = {i: overlap(t, items, 13) for i, t in enumerate(texts)}
    for block in (contamination.BLOCK_CHARS, 300):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", block)
        rows = benchmark_overlap(documents(spark, texts), table, 13, 20).collect()
        assert {r["doc_id"]: tuple(r)[1:] for r in rows} == want
    assert benchmark_overlap(documents(spark, texts).limit(0), table, 13, 20).count() == 0
    assert {r["n_hit"] for r in benchmark_overlap(documents(spark, texts), table.limit(0), 13, 20).collect()} == {0}


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(8)
    passages = [prose(rng, 60) for _ in range(20)]
    licence = "This work is licensed under the terms of a licence. All rights reserved."
    texts: list[str | None] = [None, "", "one line"]
    holders = {}
    for _ in range(120):
        before, after = prose(rng, 80), prose(rng, 80)
        passage = rng.choice([None, *range(20)])
        middle = licence if passage is None else passages[passage]
        holders[len(texts)] = passage
        texts.append(rng.choice([f"{before} {middle} {after}", f"{before}\n{middle}\n{after}"]))
    texts.append(texts[-1])
    rows = {r["doc_id"]: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0]["text"] is None and rows[1]["text"] == ""
    seen, caught = set(), 0
    for i, passage in holders.items():
        if passage is None or passage not in seen:
            assert rows[i]["text"] == texts[i] and rows[i]["n_removed"] == 0
        else:
            caught += passages[passage] not in rows[i]["text"]
            assert len(texts[i]) - len(rows[i]["text"]) == rows[i]["n_removed"] <= len(passages[passage]) + 1
        seen.add(passage)
    assert caught >= 0.95 * sum(p is not None for p in holders.values()) - len(seen)
    assert rows[len(texts) - 1]["text"] == ""
    assert remove_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_repeated_passages_go_whole_from_the_least_length_on(spark):
    rng = random.Random(12)
    passages = [prose(rng, n) for n in [*range(20, 84), 24, 24, 51, 51]]
    passages += [" ".join(words(rng, n)) + "." for n in (23, 24, 40)]
    around = [[prose(rng, 30) for _ in range(4)] for _ in passages]
    texts = [f"{a} {p} {b}" for p, (a, b, _, _) in zip(passages, around)]
    texts += [f"{c}\n{p}\n{d}" for p, (_, _, c, d) in zip(passages, around)]
    rows = {r["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    for i, (passage, (_, _, before, after)) in enumerate(zip(passages, around)):
        later = i + len(passages)
        assert rows[i] == texts[i]
        assert rows[later] == (f"{before}\n{after}" if len(passage.split()) >= 24 else texts[later])


def test_repeated_passages_leave_odd_characters_and_clashing_columns(spark):
    rng = random.Random(18)
    passage, own = prose(rng, 60), [prose(rng, 40) for _ in range(3)]
    # Noncharacters, blank lines and deep indentation, made up for this test.
    texts = [passage, f"\n\n{own[0]}\ufdd0 x.\n\n\n          {passage}\n\n\t{own[1]}\ufdd0", f"{own[2]} {own[2]}"]
    docs = documents(spark, texts).withColumnsRenamed({"node": "runs", "n_chars": "lines"}).selectExpr("*", "'y' n_removed", "'z' row")
    rows = remove_repeated_passages(docs.union(docs)).orderBy("doc_id").collect()
    left = [r["text"] for r in rows]
    assert left[:2] == [passage] * 2 and left[4:] == [texts[2]] * 2
    assert left[2] == left[3] and left[2].count("\ufdd0") == 2 and passage[-100:] not in left[2]
    assert own[0] in left[2] and own[1] in left[2]
    assert {(r["runs"], r["lines"], r["row"]) for r in rows} == {("x", None, "z")}


def test_repeated_passages_keep_no_used_tables(spark):
    before = set(storage._made)
    rows = remove_repeated_passages(documents(spark, [prose(random.Random(20), 60)] * 2)).collect()
    (root,) = storage._made - before
    assert len(rows) == 2 and storage.list_names(spark, root) == ["repeated"]


def test_repeated_passages_are_compared_once_and_joined_alike_at_any_size(spark):
    lines = [" ".join(words(random.Random(i), 12)) + "." for i in range(40)]
    docs = documents(spark, ["\n".join(lines)] * 2)
    copied = spark.createDataFrame([(0, 0, 38), (1, 0, 38)], "doc_id long, first int, last int")
    # Two lines are a window, so each line but the last starts one passage.
    assert repeated_passages._passages(docs.select("doc_id", "text"), copied, 24).count() == 2 * 39
    plan = remove_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_long_copied_texts_are_compared_in_linear_time(spark):
    rng = random.Random(19)
    long = " ".join(prose(rng, 400) for _ in range(1000))
    rows = remove_repeated_passages(documents(spark, [long, f"Own words. {long}", "\n" * 100_000])).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [long, "Own words. ", "\n" * 100_000]


def test_corpus_scores_match_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", "Solo", "a a a a"] + [" ".join(words(rng, rng.randint(1, 60), 30)) for _ in range(80)]
    split = [(t or "").lower().split() for t in texts]
    grams = [Counter(tuple(t[i : i + n]) for t in split for i in range(len(t) - n + 1)) for n in (1, 2, 3)]
    total = sum(grams[0].values())

    def score(text, i, n):
        gram = tuple(text[i - n + 1 : i + 1])
        if n == 1:
            return grams[0][gram] / total
        if grams[n - 1][gram] >= 2:
            return grams[n - 1][gram] / grams[n - 2][gram[:-1]]
        return 0.4 * score(text, i, n - 1)

    for order in (2, 3):
        rows = {r["doc_id"]: r for r in corpus_scores(documents(spark, texts), order, 2, 0.4).collect()}
        assert len(rows) == len(texts)
        for i, text in enumerate(split):
            want = sum(math.log(score(text, k, min(order, k + 1))) for k in range(len(text)))
            assert rows[i]["n_words"] == len(text) and math.isclose(rows[i]["log_score"], want, abs_tol=1e-6)
    assert corpus_scores(documents(spark, texts).limit(0), 2, 2, 0.4).count() == 0


def test_stored_tables_leave_no_shuffle_files(spark, scratch):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: set(re.findall(r"shuffle_\w+\.data", disk.getAllFiles().toString()))
    before = shuffled()
    table = storage.stored(documents(spark, ["a b c a b", "b c a"] * 20).repartition(3, "doc_id"), f"{scratch}/table")
    for _ in range(50):
        if not (left := shuffled() - before):
            break
        time.sleep(0.2)
    assert not left and table.count() == 40


def test_documents_are_scored_by_all_ngrams_of_the_others(spark, scratch):
    rng = random.Random(18)
    texts = ["x y z x y z x y z", "q"] + [" ".join(words(rng, rng.randint(1, 40), 12)) for _ in range(40)]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r["log_score"] for r in document_scores(spark, scratch).collect()}
    split = [t.split() for t in texts]
    for i, text in enumerate(split):
        others = split[:i] + split[i + 1 :]
        grams = Counter(tuple(t[k : k + n]) for t in others for n in (1, 2, 3) for k in range(len(t) - n + 1))

        def score(gram):
            if len(gram) == 1:
                return max(grams[gram], 1) / sum(map(len, others))
            return grams[gram] / grams[gram[:-1]] if grams[gram] else 0.4 * score(gram[1:])

        want = sum(math.log(score(tuple(text[max(k - 2, 0) : k + 1]))) for k in range(len(text)))
        assert math.isclose(rows[i], want, abs_tol=1e-6)


def test_toxic_texts_are_graded_on_held_out_rows(spark):
    rng = random.Random(10)
    bad = ["nastyword", "vileword", "grimes", "grimest", "grimeful"]
    texts, toxic = [None, ""], [0, 0]
    for i in range(600):
        own = words(rng, rng.randint(30, 200))
        toxic.append(int(i % 5 == 0))
        for _ in range(rng.randint(1, 12) * toxic[-1]):
            own.insert(rng.randrange(len(own)), rng.choice(bad))
        texts.append(" ".join(own))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i < 300], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in severity(docs, fit_severity(docs, labels)).collect()}
    assert len(rows) == len(texts) and not rows[0]["toxic"]
    assert sum(rows[i]["toxic"] != bool(toxic[i]) for i in range(300, len(texts))) <= 3
    share = lambda i: sum(w in bad for w in texts[i].split()) / len(texts[i].split())
    held = [i for i in range(300, len(texts)) if toxic[i]]
    top, bottom = [[rows[i]["severity"] for i in sorted(held, key=share)[s]] for s in (slice(-15, None), slice(15))]
    assert sum(top) > sum(bottom)
    none = severity(docs, fit_severity(docs, labels.where("toxic = 0"))).collect()
    assert not any(r["toxic"] for r in none)
