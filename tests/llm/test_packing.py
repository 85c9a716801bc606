"""Packing and sharding: exact round trips and balance."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.packing import pack_documents, plan_sequences
from strata.llm.shards import balanced_shards
from tests.llm.helpers import documents, prose


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " ", "It's  a\ttest here\n\nnow", "<|endoftext|> x", "Ünïcödé é", "a" * 3000]
    texts += [prose(rng, rng.randint(1, 400)) for _ in range(80)]
    rows = pack_documents(documents(spark, texts), path, 1, 64).collect()
    tokenizer, pieces = Tokenizer.from_file(path), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
    assert len(pieces) == len(texts)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted(pieces[i], key=lambda r: r["piece"])
        assert [(r["piece"], r["start"]) for r in own] == [(n, 64 * n) for n in range(-(-len(ids) // 64))]
        for r in own:
            part = ids[r["start"] : r["start"] + r["length"]]
            assert len(part) == min(64, len(ids) - r["start"])
            assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // 64) + 2


def test_plan_places_all_lengths_tightly():
    rng = random.Random(4)
    for _ in range(60):
        capacity = rng.choice([10, 64, 500])
        counts = Counter(min(capacity, int(rng.expovariate(4 / capacity)) + 1) for _ in range(rng.randint(0, 3000)))
        plan, fill, seen = plan_sequences(dict(counts), capacity), Counter(), Counter()
        for run in plan.itertuples():
            assert run.first == seen[run.length]
            seen[run.length] += run.n
            for nth in range(run.n):
                where = run.sequence + nth // run.each
                assert fill[where] == run.offset + nth % run.each * run.length
                fill[where] += run.length
        assert seen == counts and max(fill.values(), default=0) <= capacity
        assert len(fill) <= 1.02 * sum(k * v for k, v in counts.items()) / capacity + 2


def test_packing_no_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert pack_documents(documents(spark, ["a"]).limit(0), path, 1, 64).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(5)
    sizes = [rng.choice([None, 0, 1, 5, 40]) for _ in range(2000)]
    ids = [rng.choice([7, i]) for i in range(2000)]
    rows = spark.createDataFrame(list(zip(ids, sizes)), "id long, n long").repartition(5)
    placed = balanced_shards(rows, "id", F.col("n"), 16).collect()
    shards = defaultdict(list)
    for r in placed:
        shards[r["shard"]].append(r)
    assert sorted(shards) == list(range(16)) and sorted(r["id"] for r in placed) == sorted(ids)
    totals = [sum(r["size"] for r in shards[s]) for s in range(16)]
    assert max(totals) - min(totals) <= 80 and sum(totals) == sum(s or 0 for s in sizes)
    last = None
    for s in range(16):
        own = sorted(shards[s], key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert [r["id"] for r in own] == sorted(r["id"] for r in own)
        assert last is None or last <= own[0]["id"]
        last = own[-1]["id"]


def test_shards_of_empty_and_weightless_tables(spark):
    rows = spark.createDataFrame([(1, None), (None, 0)], "id long, n long")
    assert {(r["shard"], r["slot"]) for r in balanced_shards(rows, "id", F.col("n"), 4).collect()} == {(0, 0), (0, 1)}
    assert balanced_shards(rows.limit(0), "id", F.col("n"), 4).count() == 0
