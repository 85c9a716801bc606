"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage

#: Words whose ids are kept; as many older ones are kept beside them.
WORDS_KEPT = 150_000
#: Latin letters up to U+00FF.
LETTERS = re.compile("([A-Za-zªµºÀ-ÖØ-öø-ÿ]+)")
#: Text that can be cut between its letters and the rest: no contractions, special tokens or combining characters.
SEPARABLE = re.compile("[^'|\u0100-\U0010ffff]+")
#: Pieces of one length ranked in one group.
SALTS = 64


def byte_letters() -> dict[int, int]:
    """The letters by which byte-level tokenizers write bytes: printable ones stand for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + n for n, byte in enumerate(others)}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of runs of text between spaces.

    The tokenizer must be a byte-level one that ignores case and cuts its input
    at spaces, which it drops, and between letters and other characters: a
    text's ids are then those of its parts put together.  Ids of recent runs
    are kept.
    """

    def __init__(self, tokenizer_file: str):
        # A task has one core: threads of the tokenizer would take those of other tasks, and memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.older: dict[str, bytes] = {}

    def __missing__(self, run: str) -> bytes:
        ids = self.older.get(run)
        if ids is None:
            ids = self._tokenise(run)
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        self[run] = ids
        return ids

    def _tokenise(self, run: str) -> bytes:
        if not SEPARABLE.fullmatch(run):
            return _packed(self.tokenizer.encode(run, add_special_tokens=False).ids)
        parts = [part for part in LETTERS.split(run.lower()) if part]
        if parts != [run]:
            return b"".join([self[part] for part in parts])
        if not run[0].isalpha():
            return _packed(self.tokenizer.encode(run, add_special_tokens=False).ids)
        # A word needs no cutting, so the model takes it as it is.
        written = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
        return _packed([token.id for token in self.model.tokenize(written)])

    def ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _pieces(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    words, end, step = WordIds(tokenizer_file), np.array([end_id], "<u4").tobytes(), 4 * capacity
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = words.ids(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
        columns = list(zip(*rows)) or [()] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
        )
    # The worker process stays for other tasks, which need the memory.
    pa.default_memory_pool().release_unused()


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces go, from nothing but the number of pieces of each length.

    Lengths are taken from the longest down.  Combinations of one, two and
    three lengths that fill a sequence exactly are used first, as often as the
    remaining pieces allow.  What is left goes, longest first, to the open
    sequences with the least room that still takes it.  Sequences filled alike
    are handled together, so the work depends on the number of lengths, not of
    pieces.

    Returns runs: the pieces of `length` ranked `first` .. `first + n - 1` go,
    `each` to a sequence, to sequences from `sequence` on, from `offset` on.
    """
    left = defaultdict(int, {k: v for k, v in counts.items() if v})
    used: dict[int, int] = defaultdict(int)
    runs: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        runs.append((length, used[length], n, each, sequence, offset))
        used[length] += n
        left[length] -= n

    def fill(lengths: tuple[int, ...]) -> None:
        nonlocal sequences
        times = min(left[x] // lengths.count(x) for x in lengths)
        offset = 0
        if times:
            for x in sorted(set(lengths), reverse=True):
                put(x, times * lengths.count(x), lengths.count(x), sequences, offset)
                offset += x * lengths.count(x)
            sequences += times

    order = sorted(left, reverse=True)
    fill((capacity,))
    for a in order:
        if left[a] and 2 * a >= capacity > a and left.get(capacity - a):
            fill((a, capacity - a))
    for a in order:
        for b in order if 3 * a >= capacity > a else ():
            c = capacity - a - b
            if not left[a]:
                break
            if b <= a and 0 < c <= b and left[b] and left.get(c):
                fill((a, b, c))

    #: By room: runs of open sequences (first sequence, how many) filled to the same height.
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in order:
        while left[length]:
            space = min((r for r, v in room.items() if r >= length and v), default=None)
            if space is None:
                first, n, space = sequences, -(-left[length] // (capacity // length)), capacity
                sequences += n
            else:
                first, n = room[space].pop()
            each = space // length
            full = min(n, left[length] // each)
            if full:
                put(length, full * each, each, first, capacity - space)
                room[space - each * length].append((first, full))
            if full < n and (rest := left[length]):
                put(length, rest, rest, first + full, capacity - space)
                room[space - rest * length].append((first + full, 1))
                full += 1
            if full < n:
                room[space].append((first + full, n - full))
    return pd.DataFrame(runs, columns=["length", "first", "n", "each", "sequence", "offset"]).astype("int64")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise `docs` (doc_id, text) and place them in sequences of `capacity` tokens.

    A document's ids end with `end_id`.  Only a longer document is cut, into
    pieces of `capacity` tokens and a last one of the rest.  Returns a row per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A null
    text counts as empty and takes one token.  Repeated rows are packed
    each.  An empty table gives no rows.

    Only the count of pieces by length reaches the driver, at most `capacity`
    numbers whatever the input.  Pieces of a length are interchangeable: ranked
    in any order, their rank decides their place.
    """
    pieces = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _pieces(batches, tokenizer_file, end_id, capacity),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        )
    ).withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(SALTS)))
    by_salt = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_salt.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked"))
    counts = {r["length"]: r["n"] for r in by_salt.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "first"])
    # Lengths and ranks as one ascending key: the run is the last one that starts at or before it.
    starts = (plan["length"].to_numpy() << 45) + plan["first"].to_numpy()
    first, each, sequence, offset = (plan[c].to_numpy() for c in ("first", "each", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, at = length.to_numpy(), rank.to_numpy()
        run = np.searchsorted(starts, (size << 45) + at, "right") - 1
        nth = at - first[run]
        return pd.DataFrame(
            {"sequence_id": sequence[run] + nth // each[run], "offset": offset[run] + nth % each[run] * size}
        )

    ranked = (
        pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1)
        .join(offsets, ["length", "salt"])
        .withColumn("rank", F.col("rank") + F.col("ranked"))
        .withColumn("place", place("length", "rank"))
    )
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
