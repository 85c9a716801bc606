"""Stupid-backoff scores of documents under n-gram counts of the whole corpus."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import stored, work_root

#: Bytes of text handled together by one task.
BLOCK_BYTES = 5_000_000
TEXTS_AT_ONCE = 512


def _mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all `texts` in order, and the row that each word is from."""
    hashes, rows = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    # A few texts at a time, as their words take much more memory than the hashes.
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        some = texts.slice(at, TEXTS_AT_ONCE).combine_chunks()
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(some, "")))
        words = pc.list_flatten(split)
        # White space at either end of a text leaves an empty word there.
        full = pc.not_equal(words, "")
        coded = words.filter(full).dictionary_encode()
        known = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
        hashes.append(known[coded.indices.to_numpy()])
        rows.append((pc.list_parent_indices(split).filter(full).to_numpy() + at).astype(np.int32))
    return np.concatenate(hashes), np.concatenate(rows)


def ngrams(words: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all n-grams within a text, and the place of each one's last word."""
    keys = words
    for k in range(1, n):
        keys = _mixed(keys[:-1], words[k:])
    within = np.flatnonzero(rows[: len(keys)] == rows[n - 1 :])
    return keys[within], within + n - 1


def _opens(*ordered: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in arrays that are in order together."""
    new = np.ones(len(ordered[0]), bool)
    new[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in ordered])
    return np.flatnonzero(new)


def packed(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, byte by byte in planes: the upper planes are zero and compress away."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def _totals(texts: DataFrame, n: int, blocks: int) -> DataFrame:
    """How often the corpus has the n-grams of each block: (block, n, part, totals).

    `totals` has one number for each distinct n-gram of the block, in the order
    of their keys, which the block can tell from its texts; so no key is sent back.
    """

    def ask(block: tuple, table: pa.Table) -> pa.Table:
        """The block's distinct n-grams, dealt out by hash."""
        keys, counts = np.unique(ngrams(*word_hashes(table["text"]), n)[0], return_counts=True)
        # Keys are in order, so equal ranges of them are the parts of the count table.
        bounds = np.searchsorted(keys, np.array([(i << 64) // blocks for i in range(1, blocks)], np.uint64))
        dealt = [(i, k, c) for i, (k, c) in enumerate(zip(np.split(keys, bounds), np.split(counts, bounds))) if len(k)]
        return pa.table(
            {
                "part": pa.array([i for i, _, _ in dealt], pa.int64()),
                "block": pa.array([block[0].as_py()] * len(dealt), pa.int64()),
                "keys": pa.array([packed(k) for _, k, _ in dealt], pa.binary()),
                "counts": pa.array([c.astype(np.uint32).tobytes() for _, _, c in dealt], pa.binary()),
            }
        )

    def answer(part: tuple, table: pa.Table) -> pa.Table:
        """The totals of one part of the count table, for each block that asked."""
        asked = [unpacked(k.as_py()) for k in table["keys"]]
        counts = np.concatenate([np.frombuffer(c.as_py(), np.uint32) for c in table["counts"]])
        keys = np.concatenate(asked)
        order = np.argsort(keys, kind="stable")
        first = _opens(keys[order])
        sums = np.add.reduceat(counts[order], first, dtype=np.int64)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(sums, np.diff(first, append=len(keys)))
        replies = np.split(totals, np.cumsum([len(k) for k in asked])[:-1])
        return pa.table(
            {
                "block": table["block"],
                "n": pa.array([n] * len(asked), pa.int32()),
                "part": table["part"],
                "totals": pa.array([t.tobytes() for t in replies], pa.binary()),
            }
        )

    asked = texts.groupBy("block").applyInArrow(ask, "part long, block long, keys binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "block long, n int, part long, totals binary")


def _found(keys: np.ndarray, rows: np.ndarray, totals: np.ndarray, least: int, others_only: bool) -> np.ndarray:
    """The counts that the n-grams `keys` of the texts `rows` are scored by."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows[order]
    counts = np.repeat(np.where(totals >= least, totals, 0), np.diff(_opens(keys), append=len(keys)))
    if others_only:
        own = np.diff(_opens(keys, rows), append=len(keys))
        counts -= np.repeat(own, own)
        np.maximum(counts, 0, out=counts)
    found = np.empty(len(keys), np.int64)
    found[order] = counts
    return found


def corpus_scores(docs: DataFrame, order: int, least: int, backoff: float, others_only: bool = False) -> DataFrame:
    """Score each document by n-gram counts over all of `docs`.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, n_words, log_score (the sum over its words) and mean_log_score.
    A word scores the share of its longest counted n-gram among the occurrences
    of that n-gram's context, times `backoff` for each shorter step.
    Words are runs of anything but ASCII white space, with A-Z in lower case.
    n-grams of two or more words count only if the corpus has them at least
    `least` times.  With `others_only` each document is scored by the counts of
    all others, so a text cannot vouch for itself, and a word that no other
    document has counts as one occurrence.  Null and blank texts
    have no words, log_score 0 and a null mean.  Copies count each time.  An
    empty table gives no rows.

    Documents are dealt into blocks by doc_id.  Each block sends its distinct
    n-grams to count tables partitioned by hash, which send back their totals;
    the block then scores its documents.  A frequent n-gram travels once per
    block, however often it occurs, and no table is held whole.  Each length of
    n-grams is counted by itself, so that only one takes up disk at a time.
    """
    sizes = docs.agg(
        F.sum(F.octet_length("text")).alias("n_bytes"),
        F.sum(F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+"))).alias("n_words"),
    ).first()
    blocks = 1 + (sizes["n_bytes"] or 0) // BLOCK_BYTES
    total = sizes["n_words"] or 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    texts = texts.repartition(blocks, "block")

    def score(block: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        words, rows = word_hashes(table["text"])
        n_words = np.bincount(rows, minlength=len(table))
        totals = {n: [] for n in range(1, order + 1)}
        for reply in replies.select(["n", "part", "totals"]).sort_by([("n", "ascending"), ("part", "ascending")]).to_pylist():
            totals[reply["n"]].append(np.frombuffer(reply["totals"], np.int64))
        scores, context = np.zeros(len(words)), np.zeros(len(words), np.int64)
        for n in totals:
            keys, last = ngrams(words, rows, n)
            known = np.concatenate(totals[n] or [np.empty(0, np.int64)])
            found = _found(keys, rows[last], known, least if n > 1 else 1, others_only)
            if n == 1:
                scores = np.log(np.maximum(found, 1) / np.maximum(total - n_words * others_only, 1)[rows])
            else:
                scores[last] += np.log(backoff)
                seen = found > 0
                scores[last[seen]] = np.log(found[seen] / context[last[seen] - 1])
            context = np.zeros(len(words), np.int64)
            context[last] = found
        sums = np.bincount(rows, scores, len(table))
        return pa.table(
            {
                "doc_id": table["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "log_score": pa.array(sums, pa.float64()),
                "mean_log_score": pa.array(sums / np.maximum(n_words, 1), pa.float64(), mask=n_words == 0),
            }
        )

    root = work_root(docs.sparkSession, "corpus-scores")
    answered = reduce(DataFrame.unionAll, [stored(_totals(texts, n, blocks), f"{root}/{n}") for n in range(1, order + 1)])
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        texts.groupBy("block")
        .cogroup(answered.groupBy("block"))
        .applyInArrow(score, f"doc_id {id_type}, n_words long, log_score double, mean_log_score double")
    )
