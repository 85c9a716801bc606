"""Near copies by SimHash: fingerprints that differ in few bits, and the groups they link."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage

HASH_SEED = 42
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Shingle hashes unpacked to bits at once.
BLOCK = 1 << 14


def simhash(text: str | None, shingle_words: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes.

    A text of fewer words is one shingle; without words the result is zero.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)), "<u8", len(stops))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprinted(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"]
        )


def ball_masks(radius: int) -> list[int]:
    """Every signed 64-bit mask with at most `radius` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, that link all distinct fingerprints at `max_bits` or fewer differing bits.

    Two fingerprints that close have a common variant within half the distance
    of each.  Each emits its variants; those that meet on a variant are chained
    in order, so a group of n gives n - 1 pairs rather than all of them.  With
    an even distance all that meet are within `max_bits` of each other.  With
    an odd one, the variants reach one bit further on one side: a pair of the
    wider sort alone may be too far apart, so members hang on the smallest of
    the narrower sort.  Every pair is verified by its bits.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2

    def variants(radius: int) -> DataFrame:
        masks = F.array(*[F.lit(m) for m in ball_masks(radius)])
        return prints.select("print", F.explode(masks).alias("mask")).select(
            "print", F.col("print").bitwiseXOR(F.col("mask")).alias("variant")
        )

    if near == far:
        before = F.lag("print").over(Window.partitionBy("variant").orderBy("print"))
        pairs = variants(near).select(before.alias("a"), F.col("print").alias("b")).where("a is not null")
    else:
        centres = variants(near).groupBy("variant").agg(F.min("print").alias("centre"))
        met = variants(far).join(centres, "variant").select("centre", "print")
        inner = variants(near).join(centres, "variant").select("centre", "print")
        pairs = met.union(inner).select(F.least("centre", "print").alias("a"), F.greatest("centre", "print").alias("b"))
    return pairs.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of `pairs` (a, b) reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest.
    Links stay as many as the pairs, and the rounds grow with the logarithm of
    the longest chain.  Each round is written to the checkpoint folder.
    """

    def star(links: DataFrame, larger: bool) -> DataFrame:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
        if larger:
            both = both.union(links.select(F.col("b"), F.col("a")))
        else:
            both = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        joined = both.join(least, "node")
        kept = joined.where("other > node" if larger else "other <= node").select(
            F.col("root").alias("a"), F.col("other").alias("b")
        )
        if not larger:
            kept = kept.union(least.select(F.col("root"), F.col("node")))
        return kept.where("a != b").distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = cut_lineage(pairs)
    seen = state(links)
    while True:
        links = cut_lineage(star(star(links, True), False))
        now = state(links)
        if now == seen:
            return links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        seen = now


def near_copies(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Link documents whose SimHash fingerprints differ in `max_bits` bits or fewer.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, fingerprint (16 hexadecimal digits), component_id (the smallest
    doc_id reachable over links).  Words are runs of anything but ASCII white
    space, with A-Z in lower case.  Null and blank texts have fingerprint zero
    and link like any other.  Rows with equal fingerprints share a component.
    An empty table gives no rows.
    """
    prints = cut_lineage(
        docs.select("doc_id", "text").mapInArrow(
            lambda batches: _fingerprinted(batches, shingle_words), "doc_id long, print long"
        )
    )
    firsts = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = components(close_pairs(firsts.select("print"), max_bits))
    rooted = firsts.join(roots, firsts["print"] == roots["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
