"""Exact copies found by composable polynomial fingerprints and compared byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage

#: Two primes below 2**31 and a base for each.
MODULI = ((2147483647, 1000003911), (2147483629, 1276512343))
#: Bytes hashed at once; the sum of so many byte-times-power products fits 64 bits.
CHUNK_BYTES = 1 << 16
#: Characters of a text in one row when texts are compared.
COMPARED_CHARS = 1 << 20
#: Rows compared with one copy of the row that stays.
ROWS_PER_COPY = 1000
BLANKS = b"\t\n\x0b\x0c\r "


def _powers(modulus: int, base: int) -> np.ndarray:
    """base**(n-1) ... base**0 for n = CHUNK_BYTES."""
    out, power = np.empty(CHUNK_BYTES, np.int64), 1
    for i in range(CHUNK_BYTES - 1, -1, -1):
        out[i], power = power, power * base % modulus
    return out


def combine(left: int, right: int, right_bytes: int, modulus: int, base: int) -> int:
    """The fingerprint of two strings joined, from the fingerprints of both."""
    return (left * pow(base, right_bytes, modulus) + right) % modulus


def fingerprint(data: bytes, powers: list[np.ndarray], moduli=MODULI) -> int:
    """A polynomial of the bytes modulo each prime, from independent hashes of chunks."""
    out = 0
    values = np.frombuffer(data, np.uint8)
    for (modulus, base), table in zip(moduli, powers):
        whole = 0
        for at in range(0, len(values), CHUNK_BYTES):
            chunk = values[at : at + CHUNK_BYTES].astype(np.int64)
            own = int(np.dot(chunk, table[CHUNK_BYTES - len(chunk) :])) % modulus
            whole = combine(whole, own, len(chunk), modulus, base)
        out = out << 31 | whole
    return out


def _fingerprinted(batches: Iterator[pa.RecordBatch], moduli) -> Iterator[pa.RecordBatch]:
    powers = [_powers(*m) for m in moduli]
    for batch in batches:
        prints, sizes, points, digests = [], [], [], []
        for text in batch.column("text"):
            value = text.as_py() or ""
            data = value.encode().translate(None, BLANKS)
            prints.append(fingerprint(data, powers, moduli))
            sizes.append(len(data))
            points.append(len(value))
            digests.append(hashlib.sha256(data).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("text_key"),
                pa.array(prints, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(points, pa.int64()),
                pa.array(digests, pa.string()),
            ],
            ["doc_id", "text_key", "print", "n_bytes", "n_points", "text_sha256"],
        )


def _differing(docs: DataFrame, rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Those of `rows` whose text differs from that of the row their group keeps.

    Texts meet chunk by chunk, so a task holds one chunk of each.  The row that
    stays is repeated once per ROWS_PER_COPY rows of its group, so a very large
    group is compared in many tasks.
    """
    key = ["print", "n_bytes"]
    several = groups.where("group_size > 1").withColumn("parts", F.ceil(F.col("group_size") / ROWS_PER_COPY).cast("int"))
    members = rows.join(several, key).select(
        "doc_id",
        "text_key",
        *key,
        F.struct("doc_id", "text_key").eqNullSafe(F.struct("keep.doc_id", "keep.text_key")).alias("stays"),
        "parts",
        F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"),
    )
    blanks = "".join(map(chr, BLANKS))
    chunks = (
        docs.join(members, ["doc_id", "text_key"])
        .withColumn("text", F.translate(F.coalesce("text", F.lit("")), blanks, ""))
        .withColumn("starts", F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(COMPARED_CHARS)))
        .select(*members.columns, "text", F.explode("starts").alias("start"))
        .withColumn("chunk", F.substring(F.col("text"), F.col("start"), F.lit(COMPARED_CHARS)))
        .drop("text")
    )
    kept = chunks.where("stays").select(
        *key,
        "start",
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("chunk").alias("kept_chunk"),
    )
    others = chunks.where("not stays")
    return (
        others.join(kept, [*key, "start", "part"], "left")
        .where(~F.col("chunk").eqNullSafe(F.col("kept_chunk")))
        .select("doc_id", "text_key")
        .distinct()
    )


def exact_copies(docs: DataFrame, moduli=MODULI) -> DataFrame:
    """Group texts that are equal once ASCII white space is deleted; name the row that stays.

    Returns one row per row of `docs` (doc_id, text; other columns are ignored):
    doc_id, keep_id, group_size, kept, text_sha256.  Of equal texts the one with
    the most characters stays, then the smallest doc_id.  A null text counts as
    empty.  A row that repeats both id and text of the row that stays is marked
    as kept like it.  An empty table gives no rows.

    Texts with equal fingerprints are compared in full; those that differ from
    the row their group keeps form groups of their own in the next pass.
    """
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    rows = cut_lineage(
        texts.mapInArrow(
            lambda batches: _fingerprinted(batches, moduli),
            "doc_id long, text_key long, print long, n_bytes long, n_points long, text_sha256 string",
        )
    )
    found = None
    while True:
        key = ["print", "n_bytes"]
        order = F.struct((-F.col("n_points")).alias("fewer"), "doc_id", "text_key")
        groups = rows.groupBy(key).agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
        differing = cut_lineage(_differing(texts, rows, groups))
        more = not differing.isEmpty()
        if more:
            equal = rows.join(differing, ["doc_id", "text_key"], "left_anti")
            groups = equal.groupBy(key).agg(F.min(order).alias("keep"), F.count("*").alias("group_size"))
        else:
            equal = rows
        settled = equal.join(groups, key).select(
            "doc_id",
            F.col("keep.doc_id").alias("keep_id"),
            "group_size",
            (F.col("doc_id") == F.col("keep.doc_id")).alias("kept"),
            "text_sha256",
        )
        found = settled if found is None else found.unionByName(settled)
        if not more:
            return found
        rows = cut_lineage(rows.join(differing, ["doc_id", "text_key"], "left_semi"))
