"""Remove every long string that a corpus holds more than once, to the byte.

A string of `least` bytes is known by its anchor: the short piece inside it
with the lowest hash.  Equal strings have equal anchors, so only stretches of
text around the same anchor are compared.  Most of these are equal as a whole
or have an anchor of their own; the rest, near the ends of repeated passages,
are compared byte by byte in a run-length index (see `run_index`).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import run_index
from strata.sources.storage import remove_own, stored, work_root

#: Odd factors of the rolling hashes, modulo 2 ** 64.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Strings whose anchors are chosen at once; their places fit in the hashes' low bits.
BLOCK, PLACE_BITS = 1 << 18, 20
#: Bytes indexed at once, and stretches with one anchor that a task takes at most.
INDEX_BYTES, CROWD = 1 << 21, 5000


@lru_cache(maxsize=4)
def _powers(factor: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse, modulo 2 ** 64."""

    def powers(base: int) -> np.ndarray:
        return np.append(np.uint64(1), np.cumprod(np.full(size, base, np.uint64)))

    return powers(factor), powers(pow(factor, -1, 1 << 64))


def rolling_hashes(text: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of the `length` bytes from each place of `text` on."""
    powers, inverses = _powers(factor, BLOCK + 4096)
    if len(text) >= len(powers):
        powers, inverses = _powers.__wrapped__(factor, len(text))
    sums = np.append(np.uint64(0), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * powers[: len(text)]))
    hashes = (sums[length:] - sums[:-length]) * inverses[: len(text) - length + 1]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(FACTORS[1])


def stretches(text: bytes, least: int) -> Iterator[tuple[int, int, int]]:
    """(start, size, anchor): stretches whose strings of `least` bytes have the same anchor.

    Every such string of `text` lies in exactly one stretch.
    """
    anchor, whole = least // 4, np.frombuffer(text, np.uint8)
    for base in range(0, len(text) - least + 1, BLOCK):
        part = whole[base : base + BLOCK + least - 1]
        hashes = rolling_hashes(part, anchor, FACTORS[0])
        low = np.uint64((1 << PLACE_BITS) - 1)
        lowest, width, wanted = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, least - anchor + 1
        while 2 * width <= wanted:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        if width < wanted:
            lowest = np.minimum(lowest[: width - wanted], lowest[wanted - width :])
        places = (lowest & low).astype(np.int64)
        cuts = np.flatnonzero(places[1:] != places[:-1]) + 1
        starts, stops = np.append(0, cuts), np.append(cuts, len(places))
        found = hashes[places[starts]].view(np.int64)
        yield from zip((base + starts).tolist(), (stops - starts + least - 1).tolist(), found.tolist())


def _batch(names: list[str], rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in names)
    return pa.RecordBatch.from_arrays([pa.array(c, schema.field(n).type) for n, c in zip(names, columns)], schema=schema)


def _emit(rows: Iterator[tuple], schema: pa.Schema, size: int = 50_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(schema.names, held, schema)
            held = []
    yield _batch(schema.names, held, schema)


STRETCH = pa.schema([("id", pa.int64()), ("print", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("anchor", pa.int64()), ("body", pa.int64())])
BYTES = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("print", pa.int64()), ("start", pa.int64()), ("alone", pa.bool_()), ("crowd", pa.bool_()), ("bytes", pa.binary())])
SPAN = pa.schema([("id", pa.int64()), ("print", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])
WINDOW = pa.schema([("id", pa.int64()), ("print", pa.int64()), ("start", pa.int64()), ("one", pa.int64()), ("two", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {kinds[f.type]}" for f in schema)


def _all_stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple]:
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        for doc, mark, text in zip(batch.column("id").to_pylist(), batch.column("print").to_pylist(), batch.column("text")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            for start, size, anchor in stretches(data, least):
                yield doc, mark, start, size, anchor, digest(data[start : start + size]) - (1 << 63)


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The bytes of the stretches listed with each text."""
    for batch in batches:
        for doc, mark, text, parts in zip(*(batch.column(c) for c in ("id", "print", "text", "parts"))):
            data = text.as_buffer().to_pybytes()
            for p in parts.as_py():
                body = data[p["start"] : p["start"] + p["size"]]
                yield p["anchor"], doc.as_py(), mark.as_py(), p["start"], p["alone"], p["crowd"], body


def _runs(covered: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered.view(np.int8), [0]))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _indexed(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[tuple]:
    """Repeated spans of stretches that come sorted by anchor, indexed in blocks of whole anchors."""

    def spans(block: list[dict]) -> Iterator[tuple]:
        for row, covered in zip(block, run_index.repeated_bytes([r["bytes"] for r in block], least)):
            if row["alone"]:
                for start, stop in _runs(covered):
                    yield row["id"], row["print"], row["start"] + start, row["start"] + stop

    block: list[dict] = []
    held, last = 0, None
    for batch in batches:
        for row in batch.to_pylist():
            if held >= INDEX_BYTES and row["anchor"] != last:
                yield from spans(block)
                block, held = [], 0
            block.append(row)
            held, last = held + len(row["bytes"]), row["anchor"]
    if block:
        yield from spans(block)


def _windows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Two hashes of every string of `least` bytes."""
    for batch in batches:
        for row in batch.to_pylist():
            text = np.frombuffer(row["bytes"], np.uint8)
            one, two = (rolling_hashes(text, least, f).view(np.int64) for f in FACTORS)
            known = [pa.array([row[c]] * len(one), pa.int64()) for c in ("id", "print")]
            places = row["start"] + np.arange(len(one))
            yield pa.RecordBatch.from_arrays([*known, pa.array(places), pa.array(one), pa.array(two)], schema=WINDOW)


def _same_text() -> Column:
    """Joins texts with what `_per_text` gives."""
    return F.expr("id <=> its_id and print = its_print")


def _per_text(rows: DataFrame, collected: Column) -> DataFrame:
    """What is known of each text: one row per id and hash, as repeated ids may have different texts."""
    return rows.groupBy(F.col("id").alias("its_id"), F.col("print").alias("its_print")).agg(collected)


def repeated_spans(texts: DataFrame, least: int) -> DataFrame:
    """(id, print, start, stop): all bytes of `texts` (id, print, text) in a string of `least` bytes that starts twice.

    Spans may overlap.
    """
    spark = texts.sparkSession
    root = work_root(spark, "repeated-strings")
    found = stored(texts.mapInArrow(lambda b: _emit(_all_stretches(b, least), STRETCH), _ddl(STRETCH)), f"{root}/stretches")
    anchors = found.groupBy("anchor").agg(
        F.count("*").alias("n"), ((F.min("body") == F.max("body")) & (F.min("size") == F.max("size"))).alias("alike")
    )
    shared = stored(found.join(anchors.where("n > 1").select("anchor", "alike"), "anchor"), f"{root}/shared")
    remove_own(spark, f"{root}/stretches")
    # Equal stretches are repeated as a whole, and one of them stands for all in the comparison with others.
    kinds = stored(
        shared.where("not alike")
        .groupBy("anchor", "body", "size")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "print", "start")).alias("at")),
        f"{root}/kinds",
    )
    copied = shared.where("not alike").join(kinds.where("n > 1"), ["anchor", "body", "size"], "left_semi")
    whole = shared.where("alike").unionByName(copied).select("id", "print", "start", (F.col("start") + F.col("size")).alias("stop"))

    crowds = kinds.groupBy("anchor").count().select("anchor", (F.col("count") > CROWD).alias("crowd"))
    parts = kinds.join(crowds, "anchor").select("at.*", "anchor", "size", (F.col("n") == 1).alias("alone"), "crowd")
    listed = _per_text(parts, F.collect_list(F.struct("start", "size", "anchor", "alone", "crowd")).alias("parts"))
    held = texts.join(listed, _same_text()).select("id", "print", "text", "parts")
    bodies = stored(held.mapInArrow(lambda b: _emit(_cut_out(b), BYTES, 5000), _ddl(BYTES)), f"{root}/bodies")
    compared = (
        bodies.where("not crowd").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(lambda b: _emit(_indexed(b, least), SPAN), _ddl(SPAN))
    )
    # Too many different stretches around one anchor for one task: their strings are counted by hash.
    windows = bodies.where("crowd").mapInArrow(lambda b: _windows(b, least), _ddl(WINDOW))
    twice = windows.groupBy("one", "two").count().where("count > 1").select("one", "two")
    crowded = windows.join(twice, ["one", "two"], "left_semi").select("id", "print", "start", (F.col("start") + least).alias("stop"))
    return whole.union(compared).union(crowded)


KEPT = "id long, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string"


def _kept(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(*(batch.column(c) for c in ("id", "text", "spans"))):
            data, kept, at, runs = text.as_buffer().to_pybytes(), [], 0, 0
            for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if span[0] > at or not runs:
                    kept.append(data[at : span[0]])
                    runs += 1
                at = max(at, span[1])
            kept.append(data[at:])
            left = b"".join(kept)
            shown = left.decode(errors="replace") if with_text else None
            rows.append((doc.as_py(), len(data), len(data) - len(left), runs, shown, hashlib.sha256(left).hexdigest()))
        names = ("id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256")
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], list(names))


def remove_repeated_strings(docs: DataFrame, least: int, with_text: bool = True) -> DataFrame:
    """Cut every byte of `docs` (doc_id, text) that lies in a string of `least` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes; strings never span documents, may overlap and
    may repeat in one document.  No occurrence stays.  Returns one row per row
    of `docs`: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the
    remaining text, null without `with_text`; a character cut in half shows as
    U+FFFD) and kept_sha256 (of the remaining bytes).

    Null texts count as empty.  Repeated rows repeat each other's strings.
    Other columns are ignored and an empty table gives no rows.
    """
    body = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64(body).alias("print"), body.alias("text"))
    spans = _per_text(repeated_spans(texts, least), F.collect_set(F.struct("start", "stop")).alias("spans"))
    kept = texts.join(spans, _same_text(), "left").select("id", "text", "spans").mapInArrow(lambda b: _kept(b, with_text), KEPT)
    return kept.withColumnRenamed("id", "doc_id")
