"""Benchmark passages in documents, by a prefix-filtered join of word windows."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Everything but digits, letters and bytes beyond ASCII becomes a space; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Characters of benchmark text held by each task at once.
BLOCK_CHARS = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, list[bytes]]]]:
    """The items in blocks of bounded size."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = words_of(row["text"])
        if words:
            block.append((row["item_id"], words))
            size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _word_counts(docs: DataFrame, wanted: frozenset[bytes]) -> dict[bytes, int]:
    """In how many documents each of the wanted words occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(wanted.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["word", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in counted.collect()}


def index_windows(
    block: list[tuple[object, list[bytes]]], counts: dict[bytes, int], width: int
) -> dict[bytes, dict[tuple[int, int], dict[tuple[bytes, ...], set]]]:
    """Windows under their rarest word: word -> (its place, window length) -> window -> items.

    A text that contains a window contains its rarest word, so one word is the
    whole prefix that containment needs.
    """
    index: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, words in block:
        size = min(width, len(words))
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            place = min(range(size), key=lambda i: (counts.get(window[i], 0), window[i], i))
            index[window[place]][place, size][window].add(item_id)
    return {word: {k: dict(v) for k, v in places.items()} for word, places in index.items()}


def find_windows(words: list[bytes], index: dict, keys: frozenset[bytes]) -> tuple[list[tuple[int, int]], set]:
    """(start, end) of every occurrence of a window, and the items they come from."""
    spans, items = [], set()
    rare = keys.intersection(words)
    if not rare:
        return spans, items
    for at, word in enumerate(words):
        if word in rare:
            for (place, size), windows in index[word].items():
                start = at - place
                # The window must fit between the text's ends with its rare word here.
                if start >= 0 and start + size <= len(words):
                    found = windows.get(tuple(words[start : start + size]))
                    if found:
                        spans.append((start, start + size))
                        items |= found
    return spans, items


def _merged(spans: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(tuple(s) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def benchmark_overlap(docs: DataFrame, items: DataFrame, width: int, one_in: int) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    `docs` has doc_id and text, `items` item_id and text; other columns are
    ignored.  A window is `width` consecutive words of an item; an item with
    fewer words is one window.  Returns a row per row of `docs`: doc_id,
    n_words, n_hit (words inside any occurrence of a window), n_items,
    items_sha256 (of the items' ids, sorted as strings and joined by commas),
    contaminated (at least one word in `one_in` is hit).  Null and blank texts
    have no words and are never contaminated; items without words match
    nothing.  Empty `docs` give no rows.

    Words are ordered by the number of documents they occur in, windows are
    looked up by their rarest word alone, and a candidate is compared word by
    word at its place.  Items come in blocks of bounded size, each held against
    all documents; one block is the normal case.
    """
    item_type = items.schema["item_id"].dataType
    hits = T.StructType(
        [
            docs.schema["doc_id"],
            T.StructField("text", T.StringType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
            T.StructField("items", T.ArrayType(item_type)),
        ]
    )
    texts = docs.select("doc_id", "text")
    found = texts.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in hits.fields[2:]])
    blocks = _blocks(items)
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        vocabulary = frozenset(word for _, words in block for word in words)
        index = index_windows(block, _word_counts(texts, vocabulary) if vocabulary else {}, width)
        found = found.mapInArrow(_matcher(docs.sparkSession, index, hits, following is None), hits)
        block = following

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_hit = [sum(b - a for a, b in _merged(s)) for s in batch.column("spans").to_pylist()]
            ids = [sorted(map(str, set(x))) for x in batch.column("items").to_pylist()]
            n_words = batch.column("n_words").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_words"),
                    pa.array(n_hit, pa.int64()),
                    pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in ids], pa.string()),
                    pa.array([h > 0 and one_in * h >= n for h, n in zip(n_hit, n_words)], pa.bool_()),
                ],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return found.mapInArrow(
        summed,
        f"doc_id {id_type}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean",
    )


def _matcher(spark: SparkSession, index: dict, schema: T.StructType, last: bool):
    """Adds one block's spans and items to each row; after the last block the text is not needed."""
    shared, arrow = spark.sparkContext.broadcast(index), to_arrow_schema(schema)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        keys = frozenset(index)
        for batch in batches:
            sizes, spans, items = [], [], []
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for text, (old_spans, old_items) in zip(batch.column("text"), earlier):
                words = words_of(text.as_py())
                found, ids = find_windows(words, index, keys)
                sizes.append(len(words))
                spans.append(_merged([*(old_spans or []), *found]))
                items.append([*(old_items or []), *ids])
            text = pa.nulls(len(sizes), pa.string()) if last else batch.column("text")
            columns = [pa.array(c, arrow.field(i).type) for i, c in enumerate((sizes, spans, items), 2)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text, *columns], schema=arrow)

    return match
