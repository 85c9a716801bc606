"""Spelling variants: words of a corpus one letter apart, and the form that each belongs to."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage

#: Latin letters, of which A to Z are lower-cased and the others stand for themselves.
WORD = "[a-zÀ-ÿ]"
CAPITALS = bytes(range(65, 91))
LOWER = bytes.maketrans(CAPITALS, CAPITALS.lower())
#: Words counted in a task before it passes them on.
MOST_COUNTED = 200_000
#: Letter groups of the trie; a letter's group is its code modulo this.
GROUPS = 16
#: Words that a leaf of the trie holds at most, unless they have the same counts in all groups.
LEAF_WORDS = 500
#: Words that one task holds at once at most, while the trie still has groups to divide them by.
NODE_WORDS = 20_000


def lower_case(text: str) -> str:
    """`text` with A to Z in lower case."""
    return text.encode().translate(LOWER).decode()


def word_counts(docs: DataFrame, least_letters: int) -> DataFrame:
    """(word, n): occurrences of the words of `text` with so many letters or more."""
    run = re.compile(f"{WORD}{{{least_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(run.findall(lower_case(text.as_py() or "")))
                if len(counts) > MOST_COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts), "string"), "n": pa.array(list(counts.values()), "int64")})

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@cache
def _group_codes(groups: int) -> bytes:
    return bytes(code % GROUPS % groups for code in range(256))


def letter_groups(word: str, groups: int) -> bytes:
    """The group of each letter; `count` gives how many letters a group has."""
    return word.encode("latin-1").translate(_group_codes(groups))


def one_letter_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    if len(a) < len(b):
        return len(b) - len(a) == 1 and a[at:] == b[at + 1 :]
    return at < len(a) and a[at + 1 :] == b[at + 1 :]


class Trie:
    """Words of one length, arranged by their successive letter-group counts.

    A node divides its words until a leaf holds few of them or no group tells
    them apart.  A leaf keeps its words by their first and second halves, one
    of which any word one letter away shares, so it is not read as a whole.
    """

    def __init__(self, words: list[str]):
        self.head = len(words[0]) // 2
        self.tail = len(words[0]) - self.head
        self.root = self._divided([(word, letter_groups(word, GROUPS)) for word in words], 0)

    def _divided(self, words: list[tuple[str, bytes]], level: int) -> dict | tuple[dict, dict]:
        if len(words) <= LEAF_WORDS or level == GROUPS:
            heads, tails = defaultdict(list), defaultdict(list)
            for word, _ in words:
                heads[word[: self.head]].append(word)
                tails[word[self.head :]].append(word)
            return heads, tails
        parts = defaultdict(list)
        for word in words:
            parts[word[1].count(level)].append(word)
        return {count: self._divided(part, level + 1) for count, part in parts.items()}

    def near(self, word: str, surplus: int, deficit: int) -> set[str]:
        """Words one letter away that have at most so many letters more and fewer, by group."""
        groups, found = letter_groups(word, GROUPS), set()
        stack = [(self.root, 0, surplus, deficit)]
        while stack:
            node, level, more, fewer = stack.pop()
            if isinstance(node, tuple):
                same_half = (*node[0].get(word[: self.head], ()), *node[1].get(word[len(word) - self.tail :], ()))
                found.update(other for other in same_half if one_letter_apart(word, other))
                continue
            count = groups.count(level)
            if count in node:
                stack.append((node[count], level + 1, more, fewer))
            if more and count + 1 in node:
                stack.append((node[count + 1], level + 1, more - 1, fewer))
            if fewer and count - 1 in node:
                stack.append((node[count - 1], level + 1, more, fewer - 1))
        return found


def _node(counts: list[int]) -> str:
    return ".".join(map(str, counts))


def _visits(batches: Iterator[pa.RecordBatch], groups: int, at_home: bool) -> Iterator[pa.RecordBatch]:
    """Each word at its own node (surplus -1) and, unless `at_home`, at those it must search.

    A word searches the nodes with one letter more, and those with one letter
    more in a group and one less in a later one; the other pairs are found from
    the other side.
    """
    for batch in batches:
        rows: list[tuple[str, str, int, int, int]] = []
        for word, n in zip(batch.column("word").to_pylist(), batch.column("n").to_pylist()):
            letters = letter_groups(word, groups)
            counts = [letters.count(group) for group in range(groups)]
            rows.append((_node(counts), word, n, -1, 0))
            for more in range(0 if at_home else groups):
                counts[more] += 1
                rows.append((_node(counts), word, n, 1, 0))
                for fewer in range(more + 1, groups):
                    if counts[fewer]:
                        counts[fewer] -= 1
                        rows.append((_node(counts), word, n, 1, 1))
                        counts[fewer] += 1
                counts[more] -= 1
        names = ("node", "word", "n", "surplus", "deficit")
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows))))


def _near_in_node(table: pa.Table) -> pa.Table:
    """Pairs of near words, both ways, of one node's words and its visitors."""
    rows = list(zip(*(table.column(c).to_pylist() for c in ("word", "n", "surplus", "deficit"))))
    counts = {word: n for word, n, surplus, _ in rows if surplus < 0}
    out: list[tuple[str, str, int]] = []
    if counts:
        trie = Trie(list(counts))
        for word, n, surplus, deficit in rows:
            home = surplus < 0
            for other in trie.near(word, 1, 1) if home else trie.near(word, surplus, deficit):
                if not home or word < other:
                    out += [(word, other, counts[other]), (other, word, n)]
    word, near, near_n = zip(*out) if out else ((), (), ())
    return pa.table({"word": pa.array(word, "string"), "near": pa.array(near, "string"), "near_n": pa.array(near_n, "int64")})


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): all pairs of `words` (word, n) one letter apart, both ways.

    The upper levels of the trie are Spark's partitioning: a node holds the
    words with equal counts in a few letter groups, and each word visits the
    nodes within a surplus and a deficit of one letter.  More groups are taken
    while a node holds too many words for one task.
    """

    def visits(groups: int, at_home: bool) -> DataFrame:
        return words.mapInArrow(
            lambda batches: _visits(batches, groups, at_home), "node string, word string, n long, surplus long, deficit long"
        )

    groups = 4
    while groups < GROUPS and (visits(groups, True).groupBy("node").count().agg(F.max("count")).first()[0] or 0) > NODE_WORDS:
        groups *= 2
    return visits(groups, False).groupBy("node").applyInArrow(_near_in_node, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the links of `forms` (word, form) end.

    Each round doubles the links followed, so a few rounds reach every end.
    """
    reached = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = reached.join(ahead, "root", "left")
        reached = cut_lineage(longer.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if not reached.where("moved").take(1):
            return reached.select("word", "root")
        reached = reached.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int, least_count: int, times: int) -> DataFrame:
    """Group the words of a corpus with the common words they are one letter away from.

    Words are runs of Latin letters, A-Z in lower case, with at least
    `least_letters` letters and `least_count` occurrences in the column `text`
    of `docs`; other columns are ignored.  Returns one row per word: word, form
    (its near word with the most occurrences, the first in code-point order of
    several, if it has at least `times` as many as the word; else null), root
    (the end of the chain of forms, the word itself without one), n (its
    occurrences), n_near (its near words) and form_n (those of its form).

    Null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows.  Words may be of any length.
    """
    words = cut_lineage(word_counts(docs, least_letters).where(F.col("n") >= least_count))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    common = -F.col("best.rank") >= times * F.col("n")
    linked = cut_lineage(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.near")).alias("form"),
            F.when(common, -F.col("best.rank")).alias("form_n"),
        )
    )
    roots = last_forms(linked.where("form is not null"))
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
