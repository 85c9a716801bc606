"""Passages repeated across documents, found by content-defined places in their lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.storage import remove_own, stored, work_root

#: A line starts after a line break or punctuation and up to nine blanks: a long paragraph has many.
LINE_START = r"(?<=\s)(?=\S)(?<=[\n.!?,;:]\s{0,9})"
BLANKS = " \t\n\r\f\v"


def _once(value: Column | str, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed once, even if `use` reads it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _part(values: Column | str, start: Column, end: Column) -> Column:
    """The elements from `start` to `end`; unlike a slice, it takes no time for the others."""
    return F.transform(F.sequence(start, end), lambda at: F.get(values, at))


def _lines(text: Column) -> Column:
    return F.split(text, LINE_START)


def _bare(text: Column) -> Column:
    """A text without the blanks at its end, which depend on what follows."""
    return F.rtrim(text, F.lit(BLANKS))


def _with_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """`texts` with `lines` and, for each line, in `ends` the line where `min_words` words from its start on are full.

    The last lines, with fewer words after them, have null there.
    """
    n_words = F.transform("lines", lambda line: F.greatest(F.regexp_count(line, F.lit(r"\S+")), F.lit(1)))
    line_of = F.flatten(F.transform("n_words", lambda n, line: F.array_repeat(line, n)))
    opens = F.flatten(F.transform("n_words", lambda n: F.concat(F.array(F.lit(True)), F.array_repeat(F.lit(False), n - 1))))
    first_words = F.array_compact(F.transform(opens, lambda first, word: F.when(first, word)))
    counted = texts.withColumn("lines", _lines(F.col("text"))).withColumn("n_words", n_words)
    placed = counted.select("*", line_of.alias("line_of"), first_words.alias("first_words"))
    ends = _once("line_of", lambda line_of: F.transform("first_words", lambda word: F.get(line_of, word + min_words - 1)))
    return placed.withColumn("ends", ends).drop("n_words", "line_of", "first_words")


def _anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """The content-defined places of all texts: (doc_id, anchor, first, last).

    A hash rolls over the hashes of each two lines in a row; every window of
    `min_words` words is anchored where it is lowest.  That depends on nothing
    outside the window, so copies of a window have the same anchor wherever they
    stand.  `first` to `last` are the lines whose windows share the anchor.
    """
    hashed = _with_windows(texts, min_words).withColumn("hashes", F.transform("lines", lambda line: F.xxhash64(_bare(line))))
    rolled = hashed.withColumn("rolled", F.transform("hashes", lambda h, line: F.xxhash64(h, F.get("hashes", line + 1))))

    def lowest(hashes: Column, rolled: Column) -> Column:
        return F.transform(
            F.array_compact("ends"),
            lambda end, line: F.when(end == line, F.get(hashes, line)).otherwise(F.array_min(_part(rolled, line, end - 1))),
        )

    lows = _once("hashes", lambda hashes: _once("rolled", lambda rolled: lowest(hashes, rolled)))
    lows = rolled.select("doc_id", lows.alias("lows"))
    changes = F.transform("lows", lambda low, line: F.when(~low.eqNullSafe(F.get("lows", line - 1)), F.struct(low.alias("anchor"), line.alias("first"))))
    changed = lows.select("doc_id", F.size("lows").alias("n"), F.array_compact(changes).alias("changes"))
    spans = F.transform(
        "changes",
        lambda c, i: F.struct(c["anchor"].alias("anchor"), c["first"].alias("first"), (F.coalesce(F.get("changes", i + 1)["first"], F.col("n")) - 1).alias("last")),
    )
    return changed.select("doc_id", F.inline(spans))


def _passages(texts: DataFrame, copied: DataFrame, min_words: int) -> DataFrame:
    """The passages (doc_id, start, end, print) whose anchors are in `copied` (doc_id, first, last).

    A passage is a window, or a window and more lines before the one where the window
    of the next line ends: so one of them ends at each line that a repetition can end at.
    Texts are joined by sorting at any size, so the room for that grows with them alone.
    """
    wanted = copied.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    held = _with_windows(texts.join(wanted.hint("merge"), "doc_id"), min_words)

    def passages(start: Column) -> Column:
        least = F.get("ends", start)
        most = F.coalesce(F.get("ends", start + 1), F.size("lines")) - 1
        return F.transform(
            F.sequence(least, F.greatest(least, most)),
            lambda end: F.struct(
                start.alias("start"),
                end.alias("end"),
                F.unhex(F.sha2(_bare(F.array_join(_part("lines", start, end), "")), 256)).alias("print"),
            ),
        )

    starts = F.flatten(F.transform("spans", lambda span: F.sequence(span["first"], span["last"])))
    return held.select("doc_id", F.inline(F.flatten(F.transform(starts, passages))))


def _joined(passages: DataFrame) -> DataFrame:
    """For each document, the runs of lines that its `passages` (doc_id, start, end) cover, in order."""
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (
        passages.withColumn("opens", F.coalesce(F.col("start") > reached + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def _left_of(lines: Column, runs: Column) -> Column:
    """The text of `lines` outside `runs`: the lines before each run, and those after the last."""

    def before(run: Column, i: Column) -> Column:
        after = F.when(i > 0, F.get(runs, i - 1)["end"] + 1).otherwise(0)
        return F.slice(lines, after + 1, run["start"] - after)

    last = F.element_at(runs, -1)["end"]
    rest = F.slice(lines, last + 2, F.size(lines))
    return F.array_join(F.concat(F.flatten(F.transform(runs, before)), rest), "")


def remove_repeated_passages(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Remove passages that an earlier document holds as well.

    `docs` has doc_id, text and any other columns; each row comes back with the
    text that remains, and `n_removed`, the characters taken out, in place of
    any column of that name.  Of the documents that share a passage the one with
    the smallest doc_id keeps it.  A passage is a run of whole lines with at
    least `min_words` words, so licence lines and other short phrases stay; a
    repetition inside one document stays too.  Null and empty texts are returned
    as they are; an empty table gives no rows.  Rows that repeat a doc_id count
    as one document.

    Each passage holds a content-defined anchor at least, and its copies hold the
    same.  Around anchors that several documents have, passages are compared by
    SHA-256 of their bytes, so a short hash shared by different texts removes nothing.
    """
    texts = docs.where("text != ''").select("doc_id", "text")
    root = work_root(docs.sparkSession, "repeated-passages")
    found = stored(_anchors(texts, min_words), f"{root}/anchors")
    holders = found.groupBy("anchor").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    copied = stored(found.join(holders.where("first_id != last_id"), "anchor", "left_semi").drop("anchor"), f"{root}/copied")
    remove_own(docs.sparkSession, f"{root}/anchors")
    passages = stored(_passages(texts, copied, min_words), f"{root}/passages")
    remove_own(docs.sparkSession, f"{root}/copied")
    first = passages.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    # Stored, so that the shuffle files of the count are gone before the join.
    shared = stored(first.where("first_id != last_id").drop("last_id"), f"{root}/shared")
    later = passages.join(shared, "print").where("doc_id != first_id")
    repeated = stored(_joined(later), f"{root}/repeated")
    remove_own(docs.sparkSession, f"{root}/passages")
    remove_own(docs.sparkSession, f"{root}/shared")
    # Columns of `docs` stay in one struct, so that none clashes with `runs`.
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(repeated.hint("merge"), "doc_id", "left")
    text = F.col("row")["text"]
    # Only texts with something to remove are cut again.
    cut = whole.withColumn("lines", F.when(F.col("runs").isNotNull(), _lines(text)))
    left = cut.withColumn("left", F.coalesce(_left_of(F.col("lines"), F.col("runs")), text))
    kept = [F.col("left" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns if c != "n_removed"]
    return left.select(*kept, F.coalesce(F.length(text) - F.length("left"), F.lit(0)).alias("n_removed"))
