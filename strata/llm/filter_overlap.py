"""How quality filters overlap: what each one removes, in every order of applying them."""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.storage import cut_lineage

#: Text hashes sent to every task at most, 12 bytes each; more are joined by a shuffle.
MOST_SENT = 1_000_000


def later_copies(texts: DataFrame) -> DataFrame:
    """Rows of `texts` (row_id, body, print, ...) whose body a smaller row_id also has.

    `print` is a hash of the body.  Only rows whose hash occurs more than once
    are compared, by their exact text, with the first row of each text; so a
    group of copies costs one comparison for each of them.
    """
    shared = cut_lineage(texts.groupBy("print").count().where("count > 1").select("print"))
    if shared.count() <= MOST_SENT:
        shared = F.broadcast(shared)
    suspects = texts.join(shared, "print", "left_semi")
    first = suspects.groupBy("print", "body").agg(F.min("row_id").alias("first_id"))
    earlier = (
        (suspects["print"] == first["print"]) & (suspects["body"] == first["body"]) & (first["first_id"] < suspects["row_id"])
    )
    return suspects.join(first, earlier, "left_semi")


def _steps(names: str) -> Column:
    """Every step of every order of the filters, as an array of (filter_order, step, own, before).

    `own` is the bit of the step's filter and `before` the bits of those ahead of it.
    """
    steps = []
    for order in permutations(names):
        before = 0
        for at, name in enumerate(order, 1):
            own = 1 << names.index(name)
            steps.append({"filter_order": "".join(order), "step": at, "own": own, "before": before})
            before |= own
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, before int>>")


def filter_overlap(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str, part: str) -> DataFrame:
    """What every filter removes, in all orders of applying the filters.

    `failures` maps one-letter filter names to conditions on the column `text`
    that a failing document meets; the filter named `copies` fails documents
    whose text a smaller doc_id has.  `labels` (doc_id, quality, toxic) marks
    good and toxic documents with 1.

    One row per value of the column `part`, order and step: filter_order, step,
    and of the documents in the part: kept after the step, removed by it,
    redundant (fail its filter but were removed before), unique_fails (fail no
    other filter), good_lost and toxic_lost (removed and so labelled), and
    shapley (removed by its filter, summed over all orders).

    Null texts and parts count as empty.  Repeated rows count one by one and
    are no copies of each other, having the same doc_id; a document counts as
    good or toxic if any of its labels says so.  Without documents there are no
    rows.  Orders grow with the factorial of the number of filters, so this is
    for a handful of them.
    """
    names = "".join(sorted([*failures, copies]))
    bits = {name: 1 << at for at, name in enumerate(names)}
    texts = docs.select(
        F.col("doc_id").alias("row_id"), F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    )
    failed = sum((F.when(fails, bits[name]).otherwise(0) for name, fails in failures.items()), F.lit(0))
    judged = texts.select("row_id", "part", F.xxhash64("text").alias("print"), failed.alias("bits"), F.lit(1).alias("rows"))
    marks = later_copies(texts.select("row_id", "part", F.xxhash64("text").alias("print"), F.col("text").alias("body")))
    marks = marks.select("row_id", "part", "print", F.lit(bits[copies]).alias("bits"), F.lit(0).alias("rows"))
    # A mark holds for all rows of its id and text, so repeated rows get it together.
    found = judged.union(marks).groupBy("row_id", "part", "print").agg(F.bit_or("bits").alias("bits"), F.sum("rows").alias("rows"))

    said = labels.groupBy(F.col("doc_id").alias("row_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    # One row per part and combination of failed filters: at most 2 ** filters a part.
    combined = found.join(said, "row_id", "left").groupBy("part", "bits").agg(
        F.sum("rows").alias("n"),
        F.sum(F.col("rows") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("rows") * F.coalesce("toxic", F.lit(0))).alias("toxic"),
    )
    fails = F.col("bits").bitwiseAND(F.col("own")) != 0
    gone = F.col("bits").bitwiseAND(F.col("before")) != 0
    # Of the filters that a document fails, each comes first in an equal share of the orders.
    first_in = F.lit(factorial(len(names))) / F.bit_count("bits")

    def total(which: Column, what: str | Column = "n") -> Column:
        return F.sum(F.when(which, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    return (
        combined.select("*", F.inline(_steps(names)))
        .groupBy("part", "filter_order", "step")
        .agg(
            total(~fails & ~gone).alias("kept"),
            total(fails & ~gone).alias("removed"),
            total(fails & gone).alias("redundant"),
            total(F.col("bits") == F.col("own")).alias("unique_fails"),
            total(fails & ~gone, "good").alias("good_lost"),
            total(fails & ~gone, "toxic").alias("toxic_lost"),
            total(fails, F.col("n") * F.round(first_in)).alias("shapley"),
        )
    )
