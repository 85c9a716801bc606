"""Severity of toxic language, by a cumulative-link ordinal regression on words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.contamination import words_of
from strata.sources.storage import cut_lineage

#: Besides whole words, their beginnings of so many bytes are features, for inflected and compound forms.
PREFIXES = (3, 4, 5, 6)
#: Grades above zero, by how many toxic words a toxic text has.
GRADES = 3
WORDS_KEPT = 300_000
#: Log odds of a feature times the root of its toxic texts, below which it may mark toxic texts by chance.
EVIDENCE = 8


def features_of(word: bytes) -> list[bytes]:
    return [word + b"$", *(word[:n] for n in PREFIXES if len(word) >= n)]


@dataclass
class SeverityModel:
    """P(grade > k) = logistic(sum of a text's weights - thresholds[k]), with shared weights."""

    weights: dict[bytes, float]
    thresholds: list[float]

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the chance of a grade above 0, 1, ..."""
        return 1 / (1 + np.exp(np.subtract.outer(np.asarray(self.thresholds), scores).T))


class WordWeights(dict):
    """The known features of words seen before; emptied when it is full."""

    def __init__(self, known):
        super().__init__()
        self.known = known

    def __missing__(self, word: bytes) -> tuple[bytes, ...]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = out = tuple(f for f in features_of(word) if f in self.known)
        return out


def fit_ordinal(
    rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, odds: np.ndarray, penalty: float = 1e-3, steps: int = 600
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the ordinal regression, by gradient steps on the mean log-likelihood.

    `rows` and `columns` name the features that are set.  A feature's weight is
    its log odds times a factor, and the penalty keeps the factors near a common
    one.  Towards zero instead, a word that mostly comes with other toxic words
    would get no weight of its own, and texts with that word alone would pass.
    Thresholds stay in order: each is the one before plus a positive gap.
    """
    n, n_columns, top = len(grades), len(odds), int(GRADES)
    # The last factor is the common one; the others are what each feature adds to it.
    factors, raw = np.zeros(n_columns + 1), np.zeros(top)
    moment, spread = np.zeros(n_columns + 1 + top), np.zeros(n_columns + 1 + top)
    edges = np.empty(top + 2)
    edges[0], edges[-1] = -np.inf, np.inf
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -500, 500)))
    for step in range(1, steps + 1):
        gaps = np.exp(raw[1:])
        edges[1:-1] = raw[0] + np.r_[0, np.cumsum(gaps)]
        weights = odds * (factors[:-1] + factors[-1])
        scores = np.bincount(rows, weights[columns], n)
        upper, lower = logistic(edges[grades + 1] - scores), logistic(edges[grades] - scores)
        share = np.maximum(upper - lower, 1e-12)
        by_score = (upper + lower - 1) / n
        by_edge = np.bincount(grades + 1, upper * (1 - upper) / share, top + 2)
        by_edge -= np.bincount(grades, lower * (1 - lower) / share, top + 2)
        inner = by_edge[1:-1] / n
        tails = np.cumsum(inner[::-1])[::-1]
        by_factor = odds * np.bincount(columns, by_score[rows], n_columns)
        slope = np.r_[by_factor - penalty * factors[:-1], by_factor.sum(), tails[0], tails[1:] * gaps]
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        factors, raw = factors + change[: n_columns + 1], raw + change[n_columns + 1 :]
    return odds * (factors[:-1] + factors[-1]), raw[0] + np.r_[0, np.cumsum(np.exp(raw[1:]))]


def _family(words: set[bytes]) -> int:
    """Equal for most near copies: the words that come first in three hash orders."""
    least = [min(xxhash.xxh32_intdigest(w, seed) for w in words) for seed in (1, 2, 3)] if words else []
    return xxhash.xxh64_intdigest(repr(least)) >> 1


def fit_severity(docs: DataFrame, labels: DataFrame, sample: int = 10_000, max_features: int = 4096) -> SeverityModel:
    """Fit a model on at most `sample` labelled documents (`labels`: doc_id, toxic 0 or 1).

    The sample is chosen by a hash of doc_id; near copies in it count once.
    Labels only tell toxic texts from others, so a toxic text's grade is the
    third it falls into by its number of different words that mark toxic texts.  Null
    labels and texts are left out.  Without toxic labels nothing is ever toxic.
    """
    chosen = (
        labels.where("toxic is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def families(texts: pd.Series) -> pd.Series:
        return pd.Series([_family(set(words_of(t))) for t in texts])

    labelled = cut_lineage(
        docs.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(chosen), "doc_id")
        .withColumn("family", F.pandas_udf(families, "long")("text"))
        .dropDuplicates(["family", "toxic"])
        .select("text", (F.col("toxic") > 0).alias("toxic"))
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found[toxic].update({f for w in set(words_of(text.as_py())) for f in features_of(w)})
        keys = list(found[True])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array([found[True][k] for k in keys], pa.int64()), pa.array([0] * len(keys), pa.int64())],
            ["feature", "toxic", "other"],
        )
        keys = list(found[False])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), pa.array([0] * len(keys), pa.int64()), pa.array([found[False][k] for k in keys], pa.int64())],
            ["feature", "toxic", "other"],
        )

    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, other = n.get(True, 0), n.get(False, 0)
    odds = F.log((F.col("toxic") + 0.5) / F.lit(toxic + 1.0)) - F.log((F.col("other") + 0.5) / F.lit(other + 1.0))
    marks = (
        labelled.mapInArrow(count, "feature binary, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") >= max(3, toxic // 100))
        .withColumn("odds", odds)
        .where((F.col("odds") > 2) & (F.col("odds") * F.sqrt("toxic") > EVIDENCE))
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "feature")
        .limit(max_features)
        .collect()
    )
    if not marks or not other:
        return SeverityModel({}, [np.inf] * GRADES)
    known = {bytes(r["feature"]): i for i, r in enumerate(marks)}

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = WordWeights(known)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                found = {w: store[w] for w in words}
                rows.append((sorted({known[f] for x in found.values() for f in x}), float(sum(map(bool, found.values())))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([r for r, _ in rows], pa.list_(pa.int32())), pa.array([s for _, s in rows], pa.float64())],
                ["toxic", "found", "marked"],
            )

    train = labelled.mapInArrow(indexed, "toxic boolean, found array<int>, marked double").toPandas()
    marked = train["marked"].to_numpy()
    cuts = np.quantile(marked[train["toxic"]], [i / GRADES for i in range(1, GRADES)])
    grades = np.where(train["toxic"], 1 + np.searchsorted(cuts, marked), 0)
    sizes = train["found"].map(len).to_numpy()
    columns = np.concatenate([*train["found"], np.empty(0, int)]).astype(int)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(train)), sizes), columns, grades, np.array([r["odds"] for r in marks]))
    return SeverityModel({f: float(weights[i]) for f, i in known.items()}, thresholds.tolist())


def severity_of(model: SeverityModel) -> Callable[..., Column]:
    """A function from a column of texts to a column of (severity, grade, toxic)."""

    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        store, weights = WordWeights(model.weights), model.weights
        for texts in batches:
            scores = []
            for text in texts:
                found = {f for w in set(words_of(text)) if store[w] for f in store[w]}
                scores.append(sum(weights[f] for f in sorted(found)))
            above = model.above(np.array(scores, float))
            grades = (above >= 0.5).sum(axis=1)
            yield pd.DataFrame({"severity": above.sum(axis=1), "grade": grades.astype("int32"), "toxic": grades > 0})

    return F.pandas_udf(grade, "severity double, grade int, toxic boolean")


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Grade every document: doc_id, severity (expected grade, 0 to 3), grade and toxic.

    `grade` is the highest grade that is as likely reached as not; `toxic` means
    a grade of at least 1.  Null and blank texts have none of the model's words.
    Rows are graded one by one, so copies get equal grades; other columns are
    ignored.  An empty table gives no rows.
    """
    return docs.select("doc_id", severity_of(model)("text").alias("found")).select("doc_id", "found.*")
