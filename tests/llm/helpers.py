"""Small tables for the tests."""

from __future__ import annotations

import random

from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, node string, n_chars long"


def documents(spark: SparkSession, texts: list[str | None]):
    """A table of texts, with columns whose names the operations use inside."""
    rows = [(i, t, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    """Sentences of 4 to 9 words, n words in all."""
    out, left = [], words(rng, n)
    while left:
        k = rng.randint(4, 9)
        out.append(" ".join(left[:k]).capitalize() + ".")
        left = left[k:]
    return " ".join(out)
