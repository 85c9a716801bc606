"""Business-key operators: NULL-key filtering and streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL business key (the filter reaches a Parquet scan)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def stream_dedup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key over the whole life of the stream's checkpoint.

    No watermark: a known key is always dropped, however late it comes, so
    the state holds one entry per key ever seen.
    """
    return df.dropDuplicates(list(keys))
