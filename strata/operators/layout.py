"""File layout of stored tables: compaction and key clustering.

Both rewrite a table as a new snapshot version (see `strata.sources.snapshots`)
with Spark's own writers; rows are unchanged.  Clustering on one key is range
partitioning on that key followed by a sort inside each partition, so every
output file covers a key range disjoint from the others and a lookup on the
key can skip files by their Parquet min/max statistics.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources import snapshots

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def limit_output_files(df: DataFrame, n: int | None) -> DataFrame:
    """Cap the number of files a write produces; `None` leaves the plan alone."""
    return df if not n else df.repartition(n)


def file_count(total_bytes: int, target_bytes: int) -> int:
    """Files needed so that each is near `target_bytes` (at least one)."""
    if target_bytes <= 0:
        raise ValueError("target_bytes must be positive")
    return max(1, math.ceil(total_bytes / target_bytes))


def cluster_by_key(df: DataFrame, keys: list[str], files: int) -> DataFrame:
    """Range-partition on `keys` into `files` partitions, sorted inside each."""
    return df.repartitionByRange(files, *[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(
        *keys
    )


def compact_and_cluster(
    df: DataFrame, table: str, keys: list[str], total_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES
) -> str:
    """Write `df` clustered by `keys` as a new snapshot version of `table`."""
    files = file_count(total_bytes, target_bytes)
    return snapshots.write_snapshot(cluster_by_key(df, keys, files), table)


def compact(df: DataFrame, table: str, total_bytes: int, target_bytes: int = DEFAULT_TARGET_BYTES) -> str:
    """Bin-pack `df` into about total_bytes / target_bytes files as a new version.

    `coalesce` merges input partitions without a shuffle, so the rewrite is one
    read and one write of the table.
    """
    return snapshots.write_snapshot(df, table, num_files=file_count(total_bytes, target_bytes))
