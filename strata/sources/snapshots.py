"""Snapshot tables: each full rewrite is a new version folder.

A Parquet overwrite is not atomic: a failed overwrite can leave no data at
all.  A snapshot table therefore never overwrites.  Each write goes to a new
folder `version=<n>` under the table path, and readers take the highest
version whose `_SUCCESS` marker exists (the marker is written by the job
commit, after every data file).  A failed write leaves the previous version
readable.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources import storage

_PREFIX = "version="


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a snapshot table, ascending."""
    versions = []
    for name in storage.list_names(spark, table):
        if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if storage.exists(spark, f"{table}/{name}/_SUCCESS"):
                versions.append(int(name[len(_PREFIX):]))
    return sorted(versions)


def version_path(table: str, version: int) -> str:
    return f"{table}/{_PREFIX}{version:08d}"


def write_snapshot(df: DataFrame, table: str, num_files: int | None = None) -> str:
    """Write `df` as the next version of `table` and return its folder."""
    spark = df.sparkSession
    taken = [
        int(n[len(_PREFIX):])
        for n in storage.list_names(spark, table)
        if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()
    ]
    path = version_path(table, (max(taken) + 1) if taken else 0)
    out = df.coalesce(num_files) if num_files else df
    out.write.mode("error").parquet(path)
    return path


def replace_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Replace the rows of `table` by those of `df` and return what is stored."""
    write_snapshot(df, table)
    return read_snapshot(df.sparkSession, table, df.schema)


def latest_snapshot_path(spark: SparkSession, table: str, as_of_version: int | None = None) -> str | None:
    versions = committed_versions(spark, table)
    if as_of_version is not None:
        versions = [v for v in versions if v <= as_of_version]
    return version_path(table, versions[-1]) if versions else None


def read_snapshot(
    spark: SparkSession, table: str, schema: StructType, as_of_version: int | None = None
) -> DataFrame:
    """Rows of the latest committed version (or the latest at or before a version)."""
    path = latest_snapshot_path(spark, table, as_of_version)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
