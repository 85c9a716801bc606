"""Stored tables with one row per key that can be appended to and rewritten.

A table's rows lie in the parts of its current version, `version=<n>/<part>`.
Appends add a part, which a repeated append of the same part replaces.  A
rewrite stores all rows as the first part of the next version; readers switch
to it once that part is complete, so a failed rewrite changes nothing.  The
keys a table knows are those of its rows: once a row is gone, its key can come
again.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata.sources import snapshots, storage

_REWRITTEN = "rewritten"


def _version(spark: SparkSession, table: str) -> int:
    """The current version: the latest completely written one, or 0."""
    for name in sorted(storage.list_names(spark, table), reverse=True):
        if storage.exists(spark, f"{table}/{name}/{_REWRITTEN}/_SUCCESS"):
            return int(name.split("=")[1])
    return 0


def part_path(spark: SparkSession, table: str, part: str) -> str:
    return f"{snapshots.version_path(table, _version(spark, table))}/{part}"


def _parts(spark: SparkSession, table: str, leave_out: str | None) -> list[str]:
    """Folders of the complete parts of the current version, but for `leave_out`."""
    folder = snapshots.version_path(table, _version(spark, table))
    return [
        f"{folder}/{part}"
        for part in storage.list_names(spark, folder)
        if part != leave_out and storage.exists(spark, f"{folder}/{part}/_SUCCESS")
    ]


def read_keyed(spark: SparkSession, table: str, schema: StructType, leave_out: str | None = None) -> DataFrame:
    """All rows of the current version, but for those of the part `leave_out`."""
    parts = _parts(spark, table, leave_out)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def append_new_keys(rows: DataFrame, key: str, table: str, part: str, schema: StructType) -> DataFrame:
    """Append the rows whose key the table lacks and return them as stored.

    `rows` has one row per key; null is a key like others.
    """
    spark = rows.sparkSession
    path = part_path(spark, table, part)
    if _parts(spark, table, leave_out=part):  # an empty table has no keys to compare
        known = read_keyed(spark, table, schema, leave_out=part).select(key)
        rows = rows.join(known, rows[key].eqNullSafe(known[key]), "left_anti")
    rows.select(schema.names).write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)


def rewrite(rows: DataFrame, table: str) -> str:
    """Make `rows` the table's whole content and return the folder of the version before.

    The earlier version stays until its owner removes it.
    """
    spark = rows.sparkSession
    version = _version(spark, table)
    rows.write.mode("overwrite").parquet(f"{snapshots.version_path(table, version + 1)}/{_REWRITTEN}")
    return snapshots.version_path(table, version)
