"""Stream sinks and run control shared by the streaming jobs.

Every streaming job in strata drains the input available when it starts and
then stops (`drain_available_now`), and keeps its progress in a checkpoint
that belongs to exactly one sink (`checkpoint_resume`), so rerunning it after
a stop resumes where it left off and a run with no new input adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from strata.sources import snapshots, storage


def guard_checkpoint(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse a new checkpoint for a sink that already holds data.

    With a fresh checkpoint, Spark would start over and either replay every
    input row into the sink or, for a file sink, skip batches it believes are
    committed; both silently corrupt the table.
    """
    has_data = any(not n.startswith((".", "_")) for n in storage.list_names(spark, sink)) or storage.exists(
        spark, f"{sink}/_spark_metadata"
    )
    if has_data and not storage.exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"sink {sink} holds data but checkpoint {checkpoint} is new")


def checkpoint_resume(writer: DataStreamWriter, checkpoint: str) -> DataStreamWriter:
    """Keep offsets and operator state in `checkpoint`, so a later run resumes."""
    return writer.option("checkpointLocation", checkpoint)


def drain_available_now(writer: DataStreamWriter) -> DataStreamWriter:
    """Process the backlog present at start, in as many micro-batches as the
    source limits allow, then stop."""
    return writer.trigger(availableNow=True)


def stream_append_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append each micro-batch to a Parquet table addressed by path.

    The file sink's log makes the append exactly-once: readers see only files
    of committed batches.
    """
    guard_checkpoint(df.sparkSession, path, checkpoint)
    writer = df.writeStream.format("parquet").outputMode("append")
    return drain_available_now(checkpoint_resume(writer, checkpoint)).start(path)


def stream_table_sink(
    df: DataFrame, name: str, path: str, checkpoint: str, database: str
) -> StreamingQuery:
    """Append to the catalog table `database.name` stored at `path`.

    The database is created if absent; an existing table of that name is
    pointed at `path` first, since `toTable` writes where the catalog says.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.{name}"
    point_table_at(spark, table, path)
    guard_checkpoint(spark, path, checkpoint)
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    return drain_available_now(checkpoint_resume(writer, checkpoint)).toTable(table)


def point_table_at(spark: SparkSession, name: str, path: str) -> None:
    """Make an existing catalog table `name` use `path`."""
    if not spark.catalog.tableExists(name):
        return
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").take(1)
    current = rows[0]["data_type"] if rows else None
    wanted = path if "://" in path else f"file:{path}"
    if current not in (path, wanted):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")


def snapshot_overwrite_sink(df: DataFrame, table: str) -> str:
    """Replace a table's whole content with a batch result, as a new version
    that readers switch to only once it is committed."""
    return snapshots.write_snapshot(df, table)
