"""Readers for Parquet tables: drop tables, stored layers and snapshots.

Every reader passes an explicit schema where one is known, so no inference
pass runs and a Parquet stream (which needs a schema) can share the code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strata import specs
from strata.sources.storage import is_file

#: Files are never skipped for their age: copies and archives may carry any date.
ANY_AGE = "100000d"
#: JSON files of either case, compressed or not.
JSON_FILES = "*.{[jJ][sS][oO][nN],[jJ][sS][oO][nN].*}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of the Parquet table `name` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_order_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, specs.ORDERS.drops_table)


def read_customer_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, specs.CUSTOMERS.drops_table)


def read_drops(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    return read_table(spark, tables_dir, entity.drops_table)


def read_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_lines")


def read_price_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_adjustments")


def table_snapshot_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All committed rows of a stored table.

    A directory written by a streaming file sink is read through its
    `_spark_metadata` log, so files of uncommitted batches stay invisible.
    """
    return spark.read.schema(schema).parquet(path)


def table_stream_source(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream an append-only Parquet table: every row at first, then only new files.

    Sub-folders are searched (each bronze micro-batch writes its own folder) and
    no file is skipped for its age.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def drop_table_stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a Parquet table of drops: a single file, or a folder of part files and sub-folders."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        # A stream watches folders, so a single file is its folder with a filter.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def json_stream_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    mode: str = "PERMISSIVE",
    multi_line: bool = False,
) -> DataFrame:
    """Read landing JSON files not seen before, with a declared envelope schema.

    Dated sub-folders are searched, extensions may be upper case, and files
    whose modification time is weeks old are still read.  Each row carries
    the file it came from and that file's modification time.
    """
    from pyspark.sql import functions as F

    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", ANY_AGE)
        .option("mode", mode)
        .option("multiLine", str(multi_line).lower())
        .option("pathGlobFilter", JSON_FILES)
        .json(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
        .withColumn("landed_at", F.col("_metadata.file_modification_time"))
    )
