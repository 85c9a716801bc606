"""Streaming bronze and silver jobs.

Bronze keeps the first landed version of each key over the whole life of its
checkpoint.  A plain streaming `dropDuplicates` would keep an arbitrary row
when one micro-batch holds several versions of a key, so bronze instead runs
a streaming aggregation keyed on the business key: its state (in the
checkpoint) holds, per key, the version with the smallest (landed_at, id,
position) and the time of the micro-batch that first saw the key.  In update
mode each micro-batch emits the keys it touched; `foreachBatch` appends those
seen for the first time.  Each micro-batch writes its own folder, replaced
if the batch is replayed, so a restart neither loses nor repeats rows.

Silver streams the bronze folder, drops NULL keys, cleanses, stamps and
deduplicates by key with a state store, and appends to a catalog table
through the file sink, whose log makes the append exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from strata import specs
from strata.functions import audit_timestamp
from strata.operators.keys import drop_null_keys, stream_dedup
from strata.operators.layout import limit_output_files
from strata.operators.versions import earliest
from strata.plans.layers import silver_expressions
from strata.sources import storage
from strata.sources.tables import table_stream_source
from strata.streaming import sinks

# Landing time of the kept record; stored beside the bronze columns so that
# downstream streams can window on it, and left out by readers of the table.
LANDED_AT = "_landed_at"


def bronze_storage_schema(entity: specs.EntitySpec) -> StructType:
    return StructType(list(entity.bronze_schema.fields) + [StructField(LANDED_AT, TimestampType())])


def first_seen_versions(
    records: DataFrame, entity: specs.EntitySpec, order_cols: Sequence[str]
) -> DataFrame:
    """Streaming aggregation: per key, the earliest version and first/last batch time."""
    values = entity.value_fields + ["landed_at"]
    stamped = records.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(entity.key).agg(
        earliest(order_cols, values).alias("_v"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_last_seen"),
    )


def _append_new_keys(sink: str, entity: specs.EntitySpec, files: int | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("_first_seen") == F.col("_last_seen")).select(
            entity.key,
            *[F.col(f"_v.{c}").alias(c) for c in entity.value_fields],
            F.col("_first_seen").alias(entity.bronze_audit),
            F.col("_v.landed_at").alias(LANDED_AT),
        )
        limit_output_files(rows, files).write.mode("overwrite").parquet(f"{sink}/batch-{batch_id:010d}")

    return write


def start_bronze(
    records: DataFrame,
    entity: specs.EntitySpec,
    sink: str,
    checkpoint: str,
    order_cols: Sequence[str] = ("landed_at", "drop_id", "pos"),
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the bronze stream over a streaming DataFrame of records.

    `records` holds the record fields plus `landed_at` and the tie-break
    columns in `order_cols`.  The query drains what is available and stops.
    Each micro-batch writes `files_per_batch` files, or as many as Spark finds fit.
    """
    sinks.guard_checkpoint(records.sparkSession, sink, checkpoint)
    writer = (
        first_seen_versions(records, entity, order_cols)
        .writeStream.outputMode("update")
        .foreachBatch(_append_new_keys(sink, entity, files_per_batch))
    )
    return sinks.drain_available_now(sinks.checkpoint_resume(writer, checkpoint)).start()


def read_bronze(spark: SparkSession, sink: str, entity: specs.EntitySpec, with_landing: bool = False) -> DataFrame:
    """Batch read of a bronze table (all committed micro-batch folders)."""
    schema = bronze_storage_schema(entity) if with_landing else entity.bronze_schema
    if not storage.list_names(spark, sink):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink)


def silver_stream(bronze: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    """Cleanse a stream of bronze rows: drop NULL keys, apply silver rules,
    stamp, keep one row per key."""
    cleansed = drop_null_keys(bronze, [entity.key]).withColumns(silver_expressions(entity))
    return stream_dedup(audit_timestamp(cleansed, "_silver_processed_at"), [entity.key])


def start_silver(
    spark: SparkSession,
    entity: specs.EntitySpec,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    database: str = specs.SILVER_DATABASE,
) -> StreamingQuery:
    """Stream the bronze table into the named silver table at `silver_path`."""
    storage.make_dirs(spark, bronze_path)
    bronze = table_stream_source(spark, bronze_path, entity.bronze_schema)
    cleansed = silver_stream(bronze, entity).select(*[f.name for f in entity.silver_schema.fields])
    return sinks.stream_table_sink(cleansed, entity.silver_table, silver_path, checkpoint, database)


def read_silver(spark: SparkSession, silver_path: str, entity: specs.EntitySpec) -> DataFrame:
    """Batch read of a silver table through its sink log."""
    if not storage.exists(spark, f"{silver_path}/_spark_metadata"):
        return spark.createDataFrame([], entity.silver_schema)
    return spark.read.schema(entity.silver_schema).parquet(silver_path)


def silver_with_landing(bronze: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    """Silver rows of bronze rows, each with `accepted_at`, the kept record's landing time."""
    cleansed = drop_null_keys(bronze, [entity.key]).withColumns(silver_expressions(entity))
    return cleansed.withColumnRenamed(LANDED_AT, "accepted_at")


def silver_stream_with_landing(spark: SparkSession, bronze_path: str, entity: specs.EntitySpec) -> DataFrame:
    """`silver_with_landing` as a stream over a bronze table that no run is writing.

    Such a table holds each key once, so no state is kept to tell repeated keys.
    """
    storage.make_dirs(spark, bronze_path)
    return silver_with_landing(table_stream_source(spark, bronze_path, bronze_storage_schema(entity)), entity)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
