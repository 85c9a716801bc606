"""Stored version histories: each run appends the versions it closes and keeps the current ones.

A history is two tables.  `closed` holds the versions whose interval has ended;
each micro-batch appends its own part.  `current` holds one open version per
key, as each micro-batch left it.  A micro-batch reads what the one before it
left, so repeating it after a failure gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import specs
from strata.operators.flatten import envelope_records
from strata.operators.versions import version_history
from strata.plans.layers import silver_expressions
from strata.sources import storage
from strata.sources.tables import drop_table_stream_source, table_path
from strata.streaming import sinks


def history_schema(entity: specs.EntitySpec) -> T.StructType:
    fields = [f for f in entity.silver_schema.fields if f.name in entity.fields]
    times = [T.StructField(name, T.TimestampType()) for name in ("valid_from", "valid_to")]
    return T.StructType([*fields, *times, T.StructField("is_current", T.BooleanType())])


def _merge_batch(entity: specs.EntitySpec, folder: str) -> Callable[[DataFrame, int], None]:
    names = history_schema(entity).names

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = storage.cut_lineage(batch.where(F.col(entity.key).isNotNull()).withColumns(silver_expressions(entity)))
        current = _stored(spark, f"{folder}/current/batch={batch_id - 1:010d}", entity)
        keys = records.select(entity.key).distinct()
        # A current version takes part as a record that landed before all new ones.
        known = current.join(keys, entity.key, "left_semi").select(
            *entity.fields, F.col("valid_from").alias("landed_at"), F.lit(-1).cast("long").alias("drop_id"), F.lit(-1).alias("pos")
        )
        merged = version_history(
            records.select(known.columns).union(known), entity.key, entity.value_fields, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        merged = storage.cut_lineage(merged.select(names))
        merged.where(~F.col("is_current")).write.mode("overwrite").parquet(f"{folder}/closed/batch={batch_id:010d}")
        untouched = current.join(keys, entity.key, "left_anti").select(names)
        untouched.union(merged.where("is_current")).write.mode("overwrite").parquet(f"{folder}/current/batch={batch_id:010d}")

    return write


def _stored(spark: SparkSession, path: str, entity: specs.EntitySpec) -> DataFrame:
    schema = history_schema(entity)
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def update_history(spark: SparkSession, drops: str, entity: specs.EntitySpec, folder: str) -> DataFrame:
    """Merge the drops that landed since the last run into the history under `folder` and return it."""
    records = envelope_records(drop_table_stream_source(spark, drops, entity.drops_schema), entity)
    writer = records.writeStream.foreachBatch(_merge_batch(entity, folder))
    sinks.drain_available_now(sinks.checkpoint_resume(writer, f"{folder}/checkpoint")).start().awaitTermination()
    batches = sorted(storage.list_names(spark, f"{folder}/current"))
    latest = _stored(spark, f"{folder}/current/{batches[-1] if batches else ''}", entity)
    return latest.union(_stored(spark, f"{folder}/closed", entity))


def order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change of (customer_id, amount, order_status) of each order, from the stored history."""
    drops = table_path(tables_dir, specs.ORDERS.drops_table)
    return update_history(spark, drops, specs.ORDERS, storage.work_root(spark, "order-history"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per change of (customer_name, state) of each customer, from the stored history."""
    drops = table_path(tables_dir, specs.CUSTOMERS.drops_table)
    return update_history(spark, drops, specs.CUSTOMERS, storage.work_root(spark, "customer-history"))
