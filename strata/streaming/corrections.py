"""Layers that can be corrected: take a landing file back, erase customers, outlive lost checkpoints.

The refresh here keeps the same layers as `strata.streaming.jobs`: the first
landed version of each key in bronze, cleansed in silver, summed up per
customer.  There, a stream's state remembers the keys, so a stored row can't
be taken back.  Here, a key is known as long as the bronze table has it:

* Each micro-batch appends the first version of every key that bronze lacks,
  then the same rows, cleansed, to silver.  A repeated batch replaces its own
  part of each table.
* A correction rewrites the tables it changes, and notes the file or customers
  it took out, so that later runs leave their records aside.
* If a checkpoint is lost, a stream reads its feed from the start and appends
  only what the tables lack.

Bronze rows carry the landing file and time of the record they hold.  A run
reads the key column of bronze once per micro-batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import specs
from strata.functions.time import utc_literal
from strata.operators.flatten import envelope_records
from strata.operators.keyed_table import append_new_keys, read_keyed, rewrite
from strata.operators.versions import first_version
from strata.plans import marts
from strata.plans.layers import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL, silver_expressions
from strata.sources import snapshots, storage
from strata.sources.tables import drop_table_stream_source, table_path
from strata.streaming import sinks

ENTITIES = (specs.ORDERS, specs.CUSTOMERS)
WITHDRAWN = T.StructType([T.StructField("source_file", T.StringType())])
ERASED = T.StructType([T.StructField("customer_id", T.IntegerType())])
ORIGIN = [T.StructField("landed_at", T.TimestampType()), T.StructField("source_file", T.StringType())]


@dataclass(frozen=True)
class Layers:
    """The stored tables under `root` and the folder of drop tables that feeds them."""

    spark: SparkSession
    root: str
    drops: str

    def bronze_path(self, entity: specs.EntitySpec) -> str:
        return f"{self.root}/bronze/{entity.name}"

    def silver_path(self, entity: specs.EntitySpec) -> str:
        return f"{self.root}/silver/{entity.name}"

    @property
    def summary_path(self) -> str:
        return f"{self.root}/gold/customer_sales_summary"

    def bronze(self, entity: specs.EntitySpec) -> DataFrame:
        """Bronze rows with the landing time and file of each."""
        return read_keyed(self.spark, self.bronze_path(entity), bronze_schema(entity))

    def silver(self, entity: specs.EntitySpec) -> DataFrame:
        return read_keyed(self.spark, self.silver_path(entity), entity.silver_schema)

    def summary(self) -> DataFrame:
        return snapshots.read_snapshot(self.spark, self.summary_path, specs.SALES_SUMMARY)

    def withdrawn(self) -> DataFrame:
        return snapshots.read_snapshot(self.spark, f"{self.root}/corrections/withdrawn_files", WITHDRAWN)

    def erased(self) -> DataFrame:
        return snapshots.read_snapshot(self.spark, f"{self.root}/corrections/erased_customers", ERASED)

    def wanted(self, records: DataFrame) -> DataFrame:
        """Records of files not withdrawn and customers not erased; a null customer stays.

        A correction that was never made costs no join over all records.
        """
        for gone, column in ((self.withdrawn, "source_file"), (self.erased, "customer_id")):
            out = gone()
            if not out.isEmpty():
                records = records.join(out, column, "left_anti")
        return records


def bronze_schema(entity: specs.EntitySpec) -> T.StructType:
    return T.StructType([*entity.bronze_schema.fields, *ORIGIN])


def bronze_rows(records: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    """The first landed version of each key, stamped."""
    kept = first_version(records, entity.key, [*entity.value_fields, "landed_at", "source_file"], keep_null_key=True)
    return kept.withColumn(entity.bronze_audit, F.current_timestamp()).select(bronze_schema(entity).names)


def silver_rows(bronze: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    cleansed = bronze.where(F.col(entity.key).isNotNull()).withColumns(silver_expressions(entity))
    return cleansed.withColumn("_silver_processed_at", F.current_timestamp()).select(entity.silver_schema.names)


def _append_batch(at: Layers, entity: specs.EntitySpec, stream: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"{stream}-{batch_id:010d}"
        rows = bronze_rows(at.wanted(batch), entity)
        added = append_new_keys(rows, entity.key, at.bronze_path(entity), part, bronze_schema(entity))
        append_new_keys(silver_rows(added, entity), entity.key, at.silver_path(entity), part, entity.silver_schema)

    return write


def refresh(at: Layers, until: dt.datetime | None = None) -> None:
    """Carry new drops, those landed by `until` if given, through all layers and store a new summary."""
    running = []
    for entity in ENTITIES:
        folder = f"{at.root}/checkpoints/{entity.name}"
        # A stream's name is part of the parts it writes, so a new stream never replaces those of a lost one.
        stream = next(iter(storage.list_names(at.spark, folder)), uuid.uuid4().hex[:8])
        drops = drop_table_stream_source(at.spark, table_path(at.drops, entity.drops_table), entity.drops_schema)
        if until is not None:
            drops = drops.where(F.col("landed_at") <= utc_literal(until))
        writer = envelope_records(drops, entity).writeStream.foreachBatch(_append_batch(at, entity, stream))
        running.append(sinks.drain_available_now(sinks.checkpoint_resume(writer, f"{folder}/{stream}")).start())
    for query in running:
        query.awaitTermination()
    publish(at)


def publish(at: Layers) -> None:
    """Store the summary of both silver tables as a new version."""
    summary = marts.summarize_customer_sales(at.silver(specs.ORDERS), at.silver(specs.CUSTOMERS))
    snapshots.write_snapshot(marts.with_gold_stamp(summary), at.summary_path)


def summary_as_of(at: Layers, as_of: dt.datetime) -> DataFrame:
    """The summary as it stood once only the drops landed by `as_of` (UTC) were processed.

    Bronze only ever adds rows, each with its landing time, so its past version
    is the rows landed by then.
    """
    orders, customers = (silver_rows(at.bronze(e).where(F.col("landed_at") <= utc_literal(as_of)), e) for e in ENTITIES)
    return marts.summarize_customer_sales(orders, customers)


def withdraw_file(at: Layers, source_file: str) -> None:
    """Undo a landing file in every layer, as if it had never landed.

    Each key whose record came from the file takes the next delivered version
    from the remaining files; a key that no other file delivered goes.  New
    drops are carried through first, so the next version of a key may be one
    that landed just now.  Withdrawing a file again, or one that never landed,
    changes nothing.
    """
    refresh(at)
    files = at.withdrawn().union(at.spark.createDataFrame([(source_file,)], WITHDRAWN)).distinct()
    snapshots.write_snapshot(files, f"{at.root}/corrections/withdrawn_files")
    for entity in ENTITIES:
        bronze = at.bronze(entity)
        hit = storage.cut_lineage(bronze.where(F.col("source_file") == source_file).select(F.col(entity.key).alias("hit")))
        if hit.isEmpty():
            continue
        drops = at.spark.read.schema(entity.drops_schema).parquet(table_path(at.drops, entity.drops_table))
        delivered = at.wanted(envelope_records(drops, entity))
        again = delivered.join(hit, delivered[entity.key].eqNullSafe(F.col("hit")), "left_semi")
        promoted = storage.cut_lineage(bronze_rows(again, entity))
        silver = at.silver(entity).join(hit, F.col(entity.key) == F.col("hit"), "left_anti")
        # Bronze names the file's keys, so it comes last: a correction that failed halfway can run again.
        rewrite(silver.union(silver_rows(promoted, entity)), at.silver_path(entity))
        rewrite(bronze.where(~F.col("source_file").eqNullSafe(F.lit(source_file))).union(promoted), at.bronze_path(entity))
    publish(at)


def erase(at: Layers, ids: DataFrame) -> list[str]:
    """Delete the customers in `ids` (customer_id) and their orders from every layer.

    Later runs leave their records aside.  Returns the folders of the replaced
    table versions, which still hold the erased rows: whoever owns the storage
    has to remove them.  Rows without a customer stay.
    """
    gone = at.erased().union(ids.select(F.col("customer_id").cast("int")).where("customer_id is not null")).distinct()
    snapshots.write_snapshot(gone, f"{at.root}/corrections/erased_customers")
    old = []
    for entity in ENTITIES:
        for rows, path in ((at.silver(entity), at.silver_path(entity)), (at.bronze(entity), at.bronze_path(entity))):
            old.append(rewrite(rows.join(at.erased(), "customer_id", "left_anti").select(rows.columns), path))
    replaced = snapshots.latest_snapshot_path(at.spark, at.summary_path)
    publish(at)
    return [*old, *([replaced] if replaced else [])]


# ---------------------------------------------------------------------------
# Jobs over a folder of drop tables, each in a new folder under the cluster's
# checkpoint location.

AS_OF = dt.datetime(2026, 2, 15)
BACKFILL = "landing/orders/backfill/orders-export-full.json"
LOST_AT = AS_OF


def withdraw_landing_file(spark: SparkSession, tables_dir: str, source_file: str = BACKFILL) -> DataFrame:
    """Refresh all layers from the drop tables, withdraw a file, return the summary that then stands."""
    at = Layers(spark, storage.work_root(spark, "withdraw"), tables_dir)
    withdraw_file(at, source_file)
    return at.summary().drop("_gold_processed_at")


def customer_sales_summary_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Refresh all layers from the drop tables and return the summary as it stood at `as_of`."""
    at = Layers(spark, storage.work_root(spark, "as-of"), tables_dir)
    refresh(at)
    return summary_as_of(at, as_of)


def erase_customers(spark: SparkSession, tables_dir: str, ids: Iterable[int] = (1, 2, 3, 999999999)) -> DataFrame:
    """Refresh all layers from the drop tables, erase `ids`, return the summary that remains."""
    at = Layers(spark, storage.work_root(spark, "erase"), tables_dir)
    refresh(at)
    for folder in erase(at, spark.createDataFrame([(int(i),) for i in ids], ERASED)):
        storage.remove_own(spark, folder)
    return at.summary().drop("_gold_processed_at")


def _row_counts(at: Layers, name: str) -> DataFrame:
    """(table_name, <name>, repeated_keys) of every stored table."""
    tables = {f"{layer}_{e.name}": (read(e), e.key) for layer, read in (("bronze", at.bronze), ("silver", at.silver)) for e in ENTITIES}
    tables["customer_sales_summary"] = at.summary(), "customer_id"
    counts = None
    for table, (rows, key) in tables.items():
        per_key = rows.groupBy(key).agg(F.count("*").alias("n"))
        one = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias(name), F.count_if(F.col("n") > 1).alias("repeated_keys"))
        one = one.select(F.lit(table).alias("table_name"), name, "repeated_keys")
        counts = one if counts is None else counts.union(one)
    return counts


def recover_lost_checkpoints(spark: SparkSession, tables_dir: str, lost_at: dt.datetime = LOST_AT) -> DataFrame:
    """Rehearse the loss of all checkpoints: rows of each stored table at the loss and after the recovery.

    The drops landed by `lost_at` go through the layers; then a refresh without
    their checkpoints brings the rest.
    """
    root = storage.work_root(spark, "recover")
    at = Layers(spark, root, tables_dir)
    refresh(at, until=lost_at)
    before = storage.cut_lineage(_row_counts(at, "rows_before").drop("repeated_keys"))
    storage.remove_own(spark, f"{root}/checkpoints")
    refresh(at)
    after = _row_counts(at, "rows_after")
    return before.join(after, "table_name").select("table_name", "rows_before", "rows_after", "repeated_keys")


# Reference SQL (DuckDB dialect) over the drop tables registered as views: what
# withdrawing the default file and erasing the default ids leave.
WITHDRAW_LANDING_FILE_SQL = f"""
WITH so AS ({SILVER_ORDERS_SQL.replace("FROM order_drops", f"FROM order_drops WHERE source_file <> '{BACKFILL}'")}),
sc AS ({SILVER_CUSTOMERS_SQL.replace("FROM customer_drops", f"FROM customer_drops WHERE source_file <> '{BACKFILL}'")})
SELECT sc.customer_id, sc.customer_name, sc.state, SUM(so.amount) AS total_spent, COUNT(*) AS total_orders
FROM so JOIN sc ON so.customer_id = sc.customer_id
GROUP BY sc.customer_id, sc.customer_name, sc.state
"""

ERASE_CUSTOMERS_SQL = f"""
WITH s AS ({marts.CUSTOMER_SALES_SUMMARY_SQL})
SELECT * FROM s WHERE customer_id NOT IN (1, 2, 3, 999999999)
"""
