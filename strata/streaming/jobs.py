"""The layered refresh as one Spark application.

`refresh_all_layers` carries newly landed drops of both entities through
bronze and silver (streams that drain what is available and stop), writes
clustered copies of both silver tables, then recomputes the customer sales
summary from the silver tables and stores it as a new snapshot version.
Every path derives from one root, and every stream keeps its own checkpoint,
so running the job again only processes drops that landed since.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import specs
from strata.operators.flatten import envelope_records
from strata.operators.layout import DEFAULT_TARGET_BYTES, compact, compact_and_cluster
from strata.plans.layers import SILVER_ORDERS_SQL
from strata.plans.marts import summarize_customer_sales, with_gold_stamp
from strata.sources import snapshots, storage
from strata.sources.tables import drop_table_stream_source
from strata.streaming import layers as stream_layers


@dataclass(frozen=True)
class LayerPaths:
    """Locations of every stored layer and checkpoint under one root."""

    root: str

    def bronze(self, entity: specs.EntitySpec) -> str:
        return f"{self.root}/bronze/{entity.name}"

    def silver(self, entity: specs.EntitySpec) -> str:
        return f"{self.root}/silver/{entity.name}"

    def clustered(self, entity: specs.EntitySpec) -> str:
        return f"{self.root}/silver/{entity.name}_clustered"

    def bronze_compacted(self, entity: specs.EntitySpec) -> str:
        return f"{self.root}/bronze/{entity.name}_compacted"

    def summary(self) -> str:
        return f"{self.root}/gold/customer_sales_summary"

    def checkpoint(self, layer: str, entity: specs.EntitySpec) -> str:
        return f"{self.root}/_checkpoints/{layer}/{entity.name}"


def drop_records_stream(spark: SparkSession, drops_path: str, entity: specs.EntitySpec) -> DataFrame:
    """Stream of records from a table of drops, a file or a folder."""
    return envelope_records(drop_table_stream_source(spark, drops_path, entity.drops_schema), entity)


def start_bronze(spark: SparkSession, paths: LayerPaths, entity: specs.EntitySpec, drops_path: str) -> StreamingQuery:
    return stream_layers.start_bronze(
        drop_records_stream(spark, drops_path, entity),
        entity,
        paths.bronze(entity),
        paths.checkpoint("bronze", entity),
    )


def run_bronze(spark: SparkSession, paths: LayerPaths, entity: specs.EntitySpec, drops_path: str) -> None:
    start_bronze(spark, paths, entity, drops_path).awaitTermination()


def run_silver(spark: SparkSession, paths: LayerPaths, entity: specs.EntitySpec) -> None:
    stream_layers.start_silver(
        spark,
        entity,
        paths.bronze(entity),
        paths.silver(entity),
        paths.checkpoint("silver", entity),
    ).awaitTermination()


def layer_bronze(spark: SparkSession, paths: LayerPaths, entity: specs.EntitySpec, with_landing: bool = False) -> DataFrame:
    """Bronze rows of an entity."""
    return stream_layers.read_bronze(spark, paths.bronze(entity), entity, with_landing)


def layer_silver(spark: SparkSession, paths: LayerPaths, entity: specs.EntitySpec) -> DataFrame:
    """Silver rows of an entity."""
    return stream_layers.read_silver(spark, paths.silver(entity), entity)


def silver_batches_covered(spark: SparkSession, silver_path: str) -> int:
    """Id of the latest committed batch of a silver sink (-1 when empty)."""
    ids = [
        int(n.split(".")[0])
        for n in storage.list_names(spark, f"{silver_path}/_spark_metadata")
        if n.split(".")[0].isdigit()
    ]
    return max(ids) if ids else -1


def cluster_silver(
    spark: SparkSession,
    paths: LayerPaths,
    entity: specs.EntitySpec,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> str:
    """Write a copy of the silver table clustered by its key, unless the latest
    copy already covers the latest silver batch.  The streaming table itself is
    left untouched, so its stream resumes normally."""
    silver = paths.silver(entity)
    covered = silver_batches_covered(spark, silver)
    marker = f"{paths.clustered(entity)}/_covers/{covered}"
    latest = snapshots.latest_snapshot_path(spark, paths.clustered(entity))
    if latest is not None and storage.exists(spark, marker):
        return latest
    rows = layer_silver(spark, paths, entity)
    written = compact_and_cluster(
        rows, paths.clustered(entity), [entity.key], storage.total_bytes(spark, silver), target_bytes
    )
    storage.mark(spark, marker)
    return written


def compact_bronze(
    spark: SparkSession, paths: LayerPaths, entity: specs.EntitySpec, target_bytes: int
) -> str:
    """Rewrite the bronze table's micro-batch files into few large files, as a
    new version of the compacted copy; the streaming folder keeps growing."""
    bronze = paths.bronze(entity)
    rows = layer_bronze(spark, paths, entity, with_landing=True)
    return compact(rows, paths.bronze_compacted(entity), storage.total_bytes(spark, bronze), target_bytes)


def publish_summary(spark: SparkSession, paths: LayerPaths) -> str:
    """Recompute the summary from both silver tables and store a new version."""
    summary = with_gold_stamp(
        summarize_customer_sales(
            layer_silver(spark, paths, specs.ORDERS),
            layer_silver(spark, paths, specs.CUSTOMERS),
        )
    )
    return snapshots.write_snapshot(summary, paths.summary())


def read_summary(spark: SparkSession, paths: LayerPaths, as_of_version: int | None = None) -> DataFrame:
    return snapshots.read_snapshot(spark, paths.summary(), specs.SALES_SUMMARY, as_of_version)


def refresh_from_records(
    spark: SparkSession,
    paths: LayerPaths,
    records: dict[str, DataFrame],
    order_cols: Sequence[str] = ("landed_at", "drop_id", "pos"),
    target_bytes: int = DEFAULT_TARGET_BYTES,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run every layer once over streams of records, by entity name, and return the stored summary."""
    entities = [specs.ENTITIES[name] for name in records]
    # The two entities are independent: their streams run side by side.
    stream_layers.await_all(
        [
            stream_layers.start_bronze(
                records[entity.name],
                entity,
                paths.bronze(entity),
                paths.checkpoint("bronze", entity),
                order_cols,
                files_per_batch,
            )
            for entity in entities
        ]
    )
    stream_layers.await_all(
        [
            stream_layers.start_silver(
                spark, entity, paths.bronze(entity), paths.silver(entity), paths.checkpoint("silver", entity)
            )
            for entity in entities
        ]
    )
    # The clustered copies and the summary only read silver: they are written side by side.
    with ThreadPoolExecutor() as pool:
        written = [pool.submit(cluster_silver, spark, paths, entity, target_bytes) for entity in entities]
        written.append(pool.submit(publish_summary, spark, paths))
    for job in written:
        job.result()
    return read_summary(spark, paths)


def refresh_all_layers_at(
    spark: SparkSession,
    root: str,
    order_drops: str,
    customer_drops: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
) -> DataFrame:
    """Run every layer once over the drops landed so far and return the stored summary."""
    feeds = ((specs.ORDERS, order_drops), (specs.CUSTOMERS, customer_drops))
    records = {entity.name: drop_records_stream(spark, drops, entity) for entity, drops in feeds}
    return refresh_from_records(spark, LayerPaths(root), records, target_bytes=target_bytes)


# ---------------------------------------------------------------------------
# Jobs over a folder of drop tables, each in a new folder under the cluster's
# checkpoint location.


def drops_table_path(tables_dir: str, entity: specs.EntitySpec) -> str:
    return f"{tables_dir.rstrip('/')}/{entity.drops_table}.parquet"


def _fresh_paths(spark: SparkSession, name: str) -> LayerPaths:
    return LayerPaths(storage.work_root(spark, name))


def _bronze_only(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    paths = _fresh_paths(spark, f"bronze-{entity.name}")
    run_bronze(spark, paths, entity, drops_table_path(tables_dir, entity))
    return stream_layers.read_bronze(spark, paths.bronze(entity), entity)


def bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream order drops into a bronze table and return its rows."""
    return _bronze_only(spark, tables_dir, specs.ORDERS)


def bronze_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream customer drops into a bronze table and return its rows."""
    return _bronze_only(spark, tables_dir, specs.CUSTOMERS)


def _silver_only(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> tuple[LayerPaths, DataFrame]:
    paths = _fresh_paths(spark, f"silver-{entity.name}")
    run_bronze(spark, paths, entity, drops_table_path(tables_dir, entity))
    run_silver(spark, paths, entity)
    return paths, stream_layers.read_silver(spark, paths.silver(entity), entity)


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze orders into the named silver orders table and return its rows."""
    paths, rows = _silver_only(spark, tables_dir, specs.ORDERS)
    cluster_silver(spark, paths, specs.ORDERS)
    return rows


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream bronze customers into the named silver customers table and return its rows."""
    paths, rows = _silver_only(spark, tables_dir, specs.CUSTOMERS)
    cluster_silver(spark, paths, specs.CUSTOMERS)
    return rows


def _clustered(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec, target_bytes: int) -> DataFrame:
    paths, _ = _silver_only(spark, tables_dir, entity)
    path = cluster_silver(spark, paths, entity, target_bytes)
    return spark.read.schema(entity.silver_schema).parquet(path)


def cluster_silver_orders(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Silver orders rewritten as a copy clustered by order_id."""
    return _clustered(spark, tables_dir, specs.ORDERS, target_bytes)


def cluster_silver_customers(
    spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> DataFrame:
    """Silver customers rewritten as a copy clustered by customer_id."""
    return _clustered(spark, tables_dir, specs.CUSTOMERS, target_bytes)


def compact_bronze_orders(spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Bronze orders rewritten into few large files, rows unchanged."""
    paths = _fresh_paths(spark, "compact-bronze-orders")
    run_bronze(spark, paths, specs.ORDERS, drops_table_path(tables_dir, specs.ORDERS))
    path = compact_bronze(spark, paths, specs.ORDERS, target_bytes)
    return spark.read.schema(specs.BRONZE_ORDERS).parquet(path)


def order_range_lookup(spark: SparkSession, tables_dir: str, lo: int = 1000, hi: int = 2000) -> DataFrame:
    """Silver orders with lo <= order_id <= hi, read from the clustered copy.

    The range filter is pushed into the Parquet scan, which skips every file
    whose order_id min/max range misses [lo, hi].
    """
    clustered = cluster_silver_orders(spark, tables_dir)
    return clustered.filter(F.col("order_id").between(lo, hi)).select(
        "order_id", "customer_id", "amount", "order_status"
    )


def refresh_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh over the drop tables of `tables_dir`."""
    paths = _fresh_paths(spark, "refresh")
    return refresh_all_layers_at(
        spark, paths.root, drops_table_path(tables_dir, specs.ORDERS), drops_table_path(tables_dir, specs.CUSTOMERS)
    )


def file_key_ranges(spark: SparkSession, path: str, schema, key: str) -> DataFrame:
    """Per data file of a stored table: rows and the key range it holds.

    Computed by a distributed aggregation over the table grouped by each row's
    source file (`_metadata.file_name`), so it scales with the table.
    """
    return (
        spark.read.schema(schema)
        .parquet(path)
        .groupBy(F.col("_metadata.file_name").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(key).alias("min_key"),
            F.max(key).alias("max_key"),
        )
    )


def clustered_order_file_ranges(
    spark: SparkSession, tables_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES
) -> DataFrame:
    """Layout check of the clustered silver orders copy: one row per file with
    its row count and order_id range; ranges of different files never overlap."""
    paths, _ = _silver_only(spark, tables_dir, specs.ORDERS)
    path = cluster_silver(spark, paths, specs.ORDERS, target_bytes)
    return file_key_ranges(spark, path, specs.SILVER_ORDERS, "order_id")


# Reference SQL (DuckDB dialect) for the default range of `order_range_lookup`.
ORDER_RANGE_LOOKUP_SQL = f"""
WITH so AS ({SILVER_ORDERS_SQL})
SELECT order_id, customer_id, amount, order_status FROM so WHERE order_id BETWEEN 1000 AND 2000
"""
