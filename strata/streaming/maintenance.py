"""Jobs over the stored layers: reconciliation and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import specs
from strata.plans import marts, quality
from strata.plans.layers import SILVER_CUSTOMERS_SQL, SILVER_ORDERS_SQL
from strata.plans.layers import silver_customers as batch_silver_customers
from strata.plans.layers import silver_orders as batch_silver_orders
from strata.sources import storage
from strata.sources.tables import read_drops
from strata.streaming import jobs


def reconcile_layers_at(spark: SparkSession, paths: jobs.LayerPaths, tables_dir: str) -> DataFrame:
    """Compare the keys of the landed drops with the row counts of the layers stored under `paths`."""
    summary = jobs.read_summary(spark, paths)
    orders, customers = (
        quality.reconcile_layer_counts(
            quality.records_with_element_flag(read_drops(spark, tables_dir, entity), entity),
            jobs.layer_bronze(spark, paths, entity),
            jobs.layer_silver(spark, paths, entity),
            summary,
            entity,
        )
        for entity in (specs.ORDERS, specs.CUSTOMERS)
    )
    return orders.unionByName(customers)


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all layers from the drop tables, then reconcile what was stored."""
    paths = jobs.LayerPaths(storage.work_root(spark, "reconcile"))
    jobs.refresh_all_layers_at(
        spark,
        paths.root,
        jobs.drops_table_path(tables_dir, specs.ORDERS),
        jobs.drops_table_path(tables_dir, specs.CUSTOMERS),
    )
    return reconcile_layers_at(spark, paths, tables_dir)


def export_by_state(summary: DataFrame, folder: str) -> None:
    """Write the summary to `folder` with one sub-folder per exact state value.

    The folder name comes from an encoded copy of the state ('n' for NULL,
    'v' + text otherwise), so NULL and '' stay apart and Spark's escaping of
    tabs, slashes and other characters applies to a value that still maps back
    one to one; the files keep the state column itself, so reading back
    restores it byte for byte.
    """
    encoded = F.when(F.col("state").isNull(), F.lit("n")).otherwise(F.concat(F.lit("v"), F.col("state")))
    summary.withColumn("state_partition", encoded).write.mode("overwrite").partitionBy(
        "state_partition"
    ).parquet(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    schema = T.StructType(
        [f for f in specs.SALES_SUMMARY.fields if f.name != "_gold_processed_at"]
        + [T.StructField("state_partition", T.StringType())]
    )
    return spark.read.schema(schema).parquet(folder).drop("state_partition")


def export_summary_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the stored summary partitioned by state and return the rows read back."""
    folder = f"{storage.work_root(spark, 'export')}/summary_by_state"
    export_by_state(marts.customer_sales_summary(spark, tables_dir).drop("_gold_processed_at"), folder)
    return read_export(spark, folder)


def customer_orders_nested_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON document per summarised customer and return the documents."""
    folder = f"{storage.work_root(spark, 'export')}/customer_orders"
    documents = marts.nest_customer_orders(
        batch_silver_orders(spark, tables_dir), batch_silver_customers(spark, tables_dir)
    )
    marts.export_customer_documents(documents, folder)
    schema = documents.schema
    return spark.read.schema(schema).json(folder)


# Reference SQL (DuckDB dialect): what the by-state export holds, and the
# nested customer documents.
EXPORT_SUMMARY_BY_STATE_SQL = marts.CUSTOMER_SALES_SUMMARY_SQL

CUSTOMER_ORDERS_NESTED_EXPORT_SQL = f"""
WITH so AS ({SILVER_ORDERS_SQL}), sc AS ({SILVER_CUSTOMERS_SQL})
SELECT sc.customer_id, sc.customer_name, sc.state, COUNT(*) AS order_count,
       list({{'order_id': so.order_id, 'amount': so.amount, 'order_status': so.order_status}}
            ORDER BY so.order_id) AS orders
FROM so JOIN sc ON so.customer_id = sc.customer_id
GROUP BY sc.customer_id, sc.customer_name, sc.state
"""
