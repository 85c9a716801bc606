"""Jobs that get more out of raw order lines: repaired lines and undeclared fields.

Both keep their rows in keyed tables (`strata.operators.keyed_table`), so an
order that bronze has is never added again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import specs
from strata.operators.keyed_table import append_new_keys, read_keyed
from strata.operators.versions import first_version
from strata.plans.lines import split_lines
from strata.sources import broken_json, landing, storage
from strata.sources.tables import drop_table_stream_source, read_landing_lines, table_path
from strata.streaming import sinks
from strata.streaming.corrections import bronze_rows, bronze_schema

ORDERS = specs.ORDERS

# ---------------------------------------------------------------------------
# Repairs

_DOCUMENTS = "source_file string, line_id long, line_ids array<long>, text string"
_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for batch in batches for r in batch.to_pylist())
    for file, lines in groupby(rows, lambda r: r["source_file"]):
        for text, ids in broken_json.documents((r["line_id"], r["line"], r["bad"]) for r in lines):
            yield pa.RecordBatch.from_pylist([{"source_file": file, "line_id": ids[0], "line_ids": ids, "text": text}])


def repaired_documents(good: DataFrame, bad: DataFrame) -> DataFrame:
    """JSON documents (source_file, line_id, line_ids, text) recovered from order lines.

    A document may be spread over consecutive lines of a file, so the files
    that have a bad line are read in order; a task holds only the lines that
    may still belong to one document.
    """
    both = good.withColumn("bad", F.lit(False)).union(bad.withColumn("bad", F.lit(True)))
    files = bad.select("source_file").distinct()
    lines = both.join(files, "source_file", "left_semi").select("source_file", "line_id", "line", "bad")
    ordered = lines.repartition("source_file").sortWithinPartitions("source_file", "line_id")
    return ordered.mapInArrow(_documents, _DOCUMENTS)


def _spelled(value: str, pattern: str, kind: str) -> Column:
    text = F.trim(F.col(value))
    return F.when(text.rlike(pattern), text.try_cast(kind))


def repaired_records(documents: DataFrame) -> DataFrame:
    """Order records of recovered documents: line_id, source_file and the record fields.

    Keys and amounts may be given as text, and one object may stand for the
    array of orders.  Records without an order_id that fits are left out.
    """
    texts = ", ".join(f"{name} string" for name in ORDERS.fields)
    orders = documents.select("line_id", "source_file", F.explode(F.from_json("text", "array<struct<orders string>>")).alias("e"))
    one = F.when(F.startswith("e.orders", F.lit("{")), F.concat(F.lit("["), "e.orders", F.lit("]"))).otherwise(F.col("e.orders"))
    elements = orders.select("line_id", "source_file", F.explode(F.from_json(one, "array<string>")).alias("element"))
    return (
        elements.select("line_id", "source_file", F.from_json("element", texts).alias("r"))
        .select("line_id", "source_file", "r.*")
        .withColumns(
            {
                "order_id": _spelled("order_id", _INTEGER, "int"),
                "customer_id": _spelled("customer_id", _INTEGER, "int"),
                "amount": _spelled("amount", _NUMBER, "float"),
            }
        )
        .where("order_id is not null")
    )


def repair_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Ingest order lines (see `specs.LANDING_LINES`) under `folder`, repairing those set aside.

    Good lines go to the table `bronze`, then the recovered orders whose key it
    lacks; lines that gave no order stay in `quarantine`.  Returns the
    recovered records, repeats included.
    """
    spark = lines.sparkSession
    good, bad = split_lines(lines.where(F.col("entity") == ORDERS.name), f"{folder}/lines")
    documents = storage.cut_lineage(repaired_documents(good, bad))
    repaired_records(documents).write.parquet(f"{folder}/recovered")
    recovered = spark.read.parquet(f"{folder}/recovered")

    landed = landing.line_records(good, ORDERS, ("line_id", "landed_at", "source_file")).withColumnRenamed("line_id", "drop_id")
    mended = recovered.join(bad.select("line_id", "landed_at"), "line_id").withColumnRenamed("line_id", "drop_id")
    for part, records in (("good-lines", landed), ("repaired-lines", mended.withColumn("pos", F.lit(0)))):
        append_new_keys(bronze_rows(records, ORDERS), ORDERS.key, f"{folder}/bronze", part, bronze_schema(ORDERS))

    gave = documents.join(recovered.select("line_id").distinct(), "line_id", "left_semi")
    used = gave.select(F.explode("line_ids").alias("line_id"))
    bad.join(used, "line_id", "left_anti").write.parquet(f"{folder}/quarantine")
    return recovered.select("line_id", "source_file", *ORDERS.fields)


def repair_quarantined_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders recovered from raw lines that validation sets aside."""
    return repair_lines(read_landing_lines(spark, tables_dir), storage.work_root(spark, "repair"))


# ---------------------------------------------------------------------------
# Undeclared fields

NEW_FIELDS = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())]))
WIDE_BRONZE = T.StructType([*ORDERS.record.fields, T.StructField("new_fields", NEW_FIELDS), ORDERS.bronze_schema[-1]])
FIELD_NAMES = T.StructType([T.StructField("name", T.StringType()), T.StructField("first_seen_at", T.TimestampType())])


def records_with_new_fields(lines: DataFrame) -> DataFrame:
    """Order records of lines with `new_fields`, their undeclared members as (name, value) by name."""
    line = F.regexp_replace("line", f"^{broken_json.BYTE_ORDER_MARK}", "")
    members = F.from_json(line, "array<struct<orders array<map<string, string>>>>")
    found = F.flatten(F.transform(members, lambda e: F.coalesce(e["orders"], F.array())))
    records = landing.line_record_array("line", ORDERS)
    rows = lines.where(F.col("entity") == ORDERS.name).select(
        "line_id", "landed_at", found.alias("found"), F.posexplode(records).alias("pos", "r")
    )
    unknown = F.map_filter(F.get("found", F.col("pos")), lambda name, _: ~name.isin(ORDERS.fields))
    pairs = F.transform(F.map_entries(unknown), lambda m: F.struct(m["key"].alias("name"), m["value"].alias("value")))
    return rows.select("line_id", "landed_at", "pos", "r.*", F.coalesce(F.array_sort(pairs), F.array()).cast(NEW_FIELDS).alias("new_fields"))


def _append_wide(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"batch-{batch_id:010d}"
        kept = first_version(
            records_with_new_fields(batch), ORDERS.key, WIDE_BRONZE.names[:-1], ("landed_at", "line_id", "pos"), keep_null_key=True
        )
        stamped = kept.withColumn(ORDERS.bronze_audit, F.current_timestamp())
        append_new_keys(stamped, ORDERS.key, f"{folder}/bronze", part, WIDE_BRONZE)
        names = records_with_new_fields(batch).select(F.explode("new_fields.name").alias("name")).distinct()
        append_new_keys(names.withColumn("first_seen_at", F.current_timestamp()), "name", f"{folder}/field_names", part, FIELD_NAMES)

    return write


def ingest_with_new_fields(lines: DataFrame, folder: str) -> DataFrame:
    """Run a stream of order lines into the bronze table under `folder`, new fields kept, and return its rows.

    The table `field_names` tells when each undeclared field was first seen.
    """
    writer = lines.writeStream.foreachBatch(_append_wide(folder))
    sinks.drain_available_now(sinks.checkpoint_resume(writer, f"{folder}/checkpoint")).start().awaitTermination()
    return read_keyed(lines.sparkSession, f"{folder}/bronze", WIDE_BRONZE)


def ingest_orders_with_new_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw order lines into a bronze table that keeps undeclared record fields."""
    lines = drop_table_stream_source(spark, table_path(tables_dir, "landing_lines"), specs.LANDING_LINES)
    return ingest_with_new_fields(lines, storage.work_root(spark, "new-fields"))
