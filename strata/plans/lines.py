"""Reports and parsers over raw landing lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import specs
from strata.operators.flatten import envelope_records
from strata.operators.versions import first_version
from strata.plans import layers, marts
from strata.sources import landing
from strata.sources.storage import work_root
from strata.sources.tables import read_drops, read_landing_lines, read_table


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records of raw landing lines, one row per element, repeats kept."""
    return landing.parse_lines(read_landing_lines(spark, tables_dir), specs.ORDERS)


def parse_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records of raw landing lines, one row per element, repeats kept."""
    return landing.parse_lines(read_landing_lines(spark, tables_dir), specs.CUSTOMERS)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are malformed or hold ill-typed declared fields."""
    return lines.filter(~landing.is_blank(F.col("line"))).filter(
        landing.bad_line(F.col("line"), F.col("entity"))
    )


def split_lines(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Store validated lines under `path` and return (good lines, quarantined lines).

    Each line is validated once, by the write; both results read what it stored.
    Blank lines count as good: they hold no records.
    """
    bad = ~landing.is_blank(F.col("line")) & landing.bad_line(F.col("line"), F.col("entity"))
    lines.withColumn("bad", F.coalesce(bad, F.lit(False))).write.partitionBy("bad").parquet(path)
    stored = lines.sparkSession.read.schema(
        T.StructType([*lines.schema.fields, T.StructField("bad", T.BooleanType())])
    ).parquet(path)
    return stored.where(~F.col("bad")).drop("bad"), stored.where("bad").drop("bad")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines set aside by validation: line_id, entity, source_file, line.

    They are stored in a quarantine partition, beside the good lines.
    """
    _, bad = split_lines(read_landing_lines(spark, tables_dir), f"{work_root(spark, 'quarantine')}/lines")
    return bad.select("line_id", "entity", "source_file", "line")


def whole_file_orders(lines: DataFrame) -> DataFrame:
    """Order records of landing files that are one JSON document each.

    Lines are put back together per file in line_id order.  A file whose text
    is not exactly one envelope or one array of envelopes gives no rows.  A
    file whose first line is a document by itself and is followed by more text
    cannot be one, so its lines are never put together.
    """
    lines = lines.filter(F.col("entity") == specs.ORDERS.name)
    filled = lines.filter(~landing.is_blank(F.col("line")))
    heads = filled.groupBy("source_file").agg(
        F.min_by("line", "line_id").alias("head"), F.count(F.lit(1)).alias("filled")
    )
    candidates = heads.filter((F.col("filled") == 1) | ~landing.single_document(F.col("head"))).select("source_file")
    files = filled.join(candidates, "source_file", "left_semi").groupBy("source_file").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("line_id", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("line")
    )
    whole = files.filter(landing.single_document(F.col("line"))).withColumn(
        "entity", F.lit(specs.ORDERS.name)
    )
    return landing.line_records(whole, specs.ORDERS, ("source_file",)).drop("pos")


def parse_order_files_whole(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records of landing files read as one whole JSON document each,
    over the files of both landing areas."""
    line_files = whole_file_orders(read_landing_lines(spark, tables_dir))
    return line_files.unionByName(whole_file_orders(read_table(spark, tables_dir, "landing_documents")))


def _null_key_test(key: str):
    def test(r):
        return r.isNull() | r[key].isNull()

    return test


def landing_line_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: lines, blank lines, bad lines, parsed records, NULL keys."""
    lines = read_landing_lines(spark, tables_dir)
    blank = landing.is_blank(F.col("line"))
    record_count = F.lit(None).cast("int")
    null_key_count = F.lit(None).cast("int")
    for e in (specs.ORDERS, specs.CUSTOMERS):
        recs = landing.line_record_array("line", e)
        null_key = _null_key_test(e.key)
        is_feed = F.col("entity") == e.name
        record_count = F.when(is_feed, F.size(recs)).otherwise(record_count)
        null_key_count = F.when(is_feed, F.size(F.filter(recs, null_key))).otherwise(null_key_count)
    per_line = lines.select(
        "entity",
        "source_file",
        "landed_at",
        blank.alias("_blank"),
        (~blank & landing.bad_line(F.col("line"), F.col("entity"))).alias("_bad"),
        record_count.alias("_n"),
        null_key_count.alias("_k"),
    )
    return per_line.groupBy("entity", "source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("_bad"), 1)).alias("bad_lines"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("null_key_records"),
    )


def landing_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which record member names arrive per feed, and whether they are declared."""
    lines = read_landing_lines(spark, tables_dir)
    elements = lines.select(
        "line_id",
        "entity",
        F.explode(landing.element_fields(F.col("line"), F.col("entity"))).alias("_names"),
    )
    names = elements.select("line_id", "entity", F.explode("_names").alias("field_name"))
    declared = F.lit(False)
    for e in (specs.ORDERS, specs.CUSTOMERS):
        declared = declared | (
            (F.col("entity") == e.name) & F.col("field_name").isin(*e.fields)
        )
    return (
        names.groupBy("entity", "field_name")
        .agg(F.count_distinct("line_id").alias("lines"), F.count(F.lit(1)).alias("elements"))
        .withColumn("declared", declared)
    )


def _all_records(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    """Records of both feeds for one entity, each with its landing time."""
    from_drops = envelope_records(read_drops(spark, tables_dir, entity), entity, ("landed_at",))
    from_lines = landing.line_records(read_landing_lines(spark, tables_dir), entity, ("landed_at",))
    return from_drops.unionByName(from_lines).drop("pos")


def unified_customer_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales summary over drop records and raw landing lines together.

    Of versions of a key that landed at the same time, the one with the smallest
    values counts, so the choice depends on no ids.
    """
    silver = {}
    for entity in (specs.ORDERS, specs.CUSTOMERS):
        kept = first_version(
            _all_records(spark, tables_dir, entity),
            entity.key,
            entity.value_fields,
            order_cols=("landed_at", *entity.value_fields),
        )
        silver[entity.name] = kept.withColumns(layers.silver_expressions(entity))
    return marts.summarize_customer_sales(silver["orders"], silver["customers"])


# Reference SQL (DuckDB dialect) for `landing_field_drift` over the
# landing_lines table registered as a view; U+FEFF is the byte-order mark.
LANDING_FIELD_DRIFT_SQL = """
WITH l AS (
    SELECT line_id, entity,
           CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS doc
    FROM landing_lines),
v AS (SELECT line_id, entity, CAST(doc AS JSON) AS j FROM l WHERE json_valid(doc)),
env AS (
    SELECT line_id, entity, j AS e FROM v WHERE json_type(j) = 'OBJECT'
    UNION ALL
    SELECT line_id, entity, unnest(CAST(j AS JSON[])) AS e FROM v
    WHERE json_type(j) = 'ARRAY'
      AND len(list_filter(CAST(j AS JSON[]), lambda x: json_type(x) <> 'OBJECT')) = 0),
mem AS (
    SELECT line_id, entity,
           json_extract(e, CASE entity WHEN 'orders' THEN '$."orders"' ELSE '$."data"' END) AS m
    FROM env),
el AS (
    SELECT line_id, entity, unnest(CAST(m AS JSON[])) AS x FROM mem WHERE json_type(m) = 'ARRAY'),
nm AS (
    SELECT line_id, entity, unnest(list_distinct(json_keys(x))) AS field_name
    FROM el WHERE json_type(x) = 'OBJECT')
SELECT entity, field_name, COUNT(DISTINCT line_id) AS lines, COUNT(*) AS elements,
       (entity = 'orders' AND field_name IN ('order_id', 'customer_id', 'amount', 'order_status'))
       OR (entity = 'customers' AND field_name IN ('customer_id', 'customer_name', 'state')) AS declared
FROM nm GROUP BY entity, field_name
"""
