"""Feed-quality reports over the drop tables and the layers built from them.

Envelope-level counts use array functions on each drop row (no explode); the
record-level counts explode once and aggregate once.  Global figures that feed
a one-row report are scalar subqueries, so nothing is paired with a global
aggregate through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import specs
from strata.functions import floor_seconds_between, fold_key
from strata.operators.versions import distinct_versions
from strata.plans import layers, marts
from strata.sources import storage
from strata.sources.tables import read_drops


def _array_size(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _count_elements(arr: Column, pred) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, pred)))


def _is_blank(c: Column) -> Column:
    return c.isNotNull() & (fold_key(c) == F.lit(""))


def _envelope_counts(drops: DataFrame, entity: specs.EntitySpec) -> list[Column]:
    arr = F.col(entity.array_field)
    return [
        F.count(F.lit(1)).alias("envelopes"),
        F.count(F.when(_array_size(arr) == 0, 1)).alias("empty_envelopes"),
        F.sum(_array_size(arr)).cast("long").alias("records"),
        F.sum(_count_elements(arr, lambda x: x.isNull())).cast("long").alias("null_elements"),
    ]


def records_with_element_flag(drops: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    """Exploded records plus `_elem`, the raw element struct (NULL for a NULL element)."""
    exploded = drops.select(F.explode(entity.array_field).alias("_elem"))
    return exploded.select("_elem", *[F.col(f"_elem.{f}").alias(f) for f in entity.fields])


def _conflicting_keys(recs: DataFrame, entity: specs.EntitySpec) -> Column:
    """Scalar subquery: keys delivered in two or more distinct raw versions."""
    per_key = (
        recs.filter(F.col(entity.key).isNotNull())
        .groupBy(entity.key)
        .agg(distinct_versions(recs, entity.key, entity.value_fields).alias("_v"))
    )
    return per_key.filter(F.col("_v") >= 2).select(F.count(F.lit(1))).scalar()


def _profile(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec, value_counts) -> DataFrame:
    drops = read_drops(spark, tables_dir, entity)
    recs = records_with_element_flag(drops, entity)
    envelope = drops.agg(*_envelope_counts(drops, entity))
    elem = F.col("_elem")
    record_stats = recs.agg(
        *value_counts(elem),
        F.count_distinct(entity.key).alias(f"distinct_{entity.name}"),
        F.count_distinct("_elem").alias("_distinct_non_null"),
        F.max(F.when(elem.isNull(), 1).otherwise(0)).alias("_has_null_element"),
        F.count(F.lit(1)).alias("_records"),
    )
    return envelope, record_stats, _conflicting_keys(recs, entity)


def order_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of all delivered order records."""

    def counts(elem: Column) -> list[Column]:
        live = elem.isNotNull()
        amount = F.col("amount")
        return [
            F.count(F.when(live & F.col("order_id").isNull(), 1)).alias("null_order_ids"),
            F.count(F.when(live & F.col("customer_id").isNull(), 1)).alias("null_customer_ids"),
            F.count(F.when(live & amount.isNull(), 1)).alias("null_amounts"),
            F.count(F.when(live & F.isnan(amount), 1)).alias("nan_amounts"),
            F.count(F.when(live & (amount < 0), 1)).alias("negative_amounts"),
            F.count(F.when(live & (amount == 0), 1)).alias("zero_amounts"),
            F.count(F.when(live & F.col("order_status").isNull(), 1)).alias("null_statuses"),
            F.count(F.when(live & _is_blank(F.col("order_status")), 1)).alias("blank_statuses"),
        ]

    envelope, stats, conflicting = _profile(spark, tables_dir, specs.ORDERS, counts)
    distinct_raw = F.col("_distinct_non_null") + F.col("_has_null_element")
    row = stats.select(
        "null_order_ids",
        "null_customer_ids",
        "null_amounts",
        "nan_amounts",
        "negative_amounts",
        "zero_amounts",
        "null_statuses",
        "blank_statuses",
        F.col("distinct_orders"),
        (F.col("_records") - F.coalesce(distinct_raw, F.lit(0))).alias("repeated_records"),
        conflicting.alias("conflicting_orders"),
    )
    return _with_envelope_counts(envelope, row, specs.ORDERS)


def customer_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of all delivered customer records."""

    def counts(elem: Column) -> list[Column]:
        live = elem.isNotNull()
        name, state = F.col("customer_name"), F.col("state")
        padded = ~_is_blank(name) & name.isNotNull() & F.regexp_like(name, F.lit(r"^[\s\p{Z}]|[\s\p{Z}]$"))
        return [
            F.count(F.when(live & F.col("customer_id").isNull(), 1)).alias("null_customer_ids"),
            F.count(F.when(live & name.isNull(), 1)).alias("null_names"),
            F.count(F.when(live & state.isNull(), 1)).alias("null_states"),
            F.count(F.when(live & _is_blank(name), 1)).alias("blank_names"),
            F.count(F.when(live & _is_blank(state), 1)).alias("blank_states"),
            F.count(F.when(live & padded, 1)).alias("padded_names"),
            F.count(F.when(live & F.regexp_like(name, F.lit(r"[^\x00-\x7F]")), 1)).alias(
                "non_ascii_names"
            ),
        ]

    envelope, stats, conflicting = _profile(spark, tables_dir, specs.CUSTOMERS, counts)
    row = stats.select(
        "null_customer_ids",
        "null_names",
        "null_states",
        "blank_names",
        "blank_states",
        "padded_names",
        "non_ascii_names",
        F.col("distinct_customers"),
        conflicting.alias("conflicting_customers"),
    )
    return _with_envelope_counts(envelope, row, specs.CUSTOMERS)


def _with_envelope_counts(envelope: DataFrame, row: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    """Put the envelope counts (a one-row aggregate) in front of the record counts."""
    scalars = [
        envelope.select(F.col(c)).scalar().alias(c)
        for c in ("envelopes", "empty_envelopes", "records", "null_elements")
    ]
    return row.select(*scalars, *row.columns)


def landing_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered landing file: envelopes, empties, records, NULL keys, lateness."""
    frames = []
    for entity in (specs.ORDERS, specs.CUSTOMERS):
        drops = read_drops(spark, tables_dir, entity)
        arr = F.col(entity.array_field)
        key = entity.key
        frames.append(
            drops.groupBy(F.lit(entity.name).alias("entity"), "source_file").agg(
                F.min("landed_at").alias("landed_at"),
                F.min("modified_at").alias("modified_at"),
                *_envelope_counts(drops, entity),
                F.sum(_count_elements(arr, lambda x: x.isNull() | x[key].isNull()))
                .cast("long")
                .alias("null_key_records"),
            )
        )
    inventory = frames[0].unionByName(frames[1])
    return inventory.withColumn("lag_seconds", floor_seconds_between("landed_at", "modified_at"))


def redelivered_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drops carrying the same non-empty envelope as an earlier drop.

    The first delivery of each envelope content is an aggregation (combined
    map-side, so repeats within a partition collapse before the shuffle); the
    drops are then joined to the contents delivered more than once.  A content
    redelivered very often is one hot join key, which adaptive execution
    splits across tasks, instead of one window partition walked by one task.

    Envelopes are long and few come again, so only those whose hash occurs more
    than once are compared.  The hashes are stored first: their size then tells
    Spark whether every task can have them all.
    """
    folder = storage.work_root(spark, "redelivered")
    frames = []
    for entity in (specs.ORDERS, specs.CUSTOMERS):
        content = entity.array_field
        drops = read_drops(spark, tables_dir, entity).filter(
            F.col(content).isNotNull() & (F.size(content) > 0)
        )
        drops = drops.select("drop_id", "landed_at", content, F.xxhash64(content).alias("_hash"))
        again = drops.groupBy("_hash").count().filter("count > 1").select("_hash")
        drops = drops.join(storage.stored(again, f"{folder}/{entity.name}"), "_hash", "left_semi")
        firsts = (
            drops.groupBy(F.col(content).alias("_content"))
            .agg(
                F.min(F.struct("landed_at", "drop_id")).alias("_first"),
                F.count(F.lit(1)).alias("_deliveries"),
            )
            .filter(F.col("_deliveries") > 1)
        )
        frames.append(
            drops.join(firsts, drops[content] == firsts["_content"])
            .filter(F.col("drop_id") != F.col("_first.drop_id"))
            .select(
                F.lit(entity.name).alias("entity"),
                "drop_id",
                F.col("_first.drop_id").alias("first_drop_id"),
                "landed_at",
                F.col("_first.landed_at").alias("first_landed_at"),
            )
        )
    return frames[0].unionByName(frames[1])


def reconcile_layer_counts(
    recs: DataFrame,
    bronze: DataFrame,
    silver: DataFrame,
    summary: DataFrame,
    entity: specs.EntitySpec,
) -> DataFrame:
    """One reconciliation row for an entity from its records and stored layers."""
    key = F.col(entity.key)
    live = recs.filter(F.col("_elem").isNotNull()) if "_elem" in recs.columns else recs
    counts = live.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(key.isNull(), 1)).alias("null_key_records"),
        F.count_distinct(key).alias("distinct_keys"),
    )
    if entity.name == specs.ORDERS.name:
        in_summary = summary.select(F.sum("total_orders")).scalar()
    else:
        in_summary = summary.select(F.count(F.lit(1))).scalar()
    expected_bronze = F.col("distinct_keys") + F.when(F.col("null_key_records") > 0, 1).otherwise(0)
    return counts.select(
        F.lit(entity.name).alias("entity"),
        "records",
        "null_key_records",
        "distinct_keys",
        bronze.select(F.count(F.lit(1))).scalar().alias("bronze_rows"),
        silver.select(F.count(F.lit(1))).scalar().alias("silver_rows"),
        F.coalesce(in_summary, F.lit(0)).cast("long").alias("in_summary"),
    ).withColumn(
        "balanced",
        (F.col("silver_rows") == F.col("distinct_keys")) & (F.col("bronze_rows") == expected_bronze),
    )


# Reference SQL (DuckDB dialect) over the drop tables registered as views.
LANDING_FILE_INVENTORY_SQL = """
SELECT 'orders' AS entity, source_file, MIN(landed_at) AS landed_at, MIN(modified_at) AS modified_at,
       COUNT(*) AS envelopes, COUNT(*) FILTER (WHERE orders IS NULL OR len(orders) = 0) AS empty_envelopes,
       SUM(coalesce(len(orders), 0)) AS records,
       SUM(coalesce(len(list_filter(orders, lambda x: x IS NULL)), 0)) AS null_elements,
       SUM(coalesce(len(list_filter(orders, lambda x: x IS NULL OR x.order_id IS NULL)), 0)) AS null_key_records,
       CAST(floor((epoch_us(MIN(landed_at)) - epoch_us(MIN(modified_at))) / 1000000) AS BIGINT) AS lag_seconds
FROM order_drops GROUP BY source_file
UNION ALL
SELECT 'customers', source_file, MIN(landed_at), MIN(modified_at),
       COUNT(*), COUNT(*) FILTER (WHERE data IS NULL OR len(data) = 0),
       SUM(coalesce(len(data), 0)),
       SUM(coalesce(len(list_filter(data, lambda x: x IS NULL)), 0)),
       SUM(coalesce(len(list_filter(data, lambda x: x IS NULL OR x.customer_id IS NULL)), 0)),
       CAST(floor((epoch_us(MIN(landed_at)) - epoch_us(MIN(modified_at))) / 1000000) AS BIGINT)
FROM customer_drops GROUP BY source_file
"""


def late_landing_files(spark: SparkSession, tables_dir: str, min_lag_days: int = 7) -> DataFrame:
    """Landing files that became visible at least `min_lag_days` after their
    modification time: the late files a file-age limit would silently skip."""
    inventory = landing_file_inventory(spark, tables_dir)
    return inventory.filter(F.col("lag_seconds") >= min_lag_days * 86400).select(
        "entity", "source_file", "landed_at", "modified_at", "lag_seconds", "envelopes", "records"
    )

REDELIVERED_ENVELOPES_SQL = """
WITH o AS (
    SELECT 'orders' AS entity, drop_id, landed_at,
           first_value(drop_id) OVER w AS first_drop_id, first_value(landed_at) OVER w AS first_landed_at
    FROM order_drops WHERE len(orders) > 0
    WINDOW w AS (PARTITION BY orders ORDER BY landed_at, drop_id)),
c AS (
    SELECT 'customers' AS entity, drop_id, landed_at,
           first_value(drop_id) OVER w AS first_drop_id, first_value(landed_at) OVER w AS first_landed_at
    FROM customer_drops WHERE len(data) > 0
    WINDOW w AS (PARTITION BY data ORDER BY landed_at, drop_id))
SELECT entity, drop_id, first_drop_id, landed_at, first_landed_at FROM o WHERE drop_id <> first_drop_id
UNION ALL
SELECT entity, drop_id, first_drop_id, landed_at, first_landed_at FROM c WHERE drop_id <> first_drop_id
"""

# White space here is ASCII blanks plus the Unicode space separators.
ORDER_QUALITY_PROFILE_SQL = r"""
WITH e AS (
    SELECT COUNT(*) AS envelopes,
           COUNT(*) FILTER (WHERE orders IS NULL OR len(orders) = 0) AS empty_envelopes,
           COALESCE(SUM(len(orders)), 0) AS records,
           COALESCE(SUM(len(list_filter(orders, lambda x: x IS NULL))), 0) AS null_elements
    FROM order_drops),
r AS (SELECT unnest(orders) AS rec FROM order_drops),
s AS (
    SELECT COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.order_id IS NULL) AS null_order_ids,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.customer_id IS NULL) AS null_customer_ids,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.amount IS NULL) AS null_amounts,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND isnan(rec.amount)) AS nan_amounts,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.amount < 0) AS negative_amounts,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.amount = 0) AS zero_amounts,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.order_status IS NULL) AS null_statuses,
           COUNT(*) FILTER (WHERE rec IS NOT NULL
                            AND regexp_full_match(rec.order_status, '[\s\p{Z}]*')) AS blank_statuses,
           COUNT(DISTINCT rec.order_id) AS distinct_orders,
           COUNT(*) - COUNT(DISTINCT rec) - MAX(CASE WHEN rec IS NULL THEN 1 ELSE 0 END)
               AS repeated_records
    FROM r),
k AS (
    SELECT COUNT(*) AS conflicting_orders FROM (
        SELECT rec.order_id FROM r WHERE rec.order_id IS NOT NULL
        GROUP BY rec.order_id HAVING COUNT(DISTINCT rec) >= 2))
SELECT e.*, s.null_order_ids, s.null_customer_ids, s.null_amounts, s.nan_amounts,
       s.negative_amounts, s.zero_amounts, s.null_statuses, s.blank_statuses, s.distinct_orders,
       COALESCE(s.repeated_records, 0) AS repeated_records, k.conflicting_orders
FROM e, s, k
"""

CUSTOMER_QUALITY_PROFILE_SQL = r"""
WITH e AS (
    SELECT COUNT(*) AS envelopes,
           COUNT(*) FILTER (WHERE data IS NULL OR len(data) = 0) AS empty_envelopes,
           COALESCE(SUM(len(data)), 0) AS records,
           COALESCE(SUM(len(list_filter(data, lambda x: x IS NULL))), 0) AS null_elements
    FROM customer_drops),
r AS (SELECT unnest(data) AS rec FROM customer_drops),
b AS (SELECT rec, regexp_full_match(rec.customer_name, '[\s\p{Z}]*') AS blank_name,
             regexp_full_match(rec.state, '[\s\p{Z}]*') AS blank_state FROM r),
s AS (
    SELECT COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.customer_id IS NULL) AS null_customer_ids,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.customer_name IS NULL) AS null_names,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND rec.state IS NULL) AS null_states,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND blank_name) AS blank_names,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND blank_state) AS blank_states,
           COUNT(*) FILTER (WHERE rec IS NOT NULL AND NOT blank_name
                            AND regexp_matches(rec.customer_name, '^[\s\p{Z}]|[\s\p{Z}]$'))
               AS padded_names,
           COUNT(*) FILTER (WHERE rec IS NOT NULL
                            AND regexp_matches(rec.customer_name, '[^\x00-\x7F]')) AS non_ascii_names,
           COUNT(DISTINCT rec.customer_id) AS distinct_customers
    FROM b),
k AS (
    SELECT COUNT(*) AS conflicting_customers FROM (
        SELECT rec.customer_id FROM r WHERE rec.customer_id IS NOT NULL
        GROUP BY rec.customer_id HAVING COUNT(DISTINCT rec) >= 2))
SELECT e.*, s.*, k.conflicting_customers FROM e, s, k
"""

RECONCILE_LAYERS_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL}),
s AS ({marts.CUSTOMER_SALES_SUMMARY_SQL}),
ro AS (SELECT rec, rec.order_id AS k FROM (SELECT unnest(orders) AS rec FROM order_drops)),
rc AS (SELECT rec, rec.customer_id AS k FROM (SELECT unnest(data) AS rec FROM customer_drops)),
o AS (SELECT 'orders' AS entity, COUNT(rec) AS records,
             COUNT(*) FILTER (WHERE rec IS NOT NULL AND k IS NULL) AS null_key_records,
             COUNT(DISTINCT k) AS distinct_keys,
             COUNT(DISTINCT k) + MAX(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS bronze_rows,
             (SELECT COUNT(*) FROM so) AS silver_rows,
             (SELECT COALESCE(SUM(total_orders), 0) FROM s) AS in_summary FROM ro),
c AS (SELECT 'customers' AS entity, COUNT(rec) AS records,
             COUNT(*) FILTER (WHERE rec IS NOT NULL AND k IS NULL) AS null_key_records,
             COUNT(DISTINCT k) AS distinct_keys,
             COUNT(DISTINCT k) + MAX(CASE WHEN k IS NULL THEN 1 ELSE 0 END) AS bronze_rows,
             (SELECT COUNT(*) FROM sc) AS silver_rows,
             (SELECT COUNT(*) FROM s) AS in_summary FROM rc),
u AS (SELECT * FROM o UNION ALL SELECT * FROM c)
SELECT entity, records, null_key_records, distinct_keys, bronze_rows, silver_rows,
       CAST(in_summary AS BIGINT) AS in_summary,
       silver_rows = distinct_keys
           AND bronze_rows = distinct_keys + CASE WHEN null_key_records > 0 THEN 1 ELSE 0 END AS balanced
FROM u
"""
