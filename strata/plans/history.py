"""Version reports: what the insert-only layers discard.

Bronze keeps the first delivered version of each key.  These reports look at
every delivered version instead: full type-2 histories, conflicting versions,
status transitions, and current-state tables where the latest delivery wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import specs
from strata.operators.sequence import neighbours
from strata.operators.versions import distinct_versions, latest_version
from strata.plans import layers, marts
from strata.sources.snapshots import replace_snapshot
from strata.sources.storage import work_root


def _cleansed_records(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    """Records with a non-NULL key, cleansed as silver does, with landing order."""
    recs = layers.records(spark, tables_dir, entity).filter(F.col(entity.key).isNotNull())
    return recs.withColumns(layers.silver_expressions(entity))


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _version_conflicts(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    recs = layers.records(spark, tables_dir, entity).filter(F.col(entity.key).isNotNull())
    return (
        recs.groupBy(entity.key)
        .agg(
            distinct_versions(recs, entity.key, entity.value_fields).alias("versions"),
            F.count(F.lit(1)).alias("deliveries"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("versions") >= 2)
    )


def order_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders delivered in two or more distinct raw versions."""
    return _version_conflicts(spark, tables_dir, specs.ORDERS)


def customer_version_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers delivered in two or more distinct raw versions."""
    return _version_conflicts(spark, tables_dir, specs.CUSTOMERS)


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes across redeliveries of each order.

    Records are first reduced to one status per (order, landing time); an order
    whose records at one landing time disagree is left out.  The previous
    landing time's status comes from range-partitioned slices, so an order
    redelivered very often is not walked by one task.
    """
    recs = _cleansed_records(spark, tables_dir, specs.ORDERS)
    per_time = recs.groupBy("order_id", "landed_at").agg(
        F.count_distinct(F.struct("order_status")).alias("_n"),
        F.min("order_status").alias("order_status"),
    )
    disputed = per_time.filter(F.col("_n") > 1).select("order_id").distinct()
    agreed = per_time.join(disputed, "order_id", "left_anti")
    walked = neighbours(
        agreed.select("order_id", "landed_at", "order_status"),
        "order_id",
        ["landed_at"],
        ["order_status"],
        _partitions(spark),
        before="_prev",
        after=None,
    )
    steps = walked.select(
        "order_id", "_prev", F.col("order_status").alias("to_status")
    ).filter(
        F.col("_prev").isNotNull() & ~F.col("_prev.order_status").eqNullSafe(F.col("to_status"))
    )
    return steps.groupBy(F.col("_prev.order_status").alias("from_status"), "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def current_rows(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    """Latest landed version of each key, cleansed as in silver, with its landed_at."""
    recs = layers.records(spark, tables_dir, entity)
    latest = latest_version(recs, entity.key, entity.value_fields + ["landed_at"])
    return latest.withColumns(layers.silver_expressions(entity)).select(
        *entity.fields, "landed_at"
    )


def orders_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rows(spark, tables_dir, specs.ORDERS)


def customers_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_rows(spark, tables_dir, specs.CUSTOMERS)


def current_customer_sales_summary(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The sales summary over the latest version of every order and customer.

    Each run replaces the summary stored in the snapshot table `table` (by
    default a new one) in full and returns the stored rows.
    """
    summary = marts.summarize_customer_sales(
        orders_current(spark, tables_dir), customers_current(spark, tables_dir)
    )
    return replace_snapshot(summary, table or f"{work_root(spark, 'summary')}/current_customer_sales_summary")


# Reference SQL (DuckDB dialect) over the drop tables registered as views.
ORDER_VERSION_CONFLICTS_SQL = """
SELECT rec.order_id AS order_id,
       COUNT(DISTINCT {'c': rec.customer_id, 'a': rec.amount, 's': rec.order_status}) AS versions,
       COUNT(*) AS deliveries, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM (SELECT landed_at, unnest(orders) AS rec FROM order_drops)
WHERE rec.order_id IS NOT NULL
GROUP BY 1 HAVING versions >= 2
"""

CUSTOMER_VERSION_CONFLICTS_SQL = """
SELECT rec.customer_id AS customer_id,
       COUNT(DISTINCT {'n': rec.customer_name, 's': rec.state}) AS versions,
       COUNT(*) AS deliveries, MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM (SELECT landed_at, unnest(data) AS rec FROM customer_drops)
WHERE rec.customer_id IS NOT NULL
GROUP BY 1 HAVING versions >= 2
"""

_ORDER_RECORDS_SQL = """
SELECT drop_id, landed_at, pos, rec.order_id AS order_id, rec.customer_id AS customer_id,
       CAST(rec.amount AS DOUBLE) AS amount, upper(trim(rec.order_status, ' ')) AS order_status
FROM (SELECT drop_id, landed_at, unnest(orders) AS rec,
             generate_subscripts(orders, 1) AS pos FROM order_drops)
WHERE rec.order_id IS NOT NULL
"""

ORDER_HISTORY_SQL = f"""
WITH r AS ({_ORDER_RECORDS_SQL}),
c AS (SELECT *, {{'c': customer_id, 'a': amount, 's': order_status}} AS t,
             lag({{'c': customer_id, 'a': amount, 's': order_status}}) OVER w AS prev
      FROM r WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, drop_id, pos)),
v AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM t)
SELECT order_id, customer_id, amount, order_status, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to,
       row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, drop_id DESC, pos DESC) = 1
           AS is_current
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY landed_at, drop_id, pos)
"""

CUSTOMER_HISTORY_SQL = """
WITH r AS (
    SELECT drop_id, landed_at, pos, rec.customer_id AS customer_id,
           trim(rec.customer_name, ' ') AS customer_name, trim(rec.state, ' ') AS state
    FROM (SELECT drop_id, landed_at, unnest(data) AS rec,
                 generate_subscripts(data, 1) AS pos FROM customer_drops)
    WHERE rec.customer_id IS NOT NULL),
c AS (SELECT *, {'n': customer_name, 's': state} AS t,
             lag({'n': customer_name, 's': state}) OVER w AS prev
      FROM r WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, drop_id, pos)),
v AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM t)
SELECT customer_id, customer_name, state, landed_at AS valid_from,
       lead(landed_at) OVER w AS valid_to,
       row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, drop_id DESC, pos DESC) = 1
           AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY landed_at, drop_id, pos)
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH r AS ({_ORDER_RECORDS_SQL}),
t AS (SELECT order_id, landed_at, COUNT(DISTINCT {{'s': order_status}}) AS n,
             MIN(order_status) AS order_status
      FROM r GROUP BY order_id, landed_at),
ok AS (SELECT * FROM t WHERE order_id NOT IN (SELECT order_id FROM t WHERE n > 1)),
s AS (SELECT order_id, order_status AS to_status,
             lag({{'s': order_status}}) OVER (PARTITION BY order_id ORDER BY landed_at) AS prev
      FROM ok)
SELECT prev.s AS from_status, to_status, COUNT(*) AS transitions,
       COUNT(DISTINCT order_id) AS orders
FROM s WHERE prev IS NOT NULL AND prev.s IS DISTINCT FROM to_status
GROUP BY prev.s, to_status
"""
