"""Reports about the daily refresh schedule and about time.

The refresh runs daily at 06:00 UTC and processes every drop landed since
the previous run.  Because bronze keeps the earliest landed version of a key,
the run that first adds a key is simply the first run at or after that key's
earliest landing time, and a summary row appears once both the order and its
customer have been processed.  The reports below derive each run's figures
from those run assignments in one pass instead of replaying the runs; the
streaming jobs in `strata.streaming.jobs` produce the same figures when run
day by day (the tests check both against each other).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import specs
from strata.functions import next_daily_run, widen_to_double
from strata.functions.time import trunc_seconds_between, utc_literal
from strata.operators.versions import first_version
from strata.plans import layers, marts
from strata.sources.tables import read_drops

RUN_HOUR = 6


def run_times(spark: SparkSession, tables_dir: str, hour: int = RUN_HOUR) -> DataFrame:
    """One row per scheduled run from the first landing to the last."""
    landed = read_drops(spark, tables_dir, specs.ORDERS).select("landed_at").unionByName(
        read_drops(spark, tables_dir, specs.CUSTOMERS).select("landed_at")
    )
    bounds = landed.agg(
        next_daily_run(F.min("landed_at"), hour).alias("_first"),
        next_daily_run(F.max("landed_at"), hour).alias("_last"),
    )
    return bounds.select(
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("run_at")
    )


def _added_per_run(recs: DataFrame, key: str, hour: int) -> tuple[DataFrame, DataFrame]:
    """Rows each run adds to bronze (NULL key counted once) and to silver."""
    first = recs.groupBy(key).agg(next_daily_run(F.min("landed_at"), hour).alias("run_at"))
    bronze = first.groupBy("run_at").agg(F.count(F.lit(1)).alias("bronze"))
    silver = first.filter(F.col(key).isNotNull()).groupBy("run_at").agg(F.count(F.lit(1)).alias("silver"))
    return bronze, silver


def _summary_steps(spark: SparkSession, tables_dir: str, hour: int) -> DataFrame:
    """Per (customer, run): orders and amount that reach the summary in that run.

    An order reaches the summary in the later of its own first run and its
    customer's first run.  Orders are reduced per (customer, order run) before
    the join, so a hot customer joins as one row per run.  Names and states are
    left out: there may be very many steps.
    """
    records = layers.records(spark, tables_dir, specs.ORDERS)
    orders = (
        first_version(records, "order_id", ["customer_id", "amount", "landed_at"])
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", next_daily_run("landed_at", hour).alias("_order_run"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(widen_to_double("amount")).alias("_s"))
    )
    customers = (
        layers.records(spark, tables_dir, specs.CUSTOMERS)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(next_daily_run(F.min("landed_at"), hour).alias("_customer_run"))
    )
    return (
        orders.join(customers, "customer_id")
        .withColumn("run_at", F.greatest("_order_run", "_customer_run"))
        .groupBy("customer_id", "run_at")
        .agg(F.sum("_n").alias("orders"), F.sum("_s").alias("amount"))
    )


def daily_refresh_run_counts(spark: SparkSession, tables_dir: str, hour: int = RUN_HOUR) -> DataFrame:
    """Rows added per layer and summary size after each daily run."""
    runs = run_times(spark, tables_dir, hour)
    bo, so = _added_per_run(layers.records(spark, tables_dir, specs.ORDERS), "order_id", hour)
    bc, sc = _added_per_run(layers.records(spark, tables_dir, specs.CUSTOMERS), "customer_id", hour)
    steps = _summary_steps(spark, tables_dir, hour)
    entered = steps.groupBy("customer_id").agg(F.min("run_at").alias("run_at"))
    new_rows = entered.groupBy("run_at").agg(F.count(F.lit(1)).alias("_rows"))
    new_orders = steps.groupBy("run_at").agg(F.sum("orders").alias("_orders"))
    per_run = (
        runs.join(bo, "run_at", "left")
        .join(so, "run_at", "left")
        .join(bc.withColumnRenamed("bronze", "bronze_c"), "run_at", "left")
        .join(sc.withColumnRenamed("silver", "silver_c"), "run_at", "left")
        .join(new_rows, "run_at", "left")
        .join(new_orders, "run_at", "left")
        .fillna(0)
    )
    upto = Window.orderBy("run_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.select(
        "run_at",
        F.col("bronze").cast("long").alias("bronze_orders_added"),
        F.col("silver").cast("long").alias("silver_orders_added"),
        F.col("bronze_c").cast("long").alias("bronze_customers_added"),
        F.col("silver_c").cast("long").alias("silver_customers_added"),
        F.sum("_rows").over(upto).cast("long").alias("summary_rows"),
        F.sum("_orders").over(upto).cast("long").alias("summary_orders"),
    )


def daily_summary_changes(spark: SparkSession, tables_dir: str, hour: int = RUN_HOUR) -> DataFrame:
    """Customers whose summary row appeared ('new') or changed in each run.

    Silver keeps each customer's first name and state, so a row changes only
    when orders join it; every such run raises total_orders and is listed.
    The running totals are windows over one row per (customer, run).
    """
    steps = _summary_steps(spark, tables_dir, hour)
    upto = (
        Window.partitionBy("customer_id")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first = Window.partitionBy("customer_id").orderBy("run_at")
    changes = steps.select(
        "run_at",
        "customer_id",
        F.when(F.row_number().over(first) == 1, F.lit("new")).otherwise(F.lit("changed")).alias("change"),
        F.sum("amount").over(upto).alias("total_spent"),
        F.sum("orders").over(upto).cast("long").alias("total_orders"),
    )
    customers = layers.silver_customers(spark, tables_dir).select("customer_id", "customer_name", "state")
    return changes.join(customers, "customer_id").select(
        "run_at", "customer_id", "change", "customer_name", "state", "total_spent", "total_orders"
    )


def orphan_resolution_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders accepted before their customer first arrived, and how long they waited."""
    orders = layers.silver_orders(spark, tables_dir).filter(F.col("customer_id").isNotNull())
    first_seen = (
        layers.records(spark, tables_dir, specs.CUSTOMERS)
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("landed_at").alias("customer_landed_at"))
    )
    return (
        orders.join(first_seen, "customer_id", "left")
        .filter(
            F.col("customer_landed_at").isNull() | (F.col("customer_landed_at") > F.col("accepted_at"))
        )
        .select(
            "order_id",
            "customer_id",
            "accepted_at",
            "customer_landed_at",
            trunc_seconds_between("customer_landed_at", "accepted_at").alias("wait_seconds"),
        )
    )


# Reference SQL (DuckDB dialect) over the drop tables registered as views.
ORPHAN_RESOLUTION_LATENCY_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}),
seen AS (SELECT rec.customer_id AS customer_id, MIN(landed_at) AS first_seen
         FROM (SELECT landed_at, unnest(data) AS rec FROM customer_drops)
         WHERE rec.customer_id IS NOT NULL GROUP BY 1)
SELECT so.order_id, so.customer_id, so.accepted_at, seen.first_seen AS customer_landed_at,
       CAST(trunc((epoch_us(seen.first_seen) - epoch_us(so.accepted_at)) / 1000000) AS BIGINT) AS wait_seconds
FROM so LEFT JOIN seen ON so.customer_id = seen.customer_id
WHERE so.customer_id IS NOT NULL AND (seen.first_seen IS NULL OR seen.first_seen > so.accepted_at)
"""


def _next_run_sql(ts: str, hour: int = RUN_HOUR) -> str:
    """DuckDB expression: the first daily run (hour:00 UTC) at or after `ts`."""
    offset = hour * 3600
    return (
        f"to_timestamp(ceil((epoch_us({ts}) - {offset * 1_000_000}) / 86400000000) * 86400 + {offset})"
    )


_SCHEDULE_STEPS_SQL = f"""
so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL}),
steps AS (
    SELECT so.customer_id, sc.customer_name, sc.state, so.amount,
           greatest({_next_run_sql('so.accepted_at')}, {_next_run_sql('sc.accepted_at')}) AS run_at
    FROM so JOIN sc ON so.customer_id = sc.customer_id)
"""

DAILY_REFRESH_RUN_COUNTS_SQL = f"""
WITH lt AS (SELECT landed_at FROM order_drops UNION ALL SELECT landed_at FROM customer_drops),
bounds AS (SELECT epoch({_next_run_sql('MIN(landed_at)')}) AS lo,
                  epoch({_next_run_sql('MAX(landed_at)')}) AS hi FROM lt),
runs AS (SELECT to_timestamp(s) AS run_at
         FROM (SELECT unnest(range(CAST(lo AS BIGINT), CAST(hi AS BIGINT) + 1, 86400)) AS s FROM bounds)),
ok AS (SELECT rec.order_id AS k, MIN(landed_at) AS t
       FROM (SELECT landed_at, unnest(orders) AS rec FROM order_drops) GROUP BY 1),
ck AS (SELECT rec.customer_id AS k, MIN(landed_at) AS t
       FROM (SELECT landed_at, unnest(data) AS rec FROM customer_drops) GROUP BY 1),
bo AS (SELECT {_next_run_sql('t')} AS run_at, COUNT(*) AS b, COUNT(k) AS s FROM ok GROUP BY 1),
bc AS (SELECT {_next_run_sql('t')} AS run_at, COUNT(*) AS b, COUNT(k) AS s FROM ck GROUP BY 1),
{_SCHEDULE_STEPS_SQL},
nr AS (SELECT run_at, COUNT(*) AS n
       FROM (SELECT customer_id, MIN(run_at) AS run_at FROM steps GROUP BY 1) GROUP BY 1),
no AS (SELECT run_at, COUNT(*) AS n FROM steps GROUP BY 1)
SELECT runs.run_at,
       COALESCE(bo.b, 0) AS bronze_orders_added, COALESCE(bo.s, 0) AS silver_orders_added,
       COALESCE(bc.b, 0) AS bronze_customers_added, COALESCE(bc.s, 0) AS silver_customers_added,
       CAST(SUM(COALESCE(nr.n, 0)) OVER (ORDER BY runs.run_at) AS BIGINT) AS summary_rows,
       CAST(SUM(COALESCE(no.n, 0)) OVER (ORDER BY runs.run_at) AS BIGINT) AS summary_orders
FROM runs
LEFT JOIN bo ON bo.run_at = runs.run_at LEFT JOIN bc ON bc.run_at = runs.run_at
LEFT JOIN nr ON nr.run_at = runs.run_at LEFT JOIN no ON no.run_at = runs.run_at
"""

DAILY_SUMMARY_CHANGES_SQL = f"""
WITH {_SCHEDULE_STEPS_SQL},
p AS (SELECT run_at, customer_id, any_value(customer_name) AS customer_name,
             any_value(state) AS state, COUNT(*) AS n, SUM(amount) AS amount
      FROM steps GROUP BY run_at, customer_id)
SELECT run_at, customer_id,
       CASE WHEN row_number() OVER w = 1 THEN 'new' ELSE 'changed' END AS change,
       customer_name, state,
       SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_spent,
       CAST(SUM(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_orders
FROM p WINDOW w AS (PARTITION BY customer_id ORDER BY run_at)
"""

CUSTOMER_SALES_SUMMARY_AS_OF_SQL = f"""
WITH order_drops_as_of AS (
    SELECT * FROM order_drops WHERE landed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'),
customer_drops_as_of AS (
    SELECT * FROM customer_drops WHERE landed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'),
s AS ({marts.CUSTOMER_SALES_SUMMARY_SQL.replace("FROM order_drops", "FROM order_drops_as_of")
       .replace("FROM customer_drops", "FROM customer_drops_as_of")})
SELECT * FROM s
"""
