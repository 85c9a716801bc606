"""The customer sales summary and the reports built on it.

The summary joins silver orders to silver customers on customer_id and sums
and counts per customer.  Orders are aggregated per customer_id *before* the
join: a hot customer then contributes one row to the join instead of a third
of all orders, so the join neither skews nor grows with the order count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.aggregate import inner_equi_join
from strata.operators.keys import drop_null_keys
from strata.operators.sequence import running_totals
from strata.sources.snapshots import replace_snapshot
from strata.sources.storage import cut_lineage, work_root
from strata.plans import layers

SUMMARY_COLUMNS = ["customer_id", "customer_name", "state", "total_spent", "total_orders"]


def summarize_customer_sales(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spend and order count per customer who has orders.

    Orders with a NULL or undelivered customer_id and customers without orders
    drop out (inner join).  total_spent skips NULL amounts, is NULL when all
    are NULL and NaN when any is NaN; total_orders counts every order.
    """
    per_customer = (
        drop_null_keys(orders, ["customer_id"])
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("total_spent"), F.count("order_id").alias("total_orders"))
    )
    return inner_equi_join(
        per_customer, customers.select("customer_id", "customer_name", "state"), "customer_id"
    ).select(*SUMMARY_COLUMNS)


def with_gold_stamp(summary: DataFrame) -> DataFrame:
    return summary.withColumn("_gold_processed_at", F.current_timestamp())


def summary_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary from the drop tables, without the audit column."""
    return summarize_customer_sales(
        layers.silver_orders(spark, tables_dir), layers.silver_customers(spark, tables_dir)
    )


def orders_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and amount per (customer, status), with the customer's state (inner join).

    Orders are summed before the join, so a customer with very many orders
    enters it with one row per status.
    """
    orders = layers.silver_orders(spark, tables_dir).filter(F.col("customer_id").isNotNull())
    sums = orders.groupBy("customer_id", "order_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")
    )
    customers = layers.silver_customers(spark, tables_dir).select("customer_id", "state")
    return sums.join(customers, "customer_id", "inner")


def customer_sales_summary(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Per-customer total spend and order count, stamped with the run time.

    Each run replaces the summary stored in the snapshot table `table` (by
    default a new one) in full and returns the stored rows; if it fails, the
    summary of the run before stays readable.
    """
    table = table or f"{work_root(spark, 'summary')}/customer_sales_summary"
    return replace_snapshot(with_gold_stamp(summary_frame(spark, tables_dir)), table)


def sales_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary rolled up to one row per exact state value (NULL its own group)."""
    return (
        summary_frame(spark, tables_dir)
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("total_spent").alias("total_spent"),
        )
    )


def top_customers_by_spend(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The `n` customers with the highest total spend, ties by customer_id.

    `orderBy().limit()` plans as a per-partition top-n followed by one merge of
    at most n rows per partition, so no task sees more than its own share.
    """
    ranked = (
        summary_frame(spark, tables_dir)
        .filter(F.col("total_spent").isNotNull() & ~F.isnan("total_spent"))
        .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "customer_name",
        "state",
        "total_spent",
        "total_orders",
    )


def customer_rank_in_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank customers by spend within their state and give their share of it.

    Only rows with a non-NULL, non-NaN total_spent are ranked; the others get
    NULL rank and share.  A state may hold a large share of all customers, so
    ranks come from range-partitioned slices of each state plus the counts of
    the slices before them (`strata.operators.sequence`), not from one window
    per state.  The summary columns are checkpointed once, since the hot-state
    count, the slices, the state totals and the unranked rows all read them.
    """
    summary = cut_lineage(summary_frame(spark, tables_dir).select("customer_id", "state", "total_spent"))
    rankable = F.col("total_spent").isNotNull() & ~F.isnan("total_spent")
    ranked_rows = summary.filter(rankable).select("customer_id", "state", "total_spent")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = running_totals(
        ranked_rows,
        "state",
        [F.col("total_spent").desc(), F.col("customer_id").asc()],
        {},
        partitions,
        rank_name="state_rank",
    )
    totals = ranked_rows.groupBy(F.col("state").alias("_state")).agg(
        F.sum("total_spent").alias("_state_total")
    )
    with_rank = ranked.join(totals, F.col("state").eqNullSafe(F.col("_state"))).select(
        "customer_id",
        "state",
        "total_spent",
        F.col("state_rank").cast("int").alias("state_rank"),
        F.when(F.col("_state_total") != 0, F.col("total_spent") / F.col("_state_total")).alias(
            "share_of_state"
        ),
    )
    unranked = summary.filter(~rankable).select(
        "customer_id",
        "state",
        "total_spent",
        F.lit(None).cast("int").alias("state_rank"),
        F.lit(None).cast("double").alias("share_of_state"),
    )
    return with_rank.unionByName(unranked)


def customer_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, amount and share of the customer's orders per (customer, status)."""
    per_pair = orders_by_status(spark, tables_dir).drop("state")
    w = Window.partitionBy("customer_id")
    return per_pair.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def sales_rollup_state_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, customers and amount by (state, status), per state and overall.

    `rollup` computes the three levels in one aggregation; `grouping_id` tells a
    NULL state or status apart from a subtotal.  Distinct customers per group
    are counted exactly, from one row per customer and status.
    """
    rolled = orders_by_status(spark, tables_dir).rollup("state", "order_status").agg(
        F.grouping_id().alias("_gid"),
        F.sum("orders").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").alias("amount"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_status"))
        .when(F.col("_gid") == 1, F.lit("state"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"), "state", "order_status", "orders", "customers", "amount"
    )


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers whose customer_id appears on no silver order."""
    customers = layers.silver_customers(spark, tables_dir)
    orders = layers.silver_orders(spark, tables_dir).filter(F.col("customer_id").isNotNull())
    return customers.join(orders.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id", "customer_name", "state"
    )


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders that cannot reach the summary: NULL or unknown customer."""
    orders = layers.silver_orders(spark, tables_dir)
    customers = layers.silver_customers(spark, tables_dir).select("customer_id")
    cols = ["order_id", "customer_id", "amount", "order_status"]
    null_customer = orders.filter(F.col("customer_id").isNull()).select(
        *cols, F.lit("null_customer").alias("reason")
    )
    unknown = (
        orders.filter(F.col("customer_id").isNotNull())
        .join(customers, "customer_id", "left_anti")
        .select(*cols, F.lit("unknown_customer").alias("reason"))
    )
    return null_customer.unionByName(unknown)


def orders_with_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver order with its customer's name and state when one matches."""
    orders = layers.silver_orders(spark, tables_dir)
    customers = layers.silver_customers(spark, tables_dir).select(
        "customer_id", "customer_name", "state", F.lit(True).alias("_matched")
    )
    return orders.join(customers, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "amount",
        "order_status",
        "customer_name",
        "state",
        F.coalesce("_matched", F.lit(False)).alias("has_customer"),
    )


def nest_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One document per customer with orders: its orders sorted by order_id."""
    per_customer = (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("order_id", "amount", "order_status"))
            ).alias("orders")
        )
    )
    return per_customer.join(
        customers.select("customer_id", "customer_name", "state"), "customer_id", "inner"
    ).select(
        "customer_id",
        "customer_name",
        "state",
        F.size("orders").cast("long").alias("order_count"),
        "orders",
    )


def customer_orders_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested customer documents from the drop tables (not written anywhere)."""
    return nest_customer_orders(
        layers.silver_orders(spark, tables_dir), layers.silver_customers(spark, tables_dir)
    )


def export_customer_documents(documents: DataFrame, folder: str) -> None:
    """Write customer documents as gzipped JSON lines, replacing the previous export.

    A customer's document is one line however long, read by one task.  Packed, it
    is a fraction of the bytes to store and read.
    """
    documents.write.mode("overwrite").json(folder, compression="gzip")


# Reference SQL (DuckDB dialect) for the summary without its audit column.
CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL})
SELECT sc.customer_id, sc.customer_name, sc.state,
       SUM(so.amount) AS total_spent, COUNT(so.order_id) AS total_orders
FROM so JOIN sc ON so.customer_id = sc.customer_id
GROUP BY sc.customer_id, sc.customer_name, sc.state
"""

SALES_BY_STATE_SQL = f"""
WITH s AS ({CUSTOMER_SALES_SUMMARY_SQL})
SELECT state, COUNT(*) AS customers, SUM(total_orders) AS total_orders,
       SUM(total_spent) AS total_spent
FROM s GROUP BY state
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL})
SELECT customer_id, customer_name, state FROM sc
WHERE customer_id NOT IN (SELECT customer_id FROM so WHERE customer_id IS NOT NULL)
"""

ORPHAN_ORDERS_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL})
SELECT order_id, customer_id, amount, order_status,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM so WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM sc)
"""

ORDERS_WITH_CUSTOMER_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL})
SELECT so.order_id, so.customer_id, so.amount, so.order_status, sc.customer_name, sc.state,
       sc.customer_id IS NOT NULL AS has_customer
FROM so LEFT JOIN sc ON so.customer_id = sc.customer_id
"""

CUSTOMER_STATUS_COUNTS_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL}),
j AS (SELECT so.* FROM so JOIN sc ON so.customer_id = sc.customer_id),
p AS (SELECT customer_id, order_status, COUNT(*) AS orders, SUM(amount) AS amount
      FROM j GROUP BY customer_id, order_status)
SELECT customer_id, order_status, orders, amount,
       orders / SUM(orders) OVER (PARTITION BY customer_id) AS share
FROM p
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH s AS ({CUSTOMER_SALES_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, customer_name, state, total_spent, total_orders
FROM s WHERE total_spent IS NOT NULL AND NOT isnan(total_spent)
ORDER BY total_spent DESC, customer_id LIMIT 100
"""

SALES_ROLLUP_STATE_STATUS_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), sc AS ({layers.SILVER_CUSTOMERS_SQL}),
j AS (SELECT so.*, sc.state FROM so JOIN sc ON so.customer_id = sc.customer_id)
SELECT CASE GROUPING(state, order_status) WHEN 0 THEN 'state_status' WHEN 1 THEN 'state' ELSE 'all' END
         AS level,
       state, order_status, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS customers,
       SUM(amount) AS amount
FROM j GROUP BY ROLLUP (state, order_status)
"""

CUSTOMER_RANK_IN_STATE_SQL = f"""
WITH s AS ({CUSTOMER_SALES_SUMMARY_SQL}),
r AS (SELECT *, total_spent IS NOT NULL AND NOT isnan(total_spent) AS ok FROM s)
SELECT customer_id, state, total_spent,
       CASE WHEN ok THEN CAST(row_number() OVER (
           PARTITION BY state, ok ORDER BY total_spent DESC, customer_id) AS INTEGER) END AS state_rank,
       CASE WHEN ok THEN total_spent / NULLIF(SUM(CASE WHEN ok THEN total_spent END)
           OVER (PARTITION BY state), 0) END AS share_of_state
FROM r
"""
