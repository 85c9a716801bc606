"""Price adjustment reports.

A discount is an absolute amount taken off the price, not a rate, and the
result has no floor at zero (see `strata.functions.apply_discount`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import specs
from strata.functions import apply_discount, fold_key
from strata.plans import layers
from strata.sources.tables import read_order_drops, read_price_adjustments
from strata.operators.flatten import envelope_records


def net_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net price of every adjustment row, repeats included."""
    return read_price_adjustments(spark, tables_dir).select(
        "adjustment_id", "order_id", apply_discount("price", "discount").alias("net_price")
    )


def adjustments_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustments and discount per reason, case and padding ignored."""
    adj = read_price_adjustments(spark, tables_dir)
    return adj.groupBy(fold_key("reason").alias("reason_key")).agg(
        F.count(F.lit(1)).alias("adjustments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("discount").alias("total_discount"),
        F.count(F.when(F.col("discount") < 0, 1)).alias("negative_discounts"),
        F.count(F.when(F.col("discount") > F.col("price"), 1)).alias("over_price"),
    )


def summarize_adjustments(adj: DataFrame) -> DataFrame:
    """Per order: adjustment count, total discount and the latest net price.

    Latest is the row with the greatest (created_at, adjustment_id).
    """
    return adj.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("adjustments"),
        F.sum("discount").alias("total_discount"),
        F.max_by(
            apply_discount("price", "discount"), F.struct("created_at", "adjustment_id")
        ).alias("latest_net_price"),
    )


def order_adjustment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize_adjustments(read_price_adjustments(spark, tables_dir))


def orders_with_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver order with its adjustment summary beside its amount."""
    orders = layers.silver_orders(spark, tables_dir).select("order_id", "customer_id", "amount")
    summary = order_adjustment_summary(spark, tables_dir)
    return orders.join(summary, "order_id", "left").select(
        "order_id",
        "customer_id",
        "amount",
        F.coalesce("adjustments", F.lit(0)).cast("long").alias("adjustments"),
        "total_discount",
        "latest_net_price",
        (F.col("latest_net_price") - F.col("amount")).alias("net_change"),
    )


def delivered_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL order ids among all delivered order records."""
    return (
        envelope_records(read_order_drops(spark, tables_dir), specs.ORDERS, keep=())
        .filter(F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
    )


def suspicious_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjustments with a negative discount, a discount above the price, or an
    order that was never delivered; `problems` lists them in that order."""
    adj = read_price_adjustments(spark, tables_dir)
    known = delivered_order_ids(spark, tables_dir).withColumn("_known", F.lit(True))
    flagged = adj.join(known, "order_id", "left")
    problems = F.filter(
        F.array(
            F.when(F.col("discount") < 0, F.lit("negative_discount")),
            F.when(F.col("discount") > F.col("price"), F.lit("discount_above_price")),
            F.when(F.col("_known").isNull(), F.lit("unknown_order")),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        flagged.select(
            "adjustment_id",
            "order_id",
            "price",
            "discount",
            apply_discount("price", "discount").alias("net_price"),
            problems.alias("problems"),
        )
        .filter(F.size("problems") > 0)
    )


def dedup_price_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse rows repeating an earlier row under a new id; keep the first id.

    Rows repeat each other when order_id, price, discount, reason and
    created_at are equal (NULL equal to NULL), so the group key is those five
    columns; grouping treats NULLs as equal.
    """
    adj = read_price_adjustments(spark, tables_dir)
    key = ["order_id", "price", "discount", "reason", "created_at"]
    return adj.groupBy(*key).agg(
        F.min("adjustment_id").alias("adjustment_id"), F.count(F.lit(1)).alias("copies")
    ).select("adjustment_id", *key, "copies")


# Reference SQL (DuckDB dialect) over the tables registered as views.
APPLY_DISCOUNT_SQL = """
SELECT adjustment_id, order_id, price - discount AS net_price FROM price_adjustments
"""

ADJUSTMENTS_BY_REASON_SQL = r"""
SELECT trim(regexp_replace(lower(reason), '\s+', ' ', 'g')) AS reason_key,
       COUNT(*) AS adjustments, COUNT(DISTINCT order_id) AS orders,
       SUM(discount) AS total_discount,
       COUNT(*) FILTER (WHERE discount < 0) AS negative_discounts,
       COUNT(*) FILTER (WHERE discount > price) AS over_price
FROM price_adjustments GROUP BY 1
"""

ORDER_ADJUSTMENT_SUMMARY_SQL = """
SELECT order_id, COUNT(*) AS adjustments, SUM(discount) AS total_discount,
       any_value(latest) AS latest_net_price
FROM (SELECT *, first_value(price - discount) OVER (
          PARTITION BY order_id ORDER BY created_at DESC, adjustment_id DESC) AS latest
      FROM price_adjustments)
GROUP BY order_id
"""

DEDUP_PRICE_ADJUSTMENTS_SQL = """
SELECT MIN(adjustment_id) AS adjustment_id, order_id, price, discount, reason, created_at,
       COUNT(*) AS copies
FROM price_adjustments GROUP BY order_id, price, discount, reason, created_at
"""

SUSPICIOUS_ADJUSTMENTS_SQL = """
WITH known AS (SELECT DISTINCT rec.order_id AS order_id
               FROM (SELECT unnest(orders) AS rec FROM order_drops) WHERE rec.order_id IS NOT NULL),
flagged AS (
  SELECT a.adjustment_id, a.order_id, a.price, a.discount, a.price - a.discount AS net_price,
         list_filter([CASE WHEN a.discount < 0 THEN 'negative_discount' END,
                      CASE WHEN a.discount > a.price THEN 'discount_above_price' END,
                      CASE WHEN k.order_id IS NULL THEN 'unknown_order' END], lambda x: x IS NOT NULL) AS problems
  FROM price_adjustments a LEFT JOIN known k ON a.order_id = k.order_id)
SELECT * FROM flagged WHERE len(problems) > 0
"""

ORDERS_WITH_ADJUSTMENTS_SQL = f"""
WITH so AS ({layers.SILVER_ORDERS_SQL}), a AS ({ORDER_ADJUSTMENT_SUMMARY_SQL})
SELECT so.order_id, so.customer_id, so.amount, COALESCE(a.adjustments, 0) AS adjustments,
       a.total_discount, a.latest_net_price, a.latest_net_price - so.amount AS net_change
FROM so LEFT JOIN a ON so.order_id = a.order_id
"""
