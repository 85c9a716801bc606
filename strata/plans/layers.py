"""Batch derivation of the bronze and silver layers from drop tables.

The streaming jobs in `strata.streaming` maintain the same layers
incrementally.  The functions here compute them in one batch pass, which is
what reports need: a report over "the silver orders" reads the drops, keeps
the earliest landed version of each key (what bronze keeps), and applies the
silver cleansing.  Each kept row also carries `accepted_at`, the landing time
of the record bronze kept, which the stored tables do not hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import specs
from strata.functions import normalize_code, trim_text, widen_to_double
from strata.operators.flatten import envelope_records
from strata.operators.versions import first_version
from strata.sources.tables import read_drops


def silver_expressions(entity: specs.EntitySpec) -> dict[str, Column]:
    """Cleansing rules of the silver layer, column by column.

    Orders: amount widened from FLOAT to DOUBLE, status trimmed of U+0020 and
    upper-cased.  Customers: name and state trimmed of U+0020, case kept.
    Keys are already INT after parsing, so they are not re-cast.
    """
    if entity.name == specs.ORDERS.name:
        return {
            "amount": widen_to_double("amount"),
            "order_status": normalize_code("order_status"),
        }
    return {
        "customer_name": trim_text("customer_name"),
        "state": trim_text("state"),
    }


def records(spark: SparkSession, tables_dir: str, entity: specs.EntitySpec) -> DataFrame:
    """All records of an entity's drop table with drop_id, source_file, landed_at, pos."""
    return envelope_records(read_drops(spark, tables_dir, entity), entity)


def bronze_rows(recs: DataFrame, entity: specs.EntitySpec, with_landing: bool = True) -> DataFrame:
    """Bronze content: earliest landed version per key plus one NULL-key row.

    With `with_landing`, the kept record's landed_at comes along as
    `accepted_at` (NULL on the NULL-key row, whose values are arbitrary).
    """
    values = entity.value_fields + (["landed_at"] if with_landing else [])
    kept = first_version(recs, entity.key, values, keep_null_key=True)
    if with_landing:
        kept = kept.withColumnRenamed("landed_at", "accepted_at")
    return kept


def silver_rows(recs: DataFrame, entity: specs.EntitySpec) -> DataFrame:
    """Silver content: earliest landed version per non-NULL key, cleansed.

    Columns: the record fields (cleansed) and `accepted_at`.
    """
    kept = first_version(recs, entity.key, entity.value_fields + ["landed_at"])
    return kept.withColumns(silver_expressions(entity)).withColumnRenamed("landed_at", "accepted_at")


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver orders with accepted_at: order_id, customer_id, amount, order_status, accepted_at."""
    return silver_rows(records(spark, tables_dir, specs.ORDERS), specs.ORDERS)


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver customers with accepted_at: customer_id, customer_name, state, accepted_at."""
    return silver_rows(records(spark, tables_dir, specs.CUSTOMERS), specs.CUSTOMERS)


# Reference SQL (DuckDB dialect) for the silver layers, over the drop tables
# registered as views under their own names.  Used by tests to check the
# Spark derivation above; the `accepted_at` column is the kept record's
# landing time.
SILVER_ORDERS_SQL = """
SELECT order_id, customer_id, CAST(amount AS DOUBLE) AS amount,
       upper(trim(order_status, ' ')) AS order_status, landed_at AS accepted_at
FROM (
    SELECT drop_id, landed_at, pos, rec.order_id AS order_id, rec.customer_id AS customer_id,
           rec.amount AS amount, rec.order_status AS order_status
    FROM (SELECT drop_id, landed_at, unnest(orders) AS rec,
                 generate_subscripts(orders, 1) AS pos FROM order_drops)
)
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, drop_id, pos) = 1
"""

SILVER_CUSTOMERS_SQL = """
SELECT customer_id, trim(customer_name, ' ') AS customer_name, trim(state, ' ') AS state,
       landed_at AS accepted_at
FROM (
    SELECT drop_id, landed_at, pos, rec.customer_id AS customer_id,
           rec.customer_name AS customer_name, rec.state AS state
    FROM (SELECT drop_id, landed_at, unnest(data) AS rec,
                 generate_subscripts(data, 1) AS pos FROM customer_drops)
)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at, drop_id, pos) = 1
"""
