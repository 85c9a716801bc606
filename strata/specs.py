"""Schemas and entity descriptions shared by every layer.

Orders are the fact and customers the dimension, many-to-one on customer_id.
Both arrive as envelopes: one JSON object holding an array of records.  Every
field is nullable; the business keys are enforced by filters and
deduplication, never by constraints.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ORDER_RECORD = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("order_status", T.StringType()),
    ]
)

CUSTOMER_RECORD = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

# Declared landing envelopes: {"orders": [...]} and {"data": [...]}.
ORDER_ENVELOPE = T.StructType([T.StructField("orders", T.ArrayType(ORDER_RECORD))])
CUSTOMER_ENVELOPE = T.StructType([T.StructField("data", T.ArrayType(CUSTOMER_RECORD))])

_DROP_HEAD = [
    T.StructField("drop_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
]

# One row per delivered envelope, with its delivery metadata.
ORDER_DROPS = T.StructType(_DROP_HEAD + [T.StructField("orders", T.ArrayType(ORDER_RECORD))])
CUSTOMER_DROPS = T.StructType(_DROP_HEAD + [T.StructField("data", T.ArrayType(CUSTOMER_RECORD))])

LANDING_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("entity", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

PRICE_ADJUSTMENTS = T.StructType(
    [
        T.StructField("adjustment_id", T.LongType()),
        T.StructField("order_id", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("reason", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BRONZE_ORDERS = T.StructType(
    list(ORDER_RECORD.fields) + [T.StructField("processing_timestamp", T.TimestampType())]
)
BRONZE_CUSTOMERS = T.StructType(
    list(CUSTOMER_RECORD.fields) + [T.StructField("ingestion_timestamp", T.TimestampType())]
)
SILVER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("processing_timestamp", T.TimestampType()),
        T.StructField("_silver_processed_at", T.TimestampType()),
    ]
)
SILVER_CUSTOMERS = T.StructType(
    list(CUSTOMER_RECORD.fields)
    + [
        T.StructField("ingestion_timestamp", T.TimestampType()),
        T.StructField("_silver_processed_at", T.TimestampType()),
    ]
)
SALES_SUMMARY = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("total_spent", T.DoubleType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("_gold_processed_at", T.TimestampType()),
    ]
)


@dataclass(frozen=True)
class EntitySpec:
    """Everything that differs between the order feed and the customer feed."""

    name: str  # feed name, also the `entity` value in landing lines
    drops_table: str  # drop table name
    array_field: str  # envelope member holding the records
    key: str  # business key
    record: T.StructType  # declared record schema
    drops_schema: T.StructType
    envelope: T.StructType
    bronze_audit: str  # audit column stamped by bronze
    bronze_schema: T.StructType
    silver_schema: T.StructType
    silver_table: str  # catalog table name of the silver layer

    @property
    def fields(self) -> list[str]:
        return [f.name for f in self.record.fields]

    @property
    def value_fields(self) -> list[str]:
        return [f for f in self.fields if f != self.key]


ORDERS = EntitySpec(
    name="orders",
    drops_table="order_drops",
    array_field="orders",
    key="order_id",
    record=ORDER_RECORD,
    drops_schema=ORDER_DROPS,
    envelope=ORDER_ENVELOPE,
    bronze_audit="processing_timestamp",
    bronze_schema=BRONZE_ORDERS,
    silver_schema=SILVER_ORDERS,
    silver_table="silver_order_data",
)

CUSTOMERS = EntitySpec(
    name="customers",
    drops_table="customer_drops",
    array_field="data",
    key="customer_id",
    record=CUSTOMER_RECORD,
    drops_schema=CUSTOMER_DROPS,
    envelope=CUSTOMER_ENVELOPE,
    bronze_audit="ingestion_timestamp",
    bronze_schema=BRONZE_CUSTOMERS,
    silver_schema=SILVER_CUSTOMERS,
    silver_table="silver_customer_data",
)

ENTITIES = {ORDERS.name: ORDERS, CUSTOMERS.name: CUSTOMERS}

# Catalog schema that holds the silver tables.
SILVER_DATABASE = "retaildb"
