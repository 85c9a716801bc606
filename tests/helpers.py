"""Builders for small drop tables used by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata import specs

UTC = dt.timezone.utc


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """A landing time in January 2026, UTC."""
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=UTC)


def order_drops(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (drop_id, landed_at, [(order_id, customer_id, amount, status) | None] | None)."""
    data = [
        (d, f"landing/orders/f{d}.json", t, t, None if recs is None else [None if r is None else r for r in recs])
        for d, t, recs in rows
    ]
    return spark.createDataFrame(data, specs.ORDER_DROPS)


def customer_drops(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """rows: (drop_id, landed_at, [(customer_id, name, state) | None] | None)."""
    data = [(d, f"landing/customers/f{d}.json", t, t, recs) for d, t, recs in rows]
    return spark.createDataFrame(data, specs.CUSTOMER_DROPS)


def write_tables(folder: str, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


# Two waves of deliveries (made up for the tests): duplicates within a wave,
# padded and mixed-case text, NULL keys and attributes, an order that lands
# before its customer, a NULL customer key, and later conflicting versions
# that the insert-only layers must ignore.
WAVE1_ORDERS = [
    (1, at(1, 1), [(1, 10, 100.5, " shipped "), (2, 10, 19.99, "Pending")]),
    (2, at(1, 2), [(2, 10, 19.99, "Pending"), (3, 20, None, None)]),
    (3, at(1, 3), [(4, 40, 7.25, "new"), (5, None, 1.0, "new")]),
    (4, at(1, 4), [(None, 10, 999.0, "lost")]),
    (5, at(1, 5), []),
]
WAVE1_CUSTOMERS = [
    (1, at(1, 1), [(10, "  Acme ", " ca "), (20, "Birch", None)]),
    (2, at(1, 2), [(30, "Cedar", "TX"), (None, "Nobody", "NV")]),
]
WAVE2_ORDERS = [
    (6, at(2, 1), [(1, 10, 500.0, "returned"), (6, 10, -20.0, "cancelled")]),
    (7, at(2, 2), [(None, 20, 5.0, "lost")]),
]
WAVE2_CUSTOMERS = [(3, at(2, 1), [(10, "Acme Renamed", "NY"), (40, "Dune", "WA")])]
