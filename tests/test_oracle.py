"""Queries against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from strata.plans import layers, marts

TABLES = ["order_drops", "customer_drops", "landing_lines", "price_adjustments"]


def _duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _compare(spark_df, duck_df: pd.DataFrame, key: list[str], cols: list[str]):
    got = spark_df.select(*cols).toPandas().sort_values(key).reset_index(drop=True)
    want = duck_df[cols].sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in cols:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(w) or pd.api.types.is_float_dtype(g):
            pd.testing.assert_series_equal(g.astype(float), w.astype(float), check_names=False, rtol=1e-9)
        else:
            assert g.astype(object).where(g.notna(), None).tolist() == w.astype(object).where(w.notna(), None).tolist(), c


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_silver_orders_match_sql(spark, tables_small, tables_odd, which):
    folder = tables_small if which == "sf0.01" else tables_odd
    cols = ["order_id", "customer_id", "amount", "order_status"]
    _compare(layers.silver_orders(spark, folder), _duck(folder, layers.SILVER_ORDERS_SQL), ["order_id"], cols)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_summary_matches_sql(spark, tables_small, tables_odd, which):
    folder = tables_small if which == "sf0.01" else tables_odd
    cols = ["customer_id", "customer_name", "state", "total_spent", "total_orders"]
    _compare(
        marts.summary_frame(spark, folder),
        _duck(folder, marts.CUSTOMER_SALES_SUMMARY_SQL),
        ["customer_id"],
        cols,
    )


def test_sales_by_state_matches_sql(spark, tables_small):
    cols = ["state", "customers", "total_orders", "total_spent"]
    got = marts.sales_by_state(spark, tables_small).fillna({"state": "\x00null"})
    want = _duck(tables_small, marts.SALES_BY_STATE_SQL)
    want["state"] = want["state"].fillna("\x00null")
    _compare(got, want, ["state"], cols)


def test_customers_without_orders_match_sql(spark, tables_odd):
    cols = ["customer_id", "customer_name", "state"]
    _compare(
        marts.customers_without_orders(spark, tables_odd),
        _duck(tables_odd, marts.CUSTOMERS_WITHOUT_ORDERS_SQL),
        ["customer_id"],
        cols,
    )
