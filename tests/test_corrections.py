"""Corrected layers equal those of a refresh that never saw the file, customer or loss."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import specs
from strata.plans import marts
from strata.sources import storage
from strata.streaming import corrections, histories
from strata.streaming.corrections import Layers
from tests import helpers
from tests.helpers import at

# made-up drops: file f2 redelivers order 1 and customer 10, and is the first with orders 2 and 3
ORDERS = [
    (1, at(1), [(1, 10, 5.0, "new")]),
    (2, at(2), [(1, 10, 6.0, "paid"), (2, 10, 7.0, "bad"), (3, 20, 8.0, "bad"), (None, 1, 1.0, "bad")]),
    (3, at(3), [(2, 20, 9.0, " good "), None]),
    (4, at(4), [(2, 30, 10.0, "late")]),
]
CUSTOMERS = [(5, at(1), [(10, "Ann", "CA")]), (6, at(2), [(20, "Bo", "TX"), (10, "Ann X", "CA")])]
NEW_ORDERS = [(7, at(5), [(3, 10, 11.0, "new"), (4, 20, 12.0, "new")])]


def _layers(spark, folder, orders=ORDERS, customers=CUSTOMERS, name="lake"):
    tables = helpers.write_tables(
        folder, order_drops=helpers.order_drops(spark, orders), customer_drops=helpers.customer_drops(spark, customers)
    )
    return Layers(spark, f"{folder}/{name}", tables)


def _land(spark, layers, orders):
    """Add a file to the orders table."""
    helpers.order_drops(spark, orders).coalesce(1).write.mode("append").parquet(f"{layers.drops}/order_drops.parquet")


def _content(layers):
    out = {}
    for entity in corrections.ENTITIES:
        fields = entity.fields
        out[f"bronze {entity.name}"] = sorted((tuple(r) for r in layers.bronze(entity).select(fields).collect() if r[0] is not None), key=str)
        out[f"silver {entity.name}"] = sorted((tuple(r) for r in layers.silver(entity).select(fields).collect()), key=str)
        out[f"null {entity.name}"] = layers.bronze(entity).where(f"{entity.key} is null").count()
    out["summary"] = sorted(tuple(r) for r in layers.summary().drop("_gold_processed_at").collect())
    return out


def test_withdrawn_file_leaves_no_trace_and_stays_away(spark, scratch):
    layers = _layers(spark, f"{scratch}/a")
    without = _layers(spark, f"{scratch}/b", [d for d in ORDERS if d[0] != 2])
    corrections.refresh(layers)
    corrections.refresh(without)
    seen = _content(layers)
    assert (2, 10, 7.0, "BAD") in seen["silver orders"]
    corrections.withdraw_file(layers, "landing/orders/never-landed.json")
    assert _content(layers) == seen
    corrections.withdraw_file(layers, "landing/orders/f2.json")
    assert _content(layers) == _content(without)
    assert (2, 20, 9.0, "GOOD") in _content(layers)["silver orders"]
    for one in (layers, without):
        _land(spark, one, NEW_ORDERS)
        corrections.refresh(one)
    assert _content(layers) == _content(without)
    assert (3, 10, 11.0, "NEW") in _content(layers)["silver orders"]


def test_erased_customers_are_gone_from_current_tables_and_stay_away(spark, scratch):
    layers = _layers(spark, scratch)
    corrections.refresh(layers)
    before = _content(layers)
    corrections.erase(layers, spark.createDataFrame([(20,), (999,)], "customer_id int"))
    after = _content(layers)
    for name, rows in before.items():
        if name.startswith(("bronze", "silver")):
            at_column = 1 if name.endswith("orders") else 0
            assert after[name] == [r for r in rows if r[at_column] != 20]
    _land(spark, layers, NEW_ORDERS)
    corrections.refresh(layers)
    assert all(20 not in r[:2] for rows in _content(layers).values() if isinstance(rows, list) for r in rows)


def test_refresh_equals_the_one_with_stream_state(spark, tables_small):
    summary = corrections.withdraw_landing_file(spark, tables_small, "no such file")
    expected = marts.summary_frame(spark, tables_small)
    assert summary.exceptAll(expected).isEmpty() and expected.exceptAll(summary).isEmpty()


def test_lost_checkpoints_neither_repeat_nor_miss_rows(spark, tables_small):
    early, late = dt.datetime(2026, 2, 15), dt.datetime(2030, 1, 1)
    rows = {r.table_name: r for r in corrections.recover_lost_checkpoints(spark, tables_small, early).collect()}
    whole = {r.table_name: r for r in corrections.recover_lost_checkpoints(spark, tables_small, late).collect()}
    assert len(rows) == 5
    for name, row in rows.items():
        assert row.repeated_keys == 0 and 0 < row.rows_before < row.rows_after
        assert row.rows_after == whole[name].rows_after == whole[name].rows_before


def test_only_own_work_folders_are_removed(spark, scratch):
    with pytest.raises(ValueError):
        storage.remove_own(spark, f"{scratch}/something")


def test_summary_as_of_leaves_out_later_drops(spark, scratch):
    layers = _layers(spark, f"{scratch}/all")
    early = _layers(spark, f"{scratch}/early", ORDERS[:2], CUSTOMERS)
    for one in (layers, early):
        corrections.refresh(one)
    past = corrections.summary_as_of(layers, dt.datetime(2026, 1, 2))
    assert sorted(map(tuple, past.collect())) == _content(early)["summary"]
    assert corrections.summary_as_of(layers, dt.datetime(2025, 1, 1)).isEmpty()


def test_two_runs_give_the_history_of_one(spark, scratch):
    later = [(8, at(6), [(1, 10, 5.0, "new"), (2, 30, 10.0, "LATE"), (3, 20, 8.0, "back")]), (9, at(7), [(1, 10, 5.0, "NEW "), (3, 20, 8.0, "bad")])]
    layers = _layers(spark, f"{scratch}/runs")
    drops = f"{layers.drops}/order_drops.parquet"
    first = histories.update_history(spark, drops, specs.ORDERS, f"{scratch}/runs/history").collect()
    _land(spark, layers, later)
    for _ in range(2):
        twice = histories.update_history(spark, drops, specs.ORDERS, f"{scratch}/runs/history").collect()
    once = histories.update_history(spark, drops, specs.ORDERS, f"{scratch}/once/history").collect()
    assert sorted(map(str, twice)) == sorted(map(str, once)) and len(twice) > len(first)
    assert [r.order_status for r in sorted(twice, key=lambda r: r.valid_from) if r.order_id == 3] == ["BAD", "BACK", "BAD"]
