"""The two-wave scenario through the batch derivation and the streaming jobs."""

from __future__ import annotations

import math
import os

import pytest

from strata import specs
from strata.plans import history, layers, marts
from strata.sources import snapshots
from strata.streaming import jobs, maintenance
from strata.streaming import layers as stream_layers
from tests import helpers


def _tables(spark, folder, waves):
    orders, customers = [], []
    for o, c in waves:
        orders += o
        customers += c
    return helpers.write_tables(
        folder,
        order_drops=helpers.order_drops(spark, orders),
        customer_drops=helpers.customer_drops(spark, customers),
    )


def _summary_dict(df):
    return {
        r.customer_id: (r.customer_name, r.state, r.total_spent, r.total_orders) for r in df.collect()
    }


def _same(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12)


def test_batch_silver_orders_follow_first_delivery(spark, scratch):
    folder = _tables(spark, scratch, [(helpers.WAVE1_ORDERS, helpers.WAVE1_CUSTOMERS),
                                      (helpers.WAVE2_ORDERS, helpers.WAVE2_CUSTOMERS)])
    rows = {r.order_id: r for r in layers.silver_orders(spark, folder).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[1].order_status == "SHIPPED" and rows[1].amount == 100.5
    assert rows[2].amount == 19.989999771118164 and rows[2].order_status == "PENDING"
    assert rows[3].amount is None and rows[3].order_status is None
    assert rows[5].customer_id is None
    assert rows[6].amount == -20.0 and rows[6].order_status == "CANCELLED"


def test_batch_summary_matches_expected(spark, scratch):
    folder = _tables(spark, scratch, [(helpers.WAVE1_ORDERS, helpers.WAVE1_CUSTOMERS),
                                      (helpers.WAVE2_ORDERS, helpers.WAVE2_CUSTOMERS)])
    got = _summary_dict(marts.summary_frame(spark, folder))
    assert set(got) == {10, 20, 40}
    assert got[10][:2] == ("Acme", "ca") and _same(got[10][2], 100.48999977111816) and got[10][3] == 3
    assert got[20] == ("Birch", None, None, 1)
    assert got[40][:2] == ("Dune", "WA") and _same(got[40][2], 7.25)


def _landing(spark, root, name, wave_orders, wave_customers):
    od = helpers.order_drops(spark, wave_orders)
    cd = helpers.customer_drops(spark, wave_customers)
    od.coalesce(1).write.parquet(f"{root}/landing/orders/{name}")
    cd.coalesce(1).write.parquet(f"{root}/landing/customers/{name}")


def _counts(spark, paths):
    return (
        stream_layers.read_bronze(spark, paths.bronze(specs.ORDERS), specs.ORDERS).count(),
        stream_layers.read_silver(spark, paths.silver(specs.ORDERS), specs.ORDERS).count(),
        stream_layers.read_bronze(spark, paths.bronze(specs.CUSTOMERS), specs.CUSTOMERS).count(),
        stream_layers.read_silver(spark, paths.silver(specs.CUSTOMERS), specs.CUSTOMERS).count(),
        jobs.read_summary(spark, paths).count(),
    )


def test_streaming_refresh_three_runs(spark, scratch):
    root = f"{scratch}/layers"
    paths = jobs.LayerPaths(root)
    landing_orders = f"{scratch}/landing/orders"
    landing_customers = f"{scratch}/landing/customers"

    _landing(spark, scratch, "wave1", helpers.WAVE1_ORDERS, helpers.WAVE1_CUSTOMERS)
    summary = jobs.refresh_all_layers_at(spark, root, landing_orders, landing_customers)
    assert _counts(spark, paths) == (6, 5, 4, 3, 2)
    first = _summary_dict(summary)
    assert _same(first[10][2], 120.48999977111816) and first[10][3] == 2
    assert first[20] == ("Birch", None, None, 1)

    _landing(spark, scratch, "wave2", helpers.WAVE2_ORDERS, helpers.WAVE2_CUSTOMERS)
    jobs.refresh_all_layers_at(spark, root, landing_orders, landing_customers)
    assert _counts(spark, paths) == (7, 6, 5, 4, 3)

    summary = jobs.refresh_all_layers_at(spark, root, landing_orders, landing_customers)
    assert _counts(spark, paths) == (7, 6, 5, 4, 3)
    third = _summary_dict(summary)
    assert third[10][:2] == ("Acme", "ca") and third[10][3] == 3
    assert _same(third[10][2], 100.48999977111816)
    assert third[40][:2] == ("Dune", "WA")
    assert len(snapshots.committed_versions(spark, paths.summary())) == 3


def test_new_checkpoint_for_filled_sink_is_refused(spark, scratch):
    root = f"{scratch}/layers"
    _landing(spark, scratch, "wave1", helpers.WAVE1_ORDERS, helpers.WAVE1_CUSTOMERS)
    jobs.refresh_all_layers_at(spark, root, f"{scratch}/landing/orders", f"{scratch}/landing/customers")
    stream = jobs.drop_records_stream(spark, f"{scratch}/landing/orders", specs.ORDERS)
    with pytest.raises(RuntimeError):
        stream_layers.start_bronze(stream, specs.ORDERS, f"{root}/bronze/orders", f"{scratch}/fresh_checkpoint")


def test_unfinished_snapshot_version_is_ignored(spark, scratch):
    table = f"{scratch}/snap"
    df = spark.createDataFrame([(1,)], "x int")
    snapshots.write_snapshot(df, table)
    os.makedirs(f"{scratch}/snap/version=00000001")
    assert snapshots.committed_versions(spark, table) == [0]
    assert snapshots.read_snapshot(spark, table, df.schema).count() == 1


@pytest.mark.parametrize("summarize", [marts.customer_sales_summary, history.current_customer_sales_summary])
def test_each_run_replaces_the_stored_summary(spark, scratch, tables_small, tables_odd, summarize):
    table = f"{scratch}/summary"
    first = summarize(spark, tables_small, table).count()
    second = summarize(spark, tables_odd, table)
    stored = snapshots.read_snapshot(spark, table, second.schema)
    assert snapshots.committed_versions(spark, table) == [0, 1]
    assert 0 < stored.count() == second.count() != first
    with pytest.raises(Exception):
        snapshots.replace_snapshot(second.selectExpr("raise_error('no summary') AS customer_id"), table)
    assert snapshots.read_snapshot(spark, table, second.schema).count() == stored.count()


def test_clustered_copy_has_disjoint_key_ranges(spark, tables_small):
    import pyarrow.parquet as pq

    paths, rows = jobs._silver_only(spark, tables_small, specs.ORDERS)
    path = jobs.cluster_silver(spark, paths, specs.ORDERS, target_bytes=64 * 1024)
    local = path.replace("file:", "")
    files = sorted(f for f in os.listdir(local) if f.endswith(".parquet"))
    assert len(files) > 1
    ranges = []
    for f in files:
        stats = pq.ParquetFile(f"{local}/{f}").metadata
        lo = min(stats.row_group(i).column(0).statistics.min for i in range(stats.num_row_groups))
        hi = max(stats.row_group(i).column(0).statistics.max for i in range(stats.num_row_groups))
        ranges.append((lo, hi))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    copy = spark.read.schema(specs.SILVER_ORDERS).parquet(path)
    assert copy.exceptAll(rows).count() == 0 and rows.exceptAll(copy).count() == 0
    again = jobs.cluster_silver(spark, paths, specs.ORDERS, target_bytes=64 * 1024)
    assert again == path


def test_reconciliation_reads_the_stored_layers(spark, scratch):
    tables = helpers.write_tables(
        scratch,
        order_drops=helpers.order_drops(spark, helpers.WAVE1_ORDERS),
        customer_drops=helpers.customer_drops(spark, helpers.WAVE1_CUSTOMERS),
    )
    paths = jobs.LayerPaths(f"{scratch}/lake")
    jobs.refresh_all_layers_at(
        spark, paths.root, f"{tables}/order_drops.parquet", f"{tables}/customer_drops.parquet"
    )
    rows = {r.entity: r for r in maintenance.reconcile_layers_at(spark, paths, tables).collect()}
    assert (rows["orders"].distinct_keys, rows["orders"].bronze_rows, rows["orders"].balanced) == (5, 6, True)
    assert (rows["customers"].distinct_keys, rows["customers"].silver_rows, rows["customers"].balanced) == (3, 3, True)
    # A customer that landed since the refresh is missing from the stored layers only.
    later = helpers.write_tables(
        f"{scratch}/later",
        order_drops=helpers.order_drops(spark, helpers.WAVE1_ORDERS),
        customer_drops=helpers.customer_drops(spark, [*helpers.WAVE1_CUSTOMERS, (9, helpers.at(3), [(90, "New", "CA")])]),
    )
    rows = {r.entity: r for r in maintenance.reconcile_layers_at(spark, paths, later).collect()}
    assert rows["orders"].balanced and not rows["customers"].balanced
