"""Reports checked against brute-force versions and their own laws."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators import sequence
from strata.operators.sequence import hot_groups, neighbours, running_totals
from strata.functions import fold_key
from strata.plans import marts, names, schedule
from tests import helpers


def test_hot_groups_are_those_above_one_partition_share(spark):
    # made-up rows: 10 of 40 rows in group 1, 6 in the NULL group, 4 or fewer elsewhere
    rows = [(1,)] * 10 + [(None,)] * 6 + [(2,)] * 4 + [(g,) for g in range(3, 23)]
    df = spark.createDataFrame(rows, "g int")
    hot = set(hot_groups(df, "g", partitions=8))
    assert hot == {1, None}


def _sliced_running_totals(df, group, order, sums, partitions, rank_name="_rank"):
    return sequence._sliced_running_totals(df, group, order, sums, partitions, rank_name)


@pytest.mark.parametrize("totals", [running_totals, _sliced_running_totals])
def test_running_totals_split_a_hot_group(spark, totals):
    # made-up rows: group 1 holds most rows; NULLs and a NaN in the values
    rows = [(1, i, float(i % 7) if i % 11 else None) for i in range(400)]
    rows += [(2, i, 1.0) for i in range(5)] + [(None, 0, 2.0), (3, 0, float("nan")), (3, 1, 1.0)]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    got = totals(df, "g", [F.col("t").asc()], {"run": "v"}, partitions=8).toPandas()
    w = Window.partitionBy("g").orderBy("t")
    ref = df.select(
        "g", "t", F.row_number().over(w).alias("r"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
    ).toPandas()
    m = got.merge(ref, on=["g", "t"], how="outer")
    assert len(m) == len(rows)
    assert (m["_rank"] == m["r"]).all()
    for a, b in zip(m["run"], m["s"]):
        assert (pd.isna(a) and pd.isna(b)) or math.isclose(a, b, rel_tol=1e-12)


def _sliced_neighbours(df, group, order, carry, partitions, before="_before", after="_after"):
    return sequence._sliced_neighbours(df, group, order, carry, partitions, before, after)


@pytest.mark.parametrize("walk", [neighbours, _sliced_neighbours])
def test_neighbours_match_lag_and_lead_across_slices(spark, walk):
    # made-up rows: group 1 holds most rows and spans several slices; a NULL
    # group, a NULL value and single-row groups sit beside it
    rows = [(1, i, None if i % 13 == 0 else f"v{i % 5}") for i in range(500)]
    rows += [(2, 0, "a"), (3, 0, "b"), (3, 1, "c"), (None, 0, "n"), (None, 1, "m")]
    df = spark.createDataFrame(rows, "g int, t int, v string")
    got = walk(df, "g", ["t"], ["v"], partitions=8).select(
        "g", "t", F.col("_before.v").alias("b"), F.col("_before").isNull().alias("b0"),
        F.col("_after.v").alias("a"), F.col("_after").isNull().alias("a0"),
    )
    w = Window.partitionBy("g").orderBy("t")
    ref = df.select(
        "g", "t", F.lag("v").over(w).alias("rb"), (F.row_number().over(w) == 1).alias("rb0"),
        F.lead("v").over(w).alias("ra"), F.lead(F.lit(1)).over(w).isNull().alias("ra0"),
    )
    m = got.toPandas().merge(ref.toPandas(), on=["g", "t"], how="outer")
    assert len(m) == len(rows)
    assert (m["b0"] == m["rb0"]).all() and (m["a0"] == m["ra0"]).all()
    for x, y in list(zip(m["b"], m["rb"])) + list(zip(m["a"], m["ra"])):
        assert (pd.isna(x) and pd.isna(y)) or x == y


def test_rank_in_state_matches_brute_force(spark, tables_odd):
    got = {r.customer_id: r.state_rank for r in marts.customer_rank_in_state(spark, tables_odd).collect()}
    groups: dict = {}
    for r in marts.summary_frame(spark, tables_odd).collect():
        if r.total_spent is not None and r.total_spent == r.total_spent:
            groups.setdefault(r.state, []).append((-r.total_spent, r.customer_id))
    want = {}
    for rows in groups.values():
        for i, (_, cid) in enumerate(sorted(rows), start=1):
            want[cid] = i
    assert {c: got[c] for c in want} == want
    assert all(got[c] is None for c in got if c not in want)


def test_status_shares_sum_to_one(spark, tables_odd):
    from strata.plans import marts as m

    sums = m.customer_status_counts(spark, tables_odd).groupBy("customer_id").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def _long_name_rows(start: int) -> list:
    # made-up long names and one-edit variants of them: a substitution,
    # insertion or deletion at the start, middle and end, plus two-edit and
    # shifted variants that must not pair
    rows, i = [], start
    for n in (30, 31, 32, 33, 34, 47, 48, 90):
        base = "".join(chr(ord("a") + (k * 7 + n) % 26) for k in range(n))
        variants = [base]
        for at in (0, n // 2, n - 1):
            variants += [base[:at] + "z" + base[at + 1:], base[:at] + "q" + base[at:], base[:at] + base[at + 1:]]
        variants += [base[:n // 2] + "zz" + base[n // 2 + 2:], base[1:] + "x"]
        for v in variants:
            rows.append((i, v, "TX"))
            i += 1
    return rows


@pytest.mark.parametrize("short_form", [names.SHORT_FORM, 32, 4])
def test_near_duplicates_match_brute_force(spark, short_form):
    # made-up names: one-edit pairs by substitution, insertion, deletion,
    # case and padding differences, a two-edit pair and another state
    rows = [
        (1, "Anna Lee", "CA"), (2, "anna  lea", " ca "), (3, "Anna Le", "CA"), (4, "Ann Lee", "CA"),
        (5, "Bob", "CA"), (6, "Bbo", "CA"), (7, "Anna Lee", "NY"), (8, "ANNA LEE", "CA"), (9, "", "CA"),
        (10, None, "CA"), (11, "Anna Lee", None),
    ] + _long_name_rows(100)
    forms = spark.createDataFrame(rows, "id int, name string, state string").select(
        "id", "name", fold_key("name").alias("n"), fold_key("state", upper=True).alias("s")
    )
    pairs = names.one_edit_form_pairs(
        forms.select("s", "n").filter("n is not null and n != '' and s is not null").distinct(), "s", "n", short_form
    )
    got = {(r.s, r.form_a, r.form_b) for r in pairs.collect()}

    def one_edit(a, b):
        if a == b or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long_ = (a, b) if len(a) < len(b) else (b, a)
        return any(long_[:i] + long_[i + 1:] == short for i in range(len(long_)))

    local = [(r.s, r.n) for r in forms.collect() if r.n and r.s is not None]
    want = {
        (s1, min(n1, n2), max(n1, n2))
        for s1, n1 in local for s2, n2 in local
        if s1 == s2 and one_edit(n1, n2)
    }
    assert got == want and want


def test_run_counts_match_daily_streaming_runs(spark, scratch):
    from strata import specs
    from strata.streaming import jobs
    from strata.streaming import layers as stream_layers

    tables = helpers.write_tables(
        f"{scratch}/tables",
        order_drops=helpers.order_drops(spark, helpers.WAVE1_ORDERS + helpers.WAVE2_ORDERS),
        customer_drops=helpers.customer_drops(spark, helpers.WAVE1_CUSTOMERS + helpers.WAVE2_CUSTOMERS),
    )
    counts = {r.run_at.day: r for r in schedule.daily_refresh_run_counts(spark, tables).collect()}
    root = f"{scratch}/layers"
    paths = jobs.LayerPaths(root)
    for day, (o, c) in ((1, (helpers.WAVE1_ORDERS, helpers.WAVE1_CUSTOMERS)), (2, (helpers.WAVE2_ORDERS, helpers.WAVE2_CUSTOMERS))):
        helpers.order_drops(spark, o).coalesce(1).write.parquet(f"{scratch}/landing/orders/day{day}")
        helpers.customer_drops(spark, c).coalesce(1).write.parquet(f"{scratch}/landing/customers/day{day}")
        before_bo = stream_layers.read_bronze(spark, paths.bronze(specs.ORDERS), specs.ORDERS).count()
        before_bc = stream_layers.read_bronze(spark, paths.bronze(specs.CUSTOMERS), specs.CUSTOMERS).count()
        summary = jobs.refresh_all_layers_at(spark, root, f"{scratch}/landing/orders", f"{scratch}/landing/customers")
        bo = stream_layers.read_bronze(spark, paths.bronze(specs.ORDERS), specs.ORDERS).count()
        bc = stream_layers.read_bronze(spark, paths.bronze(specs.CUSTOMERS), specs.CUSTOMERS).count()
        want = counts[day]
        assert bo - before_bo == want.bronze_orders_added
        assert bc - before_bc == want.bronze_customers_added
        assert summary.count() == want.summary_rows
        assert summary.agg(F.sum("total_orders")).first()[0] == want.summary_orders


def test_late_files_and_clustered_ranges(spark, tables_small):
    from strata.plans import quality
    from strata.streaming import jobs

    late = quality.late_landing_files(spark, tables_small).collect()
    assert late and all(r.lag_seconds >= 7 * 86400 for r in late)
    files = jobs.clustered_order_file_ranges(spark, tables_small, target_bytes=256 * 1024).collect()
    ranges = sorted((r.min_key, r.max_key, r.rows) for r in files)
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    from strata.plans import layers

    assert sum(r[2] for r in ranges) == layers.silver_orders(spark, tables_small).count()
