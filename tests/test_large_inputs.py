"""What keeps the work in proportion to very large inputs."""

from __future__ import annotations

import threading

from pyspark.sql import functions as F

from strata import specs
from strata.operators.versions import earliest
from strata.plans import marts, quality, schedule
from strata.sources import storage
from strata.streaming import corrections, jobs
from strata.streaming import layers as stream_layers
from tests.helpers import WAVE1_CUSTOMERS, WAVE1_ORDERS, at, customer_drops, order_drops, write_tables


def _tables(spark, folder: str) -> str:
    return write_tables(
        folder, order_drops=order_drops(spark, WAVE1_ORDERS), customer_drops=customer_drops(spark, WAVE1_CUSTOMERS)
    )


def test_earliest_holds_each_column_once(spark):
    rows = spark.sql("select * from values (2, 0, 'b'), (1, 5, 'a'), (1, 7, 'c') as t(landed_at, pos, status)")
    found = rows.agg(earliest(["landed_at", "pos"], ["status", "landed_at"]).alias("v")).select("v.*")
    assert found.columns == ["landed_at", "pos", "status"]
    assert [tuple(r) for r in found.collect()] == [(1, 5, "a")]


def test_records_pass_unjoined_without_corrections(spark, scratch):
    layers = corrections.Layers(spark, scratch, scratch)
    records = spark.range(3).select(F.col("id").alias("customer_id"), F.lit("a.json").alias("source_file"))
    assert layers.wanted(records) is records


def test_bronze_state_holds_one_struct_per_key(spark):
    records = spark.createDataFrame([], "order_id int, customer_id int, amount float, order_status string, landed_at timestamp, drop_id long, pos int")
    state = stream_layers.first_seen_versions(records, specs.ORDERS, ("landed_at", "drop_id", "pos"))
    assert state.select("_v.*").columns == ["landed_at", "drop_id", "pos", "customer_id", "amount", "order_status"]


def test_copies_and_summary_are_written_side_by_side(spark, scratch, monkeypatch):
    tables = _tables(spark, scratch)
    together = threading.Barrier(3, timeout=60)
    for name in ("cluster_silver", "publish_summary"):
        write = getattr(jobs, name)
        monkeypatch.setattr(jobs, name, lambda *args, write=write: (together.wait(), write(*args)))
    assert jobs.refresh_all_layers(spark, tables).count() == 2


def test_only_envelopes_whose_hash_comes_again_are_compared(spark, scratch, monkeypatch):
    first, other = [(1, 10, 5.0, "new"), None], [None, (1, 10, 5.0, "new")]  # one hash: it skips nulls
    orders = [(1, at(1), first), (2, at(2), other), (3, at(3), first), (4, at(4), [(9, 9, 9.0, "new")])]
    tables = write_tables(scratch, order_drops=order_drops(spark, orders), customer_drops=customer_drops(spark, WAVE1_CUSTOMERS))
    hashes, stored = [], storage.stored
    monkeypatch.setattr(storage, "stored", lambda df, path: hashes.append(df.count()) or stored(df, path))
    found = quality.redelivered_envelopes(spark, tables).select("entity", "drop_id", "first_drop_id").collect()
    assert [tuple(r) for r in found] == [("orders", 3, 1)]
    assert hashes == [1, 0]


def test_customer_documents_are_exported_packed(spark, scratch):
    documents = marts.customer_orders_nested(spark, _tables(spark, scratch))
    marts.export_customer_documents(documents, f"{scratch}/export")
    files = [name for name in storage.list_names(spark, f"{scratch}/export") if name.startswith("part-")]
    assert files and all(name.endswith(".json.gz") for name in files)
    back = spark.read.schema(documents.schema).json(f"{scratch}/export")
    assert sorted(back.collect()) == sorted(documents.collect())


def test_summary_steps_carry_no_customer_text(spark, scratch):
    steps = schedule._summary_steps(spark, _tables(spark, scratch), 6)
    assert steps.columns == ["customer_id", "run_at", "orders", "amount"]
