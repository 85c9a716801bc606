"""Repaired order lines and undeclared fields (all lines made up for the tests)."""

from __future__ import annotations

import math

from strata import specs
from strata.operators.keyed_table import read_keyed
from strata.sources.broken_json import documents, mended_line
from strata.sources.tables import drop_table_stream_source
from strata.streaming import line_jobs
from strata.streaming.corrections import bronze_schema
from tests.helpers import at

O = '{"order_id":%s,"customer_id":%s,"amount":%s,"order_status":"new"}'


def _lines(spark, texts, first=0, file="f"):
    rows = [(first + i, "orders", file, at(1), at(1), t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, specs.LANDING_LINES)


def test_each_repair_gives_its_orders_and_the_rest_stays_in_quarantine(spark, scratch):
    texts = [
        '{"orders":[%s]}' % (O % (1, 10, 1.5)),  # good
        '{"orders":[%s,%s]}' % (O % ('" 2 "', '"11"', '"2.5 "'), O % (3, '"x"', '"NaN"')),  # text for numbers
        '{"orders":%s}' % (O % (4, 12, '"?"')),  # an object in place of the array
        '{"orders":[%s,%s,{"order_id":7,"tags":["a"' % (O % (5, 1, 1), O % (6, 1, 1)),  # breaks off
        '{"orders":[%s]} and more' % (O % (8, 1, 1)),
        '{"orders":[%s,5,null,%s]}' % (O % (9, 2.5, "true"), O % (3000000000, 1, 1)),
        "{",
        '  "orders": [',
        "   %s," % (O % (20, 1, 1)),
        "",
        "   %s" % (O % ('"21"', 1, 1)),
        "  ]",
        "}",
        '{"orders":[%s' % (O % (1, 99, 9.0)),  # a key that bronze has
        "[",
        '{"orders":[%s]},' % (O % (30, 1, 1)),  # never closed: the first line of a file cut off
    ]
    folder = f"{scratch}/repair"
    rows = line_jobs.repair_lines(_lines(spark, texts), folder).collect()
    got = {(r.line_id, r.order_id): (r.customer_id, "NaN" if r.amount is not None and math.isnan(r.amount) else r.amount) for r in rows}
    assert got == {
        (1, 2): (11, 2.5), (1, 3): (None, "NaN"), (2, 4): (12, None), (3, 5): (1, 1.0), (3, 6): (1, 1.0),
        (5, 9): (None, None), (6, 20): (1, 1.0), (6, 21): (1, 1.0), (13, 1): (99, 9.0),
    }
    bronze = {r.order_id: r.customer_id for r in read_keyed(spark, f"{folder}/bronze", bronze_schema(specs.ORDERS)).collect()}
    assert bronze == {1: 10, 2: 11, 3: None, 4: 12, 5: 1, 6: 1, 9: None, 20: 1, 21: 1}
    assert {r.line_id for r in spark.read.parquet(f"{folder}/quarantine").collect()} == {4, 14, 15}


def test_documents_over_lines_are_found_after_broken_ones():
    pretty = ["[", "{", '"orders": [', '{"order_id": 1}', "]", "}", "]"]
    cut = ['{"orders":[{"order_id":1},', "{"]
    lines = [(i, t, True) for i, t in enumerate([*cut, *pretty, "}", *pretty[1:6]])]
    assert [ids for _, ids in documents(iter(lines)) if len(ids) > 1] == [list(range(2, 9)), list(range(10, 15))]
    assert mended_line("﻿ {\"a\":1} ") == '{"a":1}'
    assert mended_line('{"orders":[{"order_id":1}') == '{"orders":[{"order_id":1}]}'
    assert mended_line('{"orders":[{"order_id":1},,{"order_id":2}]}') is None
    assert list(documents(iter([]))) == []


def test_given_lines_are_repaired(spark, tables_small):
    rows = line_jobs.repair_quarantined_order_lines(spark, tables_small)
    assert rows.count() > 0 and rows.where("order_id is null").isEmpty()


def test_new_fields_are_kept_from_the_run_they_arrive_in(spark, scratch):
    table = f"{scratch}/landing_lines.parquet"
    first = ['{"orders":[%s,null]}' % (O % (1, 10, 1.5)), '[{"x":1},{"orders":[{"order_id":2,"Order_Id":"b","gift":null}]}]']
    _lines(spark, first).write.parquet(table)

    def run():
        stream = drop_table_stream_source(spark, table, specs.LANDING_LINES)
        rows = line_jobs.ingest_with_new_fields(stream, f"{scratch}/layers").collect()
        return {r.order_id: [tuple(f) for f in r.new_fields] for r in rows if r.order_id is not None}, len(rows)

    assert run() == ({1: [], 2: [("Order_Id", "b"), ("gift", None)]}, 3)
    later = ['{"orders":[{"order_id":3,"zone":{"a":[1,2]},"channel":7},{"order_id":1,"gift":true}]}']
    _lines(spark, later, 10).write.mode("append").parquet(table)
    for _ in range(2):
        assert run() == ({1: [], 2: [("Order_Id", "b"), ("gift", None)], 3: [("channel", "7"), ("zone", '{"a":[1,2]}')]}, 4)
    names = read_keyed(spark, f"{scratch}/layers/field_names", line_jobs.FIELD_NAMES)
    assert {r.name for r in names.collect()} == {"Order_Id", "gift", "zone", "channel"}
