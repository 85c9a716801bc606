"""Parsing and validation of raw landing lines (all lines made up for the tests)."""

from __future__ import annotations

import json
from collections import Counter

import pandas as pd

from strata import specs
from strata.plans import lines as line_reports
from tests.helpers import at

ORDER_LINES = [
    '{"orders":[{"order_id":1,"customer_id":10,"amount":1.5,"order_status":"new"}]}',
    '{"orders":[{"order_id":"7","customer_id":1,"amount":2.0,"order_status":"a"},{"order_id":8}]}',
    '{"orders":[{"order_id":3000000000,"customer_id":1,"amount":1.5,"order_status":"a"}]}',
    '{"orders":[{"order_id":9,"customer_id":1,"amount":"NaN","order_status":5}]}',
    '{"orders":{"order_id":12}}',
    '[{"orders":[{"order_id":13}]},{"orders":[{"order_id":14}]}]',
    '{"orders":[{"order_id":15,"customer_id":1',
    "",
    '{"orders":[null,{"ORDER_ID":17,"order_id":18,"channel":"web"}]}',
    '{"y":[{"order_id":22}]}',
    '  "order_id": 23,',
]


def _lines(spark, texts, entity="orders"):
    rows = [(i, entity, "landing/orders/2026-01-01/a.json", None, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, specs.LANDING_LINES)


def test_quarantine_flags_malformed_and_ill_typed_lines(spark):
    flagged = {r.line_id for r in line_reports.bad_lines(_lines(spark, ORDER_LINES)).collect()}
    # quoted key, key beyond 32 bits, object in place of the array, truncated
    # line and a fragment are bad; "NaN", a number in a text field, an
    # undeclared field, a wrong root key and the blank line are not.
    assert flagged == {1, 2, 4, 6, 10}


def test_split_stores_good_and_bad_lines(spark, tmp_path):
    good, bad = line_reports.split_lines(_lines(spark, [*ORDER_LINES, None]), str(tmp_path / "lines"))
    assert {r.line_id for r in bad.collect()} == {1, 2, 4, 6, 10}
    assert {r.line_id for r in good.collect()} == {0, 3, 5, 7, 8, 9, 11}


def test_whole_files_match_reading_each_file_at_once(spark, tables_small):
    want = Counter()
    for table in ("landing_lines", "landing_documents"):
        lines = pd.read_parquet(f"{tables_small}/{table}.parquet").query("entity == 'orders'").sort_values("line_id")
        for source_file, own in lines.groupby("source_file"):
            try:
                value = json.loads("\n".join(own["line"]).lstrip("\ufeff"))
            except ValueError:
                continue
            for envelope in value if isinstance(value, list) else [value]:
                found = envelope.get("orders")
                want[source_file] += len(found) if isinstance(found, list) else 0
    got = Counter(r.source_file for r in line_reports.parse_order_files_whole(spark, tables_small).collect())
    assert got and got == +want
