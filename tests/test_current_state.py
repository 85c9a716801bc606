"""Current-state tables and the nested export checked against the drop tables.

Where one landing time holds several versions of a key, any of them may be
kept, so the kept values are checked for membership in that set.
"""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from strata.plans import marts
from strata.streaming import maintenance

ORDER_VERSIONS_SQL = """
WITH r AS (
    SELECT landed_at, rec.order_id AS k,
           {'c': rec.customer_id, 'a': CAST(rec.amount AS DOUBLE), 's': upper(trim(rec.order_status, ' '))} AS v
    FROM (SELECT landed_at, unnest(orders) AS rec FROM order_drops) WHERE rec.order_id IS NOT NULL),
m AS (SELECT k, MAX(landed_at) AS t FROM r GROUP BY k)
SELECT r.k, m.t, list(DISTINCT r.v) FROM r JOIN m ON r.k = m.k AND r.landed_at = m.t GROUP BY r.k, m.t
"""

CUSTOMER_VERSIONS_SQL = """
WITH r AS (
    SELECT landed_at, rec.customer_id AS k,
           {'n': trim(rec.customer_name, ' '), 's': trim(rec.state, ' ')} AS v
    FROM (SELECT landed_at, unnest(data) AS rec FROM customer_drops) WHERE rec.customer_id IS NOT NULL),
m AS (SELECT k, MAX(landed_at) AS t FROM r GROUP BY k)
SELECT r.k, m.t, list(DISTINCT r.v) FROM r JOIN m ON r.k = m.k AND r.landed_at = m.t GROUP BY r.k, m.t
"""


def _duck(folder: str):
    con = duckdb.connect()
    for t in ("order_drops", "customer_drops"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _utc(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def _nan(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, tables_small, tables_odd):
    return tables_small if request.param == "sf0.01" else tables_odd


def test_nested_export_agrees_with_the_summary(spark, folder):
    docs = maintenance.customer_orders_nested_export(spark, folder).collect()
    summary = {r.customer_id: r for r in marts.summary_frame(spark, folder).collect()}
    assert sorted(d.customer_id for d in docs) == sorted(summary)
    seen = set()
    for d in docs:
        ids = [o.order_id for o in d.orders]
        assert ids == sorted(ids) and d.order_count == len(ids) == summary[d.customer_id].total_orders
        assert (d.customer_name, d.state) == (summary[d.customer_id].customer_name, summary[d.customer_id].state)
        assert not seen & set(ids)
        seen |= set(ids)
