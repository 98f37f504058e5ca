"""Approximate reports against exact values computed by DuckDB."""

from __future__ import annotations

import bisect

from cohortflow.plans import history_reports, ledger_reports
from tests.compare import duck


def test_approx_distinct_movers_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {(r["year"], r["muni_code"]): r["approx_persons"] for r in history_reports.approx_distinct_movers(spark, tables).collect()}
    exact = dict(
        ((y, m), n)
        for y, m, n in duck(tables).execute(
            "SELECT CAST(year(move_in_date) AS INTEGER), muni_code, COUNT(DISTINCT person_id) FROM move_history WHERE muni_code IS NOT NULL GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values: list[float], q: float, v: float) -> bool:
    """``v`` is one of ``values`` and its rank lies within 1% of q*n."""
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
    if lo == hi:
        return False
    target = q * n
    return lo - 0.01 * n <= target <= hi + 0.01 * n


def _check(rows, exact_values, key, count):
    for r in rows:
        vals = exact_values[r[key]]
        assert r[count] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r[key], col)


def test_recording_delay_quantiles(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = history_reports.approx_recording_delay_quantiles(spark, tables).collect()
    exact = {}
    for m, d in duck(tables).execute(
        "SELECT muni_code, (epoch_us(recorded_at) - epoch_us(CAST(move_in_date AS TIMESTAMP))) / 86400000000.0 FROM move_history WHERE muni_code IS NOT NULL"
    ).fetchall():
        exact.setdefault(m, []).append(d)
    assert {r["muni_code"] for r in rows} == set(exact)
    _check(rows, exact, "muni_code", "moves")


def test_delivery_latency_quantiles(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = ledger_reports.delivery_latency_quantiles(spark, tables).collect()
    exact = {}
    sql = """
      WITH acc AS (SELECT element_id, MIN(received_at) AS t FROM (SELECT DISTINCT * FROM send_receipts) WHERE outcome = 'ACCEPTED' GROUP BY 1),
      cre AS (SELECT queue_name, element_id, MIN(created_at) AS c FROM ledger GROUP BY 1, 2)
      SELECT queue_name, (epoch_us(t) - epoch_us(c)) / 1000000.0 FROM cre JOIN acc USING (element_id)"""
    for q, v in duck(tables).execute(sql).fetchall():
        exact.setdefault(q, []).append(v)
    assert {r["queue_name"] for r in rows} == set(exact)
    _check(rows, exact, "queue_name", "elements")
