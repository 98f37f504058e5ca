"""Results do not depend on the session time zone: days are UTC days and
naive parameters are UTC instants."""

from __future__ import annotations

from collections import Counter

from cohortflow.plans import history_reports, ledger_reports, maintenance
from tests.compare import spark_rows

QUERIES = [
    history_reports.missed_arrivals,
    history_reports.approx_recording_delay_quantiles,
    ledger_reports.delivery_failure_summary,
    ledger_reports.stuck_elements,
    ledger_reports.registration_status,
    maintenance.ledger_retention,
    maintenance.move_history_merge,
]


def test_same_rows_in_another_session_time_zone(spark, data_root):
    tables = f"{data_root}/sf0.01"
    utc = [Counter(spark_rows(q(spark, tables))) for q in QUERIES]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [Counter(spark_rows(q(spark, tables))) for q in QUERIES]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for q, a, b in zip(QUERIES, utc, other):
        assert a == b, q.__name__
