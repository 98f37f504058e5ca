"""Property tests: random small histories against a brute-force LAG in
plain Python, whatever the hot-key threshold and the input partitioning."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortflow import schemas
from cohortflow.operators import history

PERSONS = ["0000000000", "0000000001", "0000000002"]
DAY0 = dt.date(2020, 1, 1)

row = st.tuples(
    st.sampled_from(PERSONS + [PERSONS[0]] * 3),
    st.integers(0, 6),
    st.integers(0, 8),
    st.sampled_from([None, "0751", "5100", "0101"]),
    st.sampled_from([None, "9901", "0001"]),
    st.sampled_from([None, 0, 3]),
    st.integers(0, 2),
)


def _rows(raw):
    out = []
    for p, a, b, muni, street, last, rec in raw:
        out.append(
            (
                p,
                DAY0 + dt.timedelta(days=a),
                DAY0 + dt.timedelta(days=b),
                muni,
                street,
                None if last is None else DAY0 + dt.timedelta(days=last),
                dt.datetime(2020, 1, 1) + dt.timedelta(hours=rec),
            )
        )
    return out


def _brute_prev(rows):
    """Previous (muni, street) per row in person order, NULLs first."""

    def key(r):
        # Person order: move_in, move_out, muni, street, recorded_at, last_arrival.
        return tuple((v is not None, v) for v in (r[1], r[2], r[3], r[4], r[6], r[5]))

    out = Counter()
    by_person = {}
    for r in rows:
        by_person.setdefault(r[0], []).append(r)
    for person_rows in by_person.values():
        prev = None
        for r in sorted(person_rows, key=key):
            out[(r[0], r[1], r[3], r[4], prev[3] if prev else None, prev[4] if prev else None)] += 1
            prev = r
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.integers(1, 6), st.integers(2, 30))
def test_previous_address_matches_brute_force(spark, raw, parts, hot_rows):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, schemas.MOVE_HISTORY).repartition(parts)
    got = history.previous_address(df, hot_rows=hot_rows).select(
        "person_id", "move_in_date", "muni_code", "street_code", "prev_muni_code", "prev_street_code"
    )
    assert Counter(tuple(r) for r in got.collect()) == _brute_prev(rows)
