"""The two places where Python runs inside tasks: a caller's document
renderer and the registration lookup client."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from cohortflow.operators.registrations import lookup_registrations


def test_lookup_asks_each_person_once_and_stores_errors_as_unknown(spark):
    people = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "person_id string")

    class Client:
        # A made-up service: person 3 times out, the others answer by parity.
        def is_registered(self, person_id: str, service: str) -> bool:
            if person_id == "3":
                raise TimeoutError("timed out")
            return int(person_id) % 2 == 1

    rows = lookup_registrations(people, "digitalpost", Client, dt.datetime(2024, 3, 31, 8), people_per_task=2).collect()
    assert sorted((r["person_id"], r["is_registered"]) for r in rows) == [("1", True), ("2", False), ("3", None)]
    assert {r["service"] for r in rows} == {"digitalpost"}
