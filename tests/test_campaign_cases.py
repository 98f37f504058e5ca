"""The campaign's rules one by one: a person per rule, with the outcome worked
out by hand. All people, moves and ledger rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib
import shutil
from collections import Counter
from typing import NamedTuple

import pytest

from cohortflow import schemas
from cohortflow.operators.delivery import read_outbox, run_campaign
from cohortflow.params import OPEN_END
from cohortflow.plans import campaign
from cohortflow.sources.tables import scan_registrations, scan_templates

CITY = "0751"
NOON = dt.datetime(2024, 3, 30, 12)


class Case(NamedTuple):
    """Moves are ``municipality[/street]@month-day`` in 2024; each ends when
    the next begins. ``ledger`` holds (queue, name, last status)."""

    rule: str
    moves: str
    outcomes: tuple[str, ...] = ()
    person: dict = {}
    registered: bool | None = True
    ledger: tuple[tuple[str, str, str], ...] = ()
    all_open: bool = False


CASES = {
    1: Case("plain arrival", "5180@01-01 0751@03-05", ("send",)),
    2: Case("first day of the window", "5180@01-01 0751@03-01", ("already_sent",), ledger=(("welcome", "Søren", "DONE"),)),
    3: Case("last day of the window", "5180@01-01 0751@03-10", ("send",), ledger=(("welcome", "Søren", "IN_PROGRESS"),)),
    4: Case("one day too old", "5180@01-01 0751@02-29"),
    5: Case("one day too new", "5180@01-01 0751@03-11"),
    6: Case(
        "later moves in the city", "5180@01-01 0751@03-05 0751@03-15 0751@03-20", ("already_sent",), registered=False,
        ledger=(("welcome", "Søren", "FAILED"), ("welcome", "Søren", "DONE")),
    ),
    7: Case("domestic arrival", "0101@01-01 0751@03-05"),
    8: Case("no earlier address", "0751@03-05"),
    9: Case("excluded previous street", "5180/9901@01-01 0751@03-05"),
    10: Case("other excluded street", "5180/9902@01-01 0751@03-05"),
    11: Case("unknown previous street", "5180/NULL@01-01 0751@03-05"),
    12: Case("moved away", "5180@01-01 0751@03-05 0101@03-20"),
    13: Case("minor", "5180@01-01 0751@03-05", person={"age": 17}),
    14: Case("just adult", "5180@01-01 0751@03-05", ("not_registered",), {"age": 18}, registered=False),
    15: Case("missing", "5180@01-01 0751@03-05", person={"is_missing": 1}),
    16: Case("dead", "5180@01-01 0751@03-05", person={"death_date": dt.date(2024, 3, 25)}),
    17: Case("domestic origin", "5180@01-01 0751@03-05", person={"origin_code": "DK"}),
    18: Case("unknown origin", "5180@01-01 0751@03-05", person={"origin_code": None}),
    19: Case("left and came back", "0751@01-01 5180@02-01 0751@03-05", ("send",), ledger=(("welcome", "Sören", "DONE"),)),
    20: Case("latest arrival is domestic", "5180@01-01 0751@03-02 0101@03-04 0751@03-08"),
    21: Case("two open addresses", "5180@01-01 0751@03-05 0751@03-20", ("already_sent", "send"), all_open=True),
    22: Case("unlisted code is abroad", "0999@01-01 0751@03-05", ("send",), ledger=(("survey", "Søren", "DONE"),)),
    23: Case("unknown previous municipality", "NULL@01-01 0751@03-05"),
    24: Case("current street is not tested", "5180@01-01 0751/9901@03-05", ("deferred",), registered=None),
    25: Case("no name", "5180@01-01 0751@03-05", ("invalid",), {"given_name": None}),
}


def _id(number: int) -> str:
    return f"{number:010d}"


def _moves(number: int, case: Case) -> list[tuple]:
    parsed = []
    for move in case.moves.split():
        place, day = move.split("@")
        muni, _, street = place.partition("/")
        parsed.append((None if muni == "NULL" else muni, None if street == "NULL" else street or "0001", dt.date.fromisoformat(f"2024-{day}")))
    before = [None, *(muni for muni, _, _ in parsed)]
    arrivals = [day for (muni, _, day), previous in zip(parsed, before, strict=False) if muni == CITY != previous]
    ends = [day for _, _, day in parsed[1:]] + [OPEN_END]
    return [
        (_id(number), day, OPEN_END if case.all_open and muni == CITY else end, muni, street, max(arrivals), dt.datetime.combine(day, dt.time()))
        for (muni, street, day), end in zip(parsed, ends, strict=True)
    ]


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("cases")
    people, registrations, ledger = [], [], []
    for number, case in CASES.items():
        person = {"given_name": "Søren", "is_missing": 0, "death_date": None, "age": 30, "origin_code": "XX"} | case.person
        people.append((_id(number), *person.values(), NOON))
        if case.registered is not None:
            registrations.append((_id(number), "digitalpost", case.registered, NOON))
        for nth, (queue, name, status) in enumerate(case.ledger):
            reference = hashlib.sha256((_id(number) + name).encode()).hexdigest()
            ledger.append((f"element-{number}-{nth}", queue, reference, status, "05-03-2024", None, NOON, NOON, 1))
    moves = [row for number, case in CASES.items() for row in _moves(number, case)]
    for name, rows, schema in (
        ("residents", people, schemas.RESIDENTS),
        ("move_history", moves, schemas.MOVE_HISTORY),
        ("registrations", registrations, schemas.REGISTRATIONS),
        ("ledger", ledger, schemas.LEDGER),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    for name in ("municipalities", "letter_templates"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", folder)
    return str(folder)


def test_each_rule_and_later_runs(spark, tables):
    stores = campaign.campaign_stores(spark, tables, "cases")
    templates = scan_templates(spark, tables)

    def run(p, registrations):
        return run_campaign(spark, campaign.receivers_for(spark, tables, p), registrations, templates, stores, p)

    def sent(result) -> set[int]:
        return {int(r.person_id) for r in result.outcomes.where("outcome = 'send'").collect()}

    first = run(campaign.DEFAULT, scan_registrations(spark, tables))
    found = {number: [] for number in CASES}
    for row in first.outcomes.collect():
        found[int(row.person_id)].append(row.outcome)
    assert {CASES[n].rule: tuple(sorted(o)) for n, o in found.items()} == {case.rule: case.outcomes for case in CASES.values()}
    elements = Counter(r.element_id for r in first.send_set.collect())
    assert len(elements) == 5 and elements["element-3-0"] == 1  # a claimed element is used again

    assert sent(run(campaign.DEFAULT, scan_registrations(spark, tables))) == set()

    # Person 14 registers. The window has passed them on 5 April, not on the 4th.
    answer = spark.createDataFrame([(_id(14), "digitalpost", True, dt.datetime(2024, 4, 2))], schemas.REGISTRATIONS)
    registrations = scan_registrations(spark, tables).unionByName(answer)
    assert sent(run(campaign.DEFAULT.replace(as_of=dt.date(2024, 4, 5)), registrations)) == {5}
    assert sent(run(campaign.DEFAULT.replace(as_of=dt.date(2024, 4, 4)), registrations)) == {14}
    assert read_outbox(spark, stores).count() == 7
