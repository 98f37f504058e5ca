"""Jobs that write whole stores anew: keyed references, erasure, and the
nightly run from raw tables. All people and names here are made up."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.operators.delivery import open_stores, read_ledger, read_outbox, run_campaign
from cohortflow.operators.rekey import rekey
from cohortflow.params import CampaignParams
from cohortflow.plans import campaign, maintenance
from cohortflow.schemas import LEDGER, RESIDENTS
from cohortflow.session import new_run_dir
from cohortflow.sources.tables import scan_ledger, scan_registrations, scan_residents, scan_templates
from tests.compare import norm, spark_rows

SECRET = "example-key"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _keyed(person: str, secret: str = SECRET) -> str:
    return hmac.new(secret.encode(), person.encode(), hashlib.sha256).hexdigest()


def _people(spark, rows):
    now = dt.datetime(2024, 1, 1)
    full = [{"person_id": i, "given_name": n, "updated_at": now} for i, n in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in RESIDENTS.names) for r in full], RESIDENTS)


def _letters(spark, references):
    now = dt.datetime(2024, 1, 1)
    row = lambda n, ref: {"element_id": f"e{n}", "queue_name": "welcome", "reference": ref, "status": "DONE", "created_at": now, "updated_at": now, "seq": 1}
    return spark.createDataFrame([tuple(row(n, r).get(c) for c in LEDGER.names) for n, r in enumerate(references)], LEDGER)


def test_every_form_of_a_name_leads_to_its_person(spark):
    people = _people(spark, [("0000000001", " Ève"), ("0000000001", "Straße"), ("0000000002", "1Bo"), ("00000000021", "Bo"), ("0000000003", None)])
    plain, apart = "Ève", unicodedata.normalize("NFD", "Ève")
    hers = [" Ève", plain, apart, plain.upper(), apart.upper() + " ", "STRASSE", "Straße "]
    others = [" ÈVE", "ève", "Strasse"]
    shared = "0000000002" + "1Bo"  # also the id 00000000021 with the name Bo
    ledger = _letters(spark, [*(_hash("0000000001" + n) for n in hers + others), _hash(shared), _hash("0000000001Straße")])
    got = {r["element_id"]: (r["reference"], r["rekeyed"]) for r in rekey(ledger, people, SECRET).collect()}
    assert _keyed("0000000001") == "e2ac90bf2e7a209cef2c339065705a4a39a174f3d229cdea42abcf4ca6d3a940"
    for n in [*range(len(hers)), len(hers) + len(others) + 1]:
        assert got[f"e{n}"] == (_keyed("0000000001"), True), n
    for n, name in enumerate(others, len(hers)):
        assert got[f"e{n}"] == (_hash("0000000001" + name), False)
    assert got[f"e{len(hers) + len(others)}"] == (_hash(shared), False)


def test_long_secrets_are_hashed_first(spark):
    people, ledger = _people(spark, [("0000000001", "Bo")]), _letters(spark, [_hash("0000000001Bo")])
    assert rekey(ledger, people, "k" * 100).first()["reference"] == _keyed("0000000001", "k" * 100)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rekeyed_ledger_keeps_every_other_column(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    names = {}
    for person, name in {(r[0], r[1]) for r in scan_residents(spark, tables).select("person_id", "given_name").collect() if r[1] is not None}:
        plain = [unicodedata.normalize(f, name.strip(" ")) for f in ("NFC", "NFD")]
        for form in {name, *(n + e for n in [*plain, *(n.upper() for n in plain)] for e in ("", " "))}:
            names.setdefault(_hash(person + form), set()).add(person)
    at = LEDGER.names.index("reference")
    expected = []
    for row in scan_ledger(spark, tables).select(*LEDGER.names).collect():
        row = [norm(v) for v in row]
        owner = names.get(row[at], set())
        if len(owner) == 1:
            row[at] = _keyed(*owner)
        expected.append((*row, len(owner) == 1))
    assert Counter(spark_rows(maintenance.ledger_rekey(spark, tables).select(*LEDGER.names, "rekeyed"))) == Counter(expected)


def test_a_corrected_name_gets_no_second_letter_from_a_keyed_ledger(spark, data_root):
    tables = f"{data_root}/sf0.01"
    p = CampaignParams(reference_secret=SECRET)
    given = scan_registrations(spark, tables), scan_templates(spark, tables)
    stores = open_stores(spark, new_run_dir(spark, "keyed"))
    due = campaign.weighted_receivers_for(spark, tables, p).where("given_name is not null")
    first = run_campaign(spark, due, *given, stores, p)
    sent = {r["person_id"]: r["reference"] for r in first.send_set.collect()}
    assert sent and all(reference == _keyed(person) for person, reference in sent.items())
    corrected = run_campaign(spark, due.withColumn("given_name", F.concat("given_name", F.lit("e"))), *given, stores, p)
    assert corrected.send_set.isEmpty()


def test_erasing_again_erases_nothing(spark, data_root):
    left = maintenance.write_without_deceased(spark, f"{data_root}/odd")
    again = maintenance.erase_deceased(spark, left).collect()
    assert len(again) == 5 and all(r["rows_erased"] == 0 and r["rows_kept"] > 0 for r in again)


def test_second_nightly_run_sends_nothing(spark, data_root):
    tables = f"{data_root}/sf0.01"
    stores = campaign.campaign_stores(spark, tables, "two_nights")
    first = campaign.nightly_letter_run(spark, tables, stores=stores).where("outcome = 'send'").count()
    messages, rows = read_outbox(spark, stores).count(), read_ledger(spark, stores).count()
    assert messages == first > 0
    assert campaign.nightly_letter_run(spark, tables, stores=stores).where("outcome = 'send'").isEmpty()
    assert (read_outbox(spark, stores).count(), read_ledger(spark, stores).count()) == (messages, rows)
