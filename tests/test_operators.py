"""Operators on small tables built here, including odd rows: NULLs, exact
repeats, same-day moves and one person holding most of the rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions.scalars import base64_text, base_name, format_arrival, hash_reference
from cohortflow.operators import history
from cohortflow.operators.delivery import classify
from cohortflow.operators.ordered import ordered_scan
from cohortflow.operators.sizing import expand_copies
from cohortflow.params import CampaignParams

D = dt.date


def _history(spark):
    rows = []
    # A placeholder person with many rows: repeats, same-day moves, NULL codes.
    for i in range(400):
        day = D(2000, 1, 1) + dt.timedelta(days=i // 3)
        muni = [None, "0751", "5100", "0101"][i % 4]
        street = [None, "9901", "0001"][i % 3]
        rows.append(("0000000000", day, D(9999, 12, 31), muni, street, None, dt.datetime(2001, 1, 1)))
        if i % 7 == 0:
            rows.append(rows[-1])
    for p in range(30):
        pid = f"{p + 1:010d}"
        rows.append((pid, D(2010, 1, 1), D(2020, 1, 1), "5100", "0002", D(2020, 1, 1), dt.datetime(2010, 1, 2)))
        rows.append((pid, D(2020, 1, 1), D(9999, 12, 31), "0751", None if p % 5 == 0 else "0003", D(2020, 1, 1), dt.datetime(2020, 1, 5)))
        rows.append((pid, D(2020, 1, 1), D(9999, 12, 31), "0751", "0004", D(2020, 1, 1), dt.datetime(2020, 1, 5)))
    return spark.createDataFrame(rows, schemas.MOVE_HISTORY)


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_previous_address_hot_key_split_equals_plain_window(spark):
    h = _history(spark)
    cols = ["person_id", "move_in_date", "muni_code", "street_code", "prev_muni_code", "prev_street_code", "has_prev"]
    split = history.previous_address(h, hot_rows=40)
    plain = history.previous_address(h, hot_rows=10**9)
    assert _rows(split, cols) == _rows(plain, cols)


def test_residence_spells_hot_key_split_equals_plain_window(spark):
    h = _history(spark)
    cols = ["person_id", "spell_no", "muni_code", "spell_start", "spell_end", "moves"]
    assert _rows(history.residence_spells(h, hot_rows=25), cols) == _rows(history.residence_spells(h, hot_rows=10**9), cols)


def test_run_numbers_continue_across_range_parts(spark):
    df = spark.createDataFrame([("k", i, "a" if (i // 10) % 2 == 0 else "b") for i in range(200)], "k string, o int, v string")
    runs = ordered_scan(df, "k", ["o"], ["v"], change=lambda c, p: c["v"] != p["v"], run_col="run", hot_rows=15)
    got = {r["o"]: r["run"] for r in runs.collect()}
    assert [got[i] for i in range(0, 200, 10)] == list(range(1, 21))


def test_expand_copies_splits_large_groups(spark):
    df = spark.createDataFrame([("a", 3), ("b", 25)], "k string, n long")
    out = expand_copies(df, "n", chunk=7)
    assert Counter(r["k"] for r in out.collect()) == {"a": 3, "b": 25}
    assert sorted(r["_copy"] for r in out.where("k = 'b'").collect()) == list(range(1, 26))


def test_scalars(spark):
    row = spark.createDataFrame([("0000000001", "Søren", bytes(range(200)), "a/b/c.pdf", D(2024, 3, 5))], "p string, n string, c binary, f string, d date").select(
        hash_reference("p", "n").alias("h"),
        hash_reference(F.col("p"), F.lit(None).cast("string")).alias("h_null"),
        base64_text("c").alias("b64"),
        base_name("f").alias("base"),
        base_name(F.lit("plain.pdf")).alias("plain"),
        format_arrival("d").alias("day"),
    ).first()
    assert row["h"] == "bef048c84d52169693a883f7c3d86876fb6b2c325e0a157dc2f1145f44163c5c"
    assert row["h_null"] is None
    assert len(row["b64"]) == 268 and "\n" not in row["b64"] and "\r" not in row["b64"]
    assert (row["base"], row["plain"], row["day"]) == ("c.pdf", "plain.pdf", "05-03-2024")


def test_classify_outcomes_with_copies_and_odd_rows(spark):
    p = CampaignParams()
    as_of = p.as_of
    receivers = spark.createDataFrame(
        [
            (as_of, "0000000001", "Ann", D(2024, 3, 2)),
            (as_of, "0000000001", "Ann", D(2024, 3, 2)),
            (as_of, "0000000001", "Ann", D(2024, 3, 4)),
            (as_of, "0000000002", None, D(2024, 3, 2)),
            (as_of, "0000000003", "Bo", D(2024, 3, 2)),
            (as_of, "0000000004", "Cy", D(2024, 3, 2)),
            (as_of, "0000000005", "Di", D(2024, 3, 2)),
        ],
        "as_of date, person_id string, given_name string, arrival_date date",
    )
    sent_ref = spark.createDataFrame([("0000000003", "Bo")], "p string, n string").select(hash_reference("p", "n")).first()[0]
    ledger = spark.createDataFrame(
        [("e1", "welcome", sent_ref, "DONE", None, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 3)], schemas.LEDGER
    )
    regs = spark.createDataFrame(
        [
            ("0000000001", "digitalpost", True, dt.datetime(2024, 3, 31, 23, 0)),
            ("0000000004", "digitalpost", False, dt.datetime(2024, 3, 1)),
            ("0000000005", "digitalpost", True, dt.datetime(2024, 4, 1, 0, 0)),
        ],
        schemas.REGISTRATIONS,
    )
    weighted = classify(receivers, ledger, regs, p, as_of, as_of)
    got = Counter()
    for r in weighted.collect():
        got[(r["person_id"], r["arrival_date"], r["outcome"])] += r["n"]
    assert got == Counter(
        {
            ("0000000001", D(2024, 3, 4), "send"): 1,
            ("0000000001", D(2024, 3, 2), "already_sent"): 2,
            ("0000000002", D(2024, 3, 2), "invalid"): 1,
            ("0000000003", D(2024, 3, 2), "already_sent"): 1,
            ("0000000004", D(2024, 3, 2), "not_registered"): 1,
            ("0000000005", D(2024, 3, 2), "deferred"): 1,
        }
    )


def test_separate_rules_agree_with_classification(spark, data_root):
    from cohortflow.operators import suppression as sup
    from cohortflow.plans import campaign
    from cohortflow.sources.tables import scan_ledger, scan_registrations

    tables = f"{data_root}/sf0.01"
    p = CampaignParams()
    receivers = sup.with_reference(campaign.receivers_for(spark, tables, p)).where(F.col("reference").isNotNull())
    kept = sup.first_per_reference(sup.keep_registered(sup.suppress_sent(receivers, scan_ledger(spark, tables)), scan_registrations(spark, tables), p.as_of))
    sends = campaign.classified_receivers(spark, tables, p).where(F.col("outcome") == "send")
    assert sorted(r["reference"] for r in kept.collect()) == sorted(r["reference"] for r in sends.collect())


def test_cohort_queries_with_hot_key_split_equal_plain(spark, data_root):
    from cohortflow.operators import cohort
    from cohortflow.sources.tables import scan_move_history, scan_municipalities, scan_residents

    tables = f"{data_root}/sf0.01"
    res, hist, mun = scan_residents(spark, tables), scan_move_history(spark, tables), scan_municipalities(spark, tables)
    p = CampaignParams()
    cols = ["person_id", "given_name", "arrival_date"]
    assert _rows(cohort.letter_receivers(res, hist, mun, p, hot_rows=200), cols) == _rows(cohort.letter_receivers(res, hist, mun, p), cols)
    start, end = D(2024, 3, 1), D(2024, 4, 30)
    cols = ["as_of", "person_id", "arrival_date", "reason", "n"]
    split = cohort.exclusion_reasons(res, hist, mun, p, start, end, hot_rows=200)
    assert _rows(split, cols) == _rows(cohort.exclusion_reasons(res, hist, mun, p, start, end), cols)
    counts = Counter(r["person_id"] for r in hist.select("person_id").collect())
    assert max(counts.values()) > 200


def test_reference_collisions_find_ids_running_into_names(spark):
    from cohortflow.operators.residents import reference_collisions

    rows = [
        ("0000000001", "Ann", None, None, None, None, dt.datetime(2024, 1, 1)),
        ("000000000", "1Ann", None, None, None, None, dt.datetime(2024, 1, 1)),
        ("0000000001", "Ann", None, None, None, None, dt.datetime(2024, 2, 1)),
        ("0000000002", "Bo", None, None, None, None, dt.datetime(2024, 1, 1)),
        ("0000000003", None, None, None, None, None, dt.datetime(2024, 1, 1)),
    ]
    out = reference_collisions(spark.createDataFrame(rows, schemas.RESIDENTS)).collect()
    assert [(r["pairs"], r["persons"]) for r in out] == [(2, 2)]
    assert out[0]["reference"] == spark.createDataFrame([("0000000001Ann",)], "s string").select(F.sha2("s", 256)).first()[0]


def test_history_merge_generations_equal_one_pass(spark, data_root):
    import tempfile

    from cohortflow.operators import maintenance as mt
    from cohortflow.sources.tables import scan_move_history

    history = scan_move_history(spark, f"{data_root}/sf0.01")
    table = tempfile.mkdtemp(prefix="cohortflow-history-") + "/history"
    cuts = [dt.datetime(2010, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2024, 3, 1)]
    mt.write_history(history.where(F.col("recorded_at") < F.lit(cuts[0])), table)
    for lo, hi in zip(cuts, cuts[1:] + [dt.datetime(2100, 1, 1)]):
        mt.merge_history(spark, history.where((F.col("recorded_at") >= F.lit(lo)) & (F.col("recorded_at") < F.lit(hi))), table)
    assert mt.history_generations(spark, table) == [0, 1, 2, 3]
    merged = mt.read_history(spark, table).select(*mt.MERGED_COLUMNS)
    one_pass = mt.derive_intervals(mt.latest_per_move(history), hot_rows=100)
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in one_pass.select(*mt.MERGED_COLUMNS).collect())


def test_classification_same_for_counted_and_listed_rows(spark, data_root):
    from cohortflow.operators.delivery import expand_outcomes
    from cohortflow.plans import campaign
    from cohortflow.sources.tables import scan_ledger, scan_registrations

    tables = f"{data_root}/odd"
    p = CampaignParams()
    ledger, regs = scan_ledger(spark, tables), scan_registrations(spark, tables)
    start, end = D(2024, 3, 1), D(2024, 4, 30)
    weighted = campaign.weighted_backfill_rows(spark, tables, p)
    listed = campaign.backfill_rows(spark, tables, p).repartition(3)
    cols = ["as_of", "person_id", "given_name", "arrival_date", "reference", "outcome"]
    a = expand_outcomes(classify(weighted, ledger, regs, p, start, end)).select(*cols)
    b = expand_outcomes(classify(listed, ledger, regs, p, start, end)).select(*cols)
    assert _rows(a, cols) == _rows(b, cols)
    assert a.count() == listed.count() == weighted.agg(F.sum("n")).first()[0]


def test_split_keys_keep_lag_and_runs(spark):
    df = spark.createDataFrame([("k", i, "a" if (i // 7) % 2 == 0 else "b") for i in range(300)], "k string, o int, v string")

    def scan(hot_rows):
        out = ordered_scan(df, "k", ["o"], ["v"], change=lambda c, p: c["v"] != p["v"], run_col="run", hot_rows=hot_rows)
        return sorted((r["o"], r["prev_v"], r["run"]) for r in out.collect())

    assert scan(1) == scan(10**9)


def test_large_key_split_equals_plain_window(spark):
    """One key with 400,000 rows: predecessor and run number of every row."""
    rows = spark.range(400_000).selectExpr("'k' k", "cast(id * 7919 % 400000 div 50 as int) o", "cast(id * 7919 % 400000 % 50 as int) t", "cast(id * 31 % 5 as int) v")

    def scan(hot_rows, descending):
        return ordered_scan(rows, "k", ["o", "t"], ["v"], change=lambda c, p: c["v"] != p["v"], run_col="run", hot_rows=hot_rows, descending=descending)

    for descending in (False, True):
        split, plain = scan(100_000, descending), scan(10**9, descending).withColumn("run", F.col("run").cast("long"))
        assert split.count() == 400_000
        assert split.select(*plain.columns).exceptAll(plain).isEmpty()


def test_merge_writes_only_changed_people_and_survives_a_failed_one(spark, tmp_path):
    from cohortflow.operators import maintenance as mt

    columns = "person_id string, move_in_date date, muni_code string, street_code string, recorded_at timestamp"
    at = dt.datetime(2024, 1, 1)
    base = spark.createDataFrame([(p, D(2020, 1, d), "0751", "0001", at) for p in ("1", "2", "3") for d in (1, 5)], columns)
    table = str(tmp_path / "history")
    mt.write_history(base, table)
    (tmp_path / "history" / "gen=000001").mkdir()  # a merge that stopped halfway
    changes = spark.createDataFrame([("2", D(2020, 1, 3), "0101", None, at)], columns)
    assert mt.merge_history(spark, changes, table) == 2
    written = spark.read.parquet(f"{table}/gen=000002")
    assert {r.person_id for r in written.collect()} == {"2"}
    merged = sorted((r.person_id, r.move_in_date.day, r.move_out_date) for r in mt.read_history(spark, table).collect())
    end = D(9999, 12, 31)
    assert merged == [("1", 1, D(2020, 1, 5)), ("1", 5, end), ("2", 1, D(2020, 1, 3)), ("2", 3, D(2020, 1, 5)), ("2", 5, end), ("3", 1, D(2020, 1, 5)), ("3", 5, end)]


def test_delivered_element_ends_on_a_done_row(spark):
    """Receipts and ledger rows made up for the test: element a was DONE
    before its failed attempts were recorded, b timed out and was accepted."""
    from cohortflow.operators import maintenance as mt
    from cohortflow.operators.receipts import retry_decisions
    from cohortflow.schemas import LEDGER, SEND_RECEIPTS

    at = dt.datetime(2024, 3, 1)
    ledger = spark.createDataFrame(
        [("a", "welcome", "r", "IN_PROGRESS", None, None, at, at, 1), ("a", "welcome", "r", "DONE", None, None, at, at, 2), ("a", "welcome", "r", "DONE", None, None, at, at, 2), ("b", "welcome", "s", "IN_PROGRESS", None, None, at, at, 1)], LEDGER
    )
    receipts = spark.createDataFrame(
        [(1, "a", "m", 1, "TIMEOUT", "technical", "late", at), (2, "b", "n", 1, "TIMEOUT", "technical", "late", at), (3, "b", "n", 2, "ACCEPTED", None, None, at)], SEND_RECEIPTS
    )
    rows = mt.receipt_ledger_rows(receipts, ledger, retry_decisions(receipts, 3), at).collect()
    assert sorted((r.element_id, r.seq, r.status) for r in rows) == [("a", 3, "FAILED"), ("a", 4, "DONE"), ("b", 2, "FAILED"), ("b", 3, "DONE")]


def test_ids_with_a_line_break_are_quarantined(spark):
    from cohortflow.operators.quality import move_history_rules, residents_rules, tag_rejects

    people = spark.createDataFrame([("0123456789\n", 0, 30), ("0123456789", 0, 30)], "person_id string, is_missing int, age int")
    assert {r.person_id: r.reason for r in tag_rejects(people, residents_rules()).collect()} == {"0123456789\n": "bad_person_id", "0123456789": None}
    moves = spark.createDataFrame([("0123456789", D(2020, 1, 1), D(2020, 1, 2), "0751\n", None)], "person_id string, move_in_date date, move_out_date date, muni_code string, street_code string")
    assert tag_rejects(moves, move_history_rules()).first().reason == "bad_muni_code"
