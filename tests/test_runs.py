"""Campaign runs and streams over the sf0.01 tables: a rerun sends nothing,
a stop before DONE is finished without a second message, and streams
restarted from their checkpoints end where one uninterrupted run ends."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortflow.operators.delivery import read_audit, read_ledger, read_outbox, run_campaign
from cohortflow.operators.ledger import ledger_state
from cohortflow.plans import campaign
from cohortflow.sources.tables import scan_registrations, scan_templates, stream_table
from cohortflow.streaming import jobs


def _inputs(spark, tables):
    p = campaign.DEFAULT
    return p, campaign.receivers_for(spark, tables, p), scan_registrations(spark, tables), scan_templates(spark, tables)


def test_second_run_sends_nothing(spark, data_root):
    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_rerun")
    first = run_campaign(spark, receivers, regs, templates, stores, p)
    sends = first.outcomes.where(F.col("outcome") == "send").count()
    assert sends > 0
    second = run_campaign(spark, receivers, regs, templates, stores, p)
    assert second.outcomes.where(F.col("outcome") == "send").count() == 0
    assert read_outbox(spark, stores).count() == sends
    assert read_audit(spark, stores).count() == sends
    assert read_audit(spark, stores).where(F.col("event") != "Sent letter").count() == 0


def test_stop_before_done_is_finished_once(spark, data_root):
    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_crash")
    stopped = run_campaign(spark, receivers, regs, templates, stores, p, stop_before="done")
    stopped_ids = {r["message_uuid"] for r in stopped.send_set.collect()}
    rerun = run_campaign(spark, receivers, regs, templates, stores, p)
    assert {r["message_uuid"] for r in rerun.send_set.collect()} == stopped_ids
    per_message = Counter(r["message_uuid"] for r in read_outbox(spark, stores).collect())
    assert set(per_message) == stopped_ids and set(per_message.values()) == {1}
    done = read_ledger(spark, stores).where(F.col("status") == "DONE").join(rerun.send_set.select("element_id"), "element_id")
    assert done.count() == len(stopped_ids)


def _split_table(src: str, name: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files of consecutive rows."""
    table = pq.read_table(src)
    out = tempfile.mkdtemp(prefix="cohortflow-split-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out, f"part{i}", f"{name}.parquet")
        os.makedirs(os.path.dirname(path))
        pq.write_table(table.slice(i * step, step), path)
        paths.append(os.path.dirname(path))
    return paths


def _restart(spark, data_root, name, run):
    """Run a stream on the first half of the files, then restart it from the
    checkpoint after the rest has landed."""
    parts = _split_table(f"{data_root}/sf0.01/{name}.parquet", name, 4)
    source = tempfile.mkdtemp(prefix="cohortflow-source-")
    work = tempfile.mkdtemp(prefix="cohortflow-stream-")
    for i, part in enumerate(parts):
        os.symlink(os.path.join(part, f"{name}.parquet"), os.path.join(source, f"{i}-{name}.parquet"))
        if i == 1:
            run(spark.readStream.schema(stream_table(spark, source, name).schema).option("maxFilesPerTrigger", 1).parquet(source), work)
    return run(spark.readStream.schema(stream_table(spark, source, name).schema).option("maxFilesPerTrigger", 1).parquet(source), work)


def test_ledger_state_stream_restart_equals_batch(spark, data_root):
    got = _restart(spark, data_root, "ledger", lambda s, w: jobs.ledger_state_stream(spark, s, w))
    ledger = spark.read.parquet(f"{data_root}/sf0.01/ledger.parquet")
    want = ledger_state(ledger, "welcome").unionByName(ledger_state(ledger, "reminder")).unionByName(ledger_state(ledger, "survey"))
    cols = ["queue_name", "element_id", "status", "seq", "updated_at"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in want.select(*cols).collect())


def test_receipt_dedup_restart_keeps_each_receipt_once(spark, data_root):
    got = _restart(spark, data_root, "send_receipts", lambda s, w: jobs.receipt_stream_dedup(spark, s, w))
    receipts = spark.read.parquet(f"{data_root}/sf0.01/send_receipts.parquet")
    assert got.count() == receipts.select("receipt_id").distinct().count() == got.select("receipt_id").distinct().count()


def test_arrival_counts_restart_does_not_double_count(spark, data_root):
    got = _restart(spark, data_root, "move_history", lambda s, w: jobs.streaming_arrival_counts(spark, s, w))
    history = spark.read.parquet(f"{data_root}/sf0.01/move_history.parquet").where(F.col("muni_code") == "0751")
    assert got.agg(F.sum("moves")).first()[0] == history.count()


def test_transport_answers_decide_done_or_failed(spark, data_root):
    import pandas as pd

    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_transport")

    def refuse_odd(batch: pd.DataFrame) -> pd.DataFrame:
        # A made-up channel that refuses every message whose id ends in an odd hex digit.
        accepted = batch["message_uuid"].str[-1].isin(list("02468ace"))
        return pd.DataFrame({"message_uuid": batch["message_uuid"], "accepted": accepted, "error": accepted.map({True: None, False: "refused"})})

    run = run_campaign(spark, receivers, regs, templates, stores, p, transport=refuse_odd)
    ids = [r["message_uuid"] for r in run.send_set.collect()]
    ok = {m for m in ids if m[-1] in "02468ace"}
    ledger = read_ledger(spark, stores).join(run.send_set.select("element_id", "message_uuid"), "element_id")
    done = {r["message_uuid"] for r in ledger.where(F.col("status") == "DONE").collect()}
    failed = {r["message_uuid"] for r in ledger.where((F.col("status") == "FAILED") & (F.col("message") == "refused")).collect()}
    assert done == ok and failed == set(ids) - ok
    assert read_audit(spark, stores).count() == len(ok)
    again = run_campaign(spark, receivers, regs, templates, stores, p, transport=refuse_odd)
    assert {r["message_uuid"] for r in again.send_set.collect()} == set(ids) - ok


def test_ledger_state_compaction_keeps_the_state(spark, data_root):
    work = tempfile.mkdtemp(prefix="cohortflow-compact-")
    parts = _split_table(f"{data_root}/sf0.01/ledger.parquet", "ledger", 3)
    source = tempfile.mkdtemp(prefix="cohortflow-source-")

    def run():
        schema = stream_table(spark, source, "ledger").schema
        return jobs.ledger_state_stream(spark, spark.readStream.schema(schema).parquet(source), work)

    os.symlink(os.path.join(parts[0], "ledger.parquet"), os.path.join(source, "0-ledger.parquet"))
    run()
    jobs.compact_state(spark, work)
    for i in (1, 2):
        os.symlink(os.path.join(parts[i], "ledger.parquet"), os.path.join(source, f"{i}-ledger.parquet"))
    got = run()
    ledger = spark.read.parquet(f"{data_root}/sf0.01/ledger.parquet")
    want = ledger_state(ledger, "welcome").unionByName(ledger_state(ledger, "reminder")).unionByName(ledger_state(ledger, "survey"))
    cols = ["queue_name", "element_id", "status", "seq", "updated_at"]
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == Counter(tuple(r) for r in want.select(*cols).collect())


def test_failed_attempt_is_retried_within_the_run(spark, data_root):
    import pandas as pd

    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_retry")
    marker = os.path.join(tempfile.mkdtemp(prefix="cohortflow-marker-"), "failed-once")

    def flaky(batch: pd.DataFrame) -> pd.DataFrame:
        # A made-up channel that is down for the first call of the run.
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise ConnectionError("channel down")
        return pd.DataFrame({"message_uuid": batch["message_uuid"], "accepted": True, "error": None})

    run = run_campaign(spark, receivers, regs, templates, stores, p, transport=flaky)
    sends = run.send_set.count()
    assert os.path.exists(marker) and sends > 0
    per_message = Counter(r["message_uuid"] for r in read_outbox(spark, stores).collect())
    assert len(per_message) == sends and set(per_message.values()) == {1}
    assert read_ledger(spark, stores).where(F.col("status") == "DONE").join(run.send_set.select("element_id"), "element_id").count() == sends


def test_outbox_round_trip(spark, data_root):
    import base64

    tables = f"{data_root}/sf0.01"
    out = campaign.outbox_messages(spark, tables).collect()
    docs = {r["person_id"]: bytes(r["document"]) for r in campaign.personalised_documents(spark, tables).collect()}
    template = [r for r in scan_templates(spark, tables).collect() if r["queue_name"] == "welcome" and r["language"] == "en"]
    chosen = max((t for t in template if t["valid_from"] <= campaign.DEFAULT.as_of), key=lambda t: (t["valid_from"], t["template_id"]))
    assert len(out) == len(docs) > 0
    assert len({r["message_uuid"] for r in out}) == len(out)
    for r in out:
        assert base64.b64decode(r["content"], validate=True) == docs[r["recipient_id"]]
        assert "\n" not in r["content"]
        assert r["filename"] == chosen["filename"].rsplit("/", 1)[-1]
        assert (r["label"], r["sender_id"], r["sender_id_type"], r["sender_label"]) == (chosen["label"], *chosen["sender"])
        assert r["action_labels"] == [a["label"] for a in chosen["actions"]]
        assert r["action_codes"] == [a["action_code"] for a in chosen["actions"]]
        assert r["action_urls"] == [a["url"] for a in chosen["actions"]]
        assert (r["message_type"], r["recipient_id_type"], r["language"]) == ("DIGITALPOST", "CPR", "en")
        assert r["created_at"].isoformat() == "2024-03-31T08:00:00"


def test_transport_after_a_stop_before_done_hands_each_message_over_once(spark, data_root):
    import pandas as pd

    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_transport_stop")
    calls = tempfile.mkdtemp(prefix="cohortflow-calls-")

    def record(batch: pd.DataFrame) -> pd.DataFrame:
        # A made-up channel that accepts everything and notes each hand-over.
        for m in batch["message_uuid"]:
            with open(os.path.join(calls, m), "a") as f:
                f.write("x")
        return pd.DataFrame({"message_uuid": batch["message_uuid"], "accepted": True, "error": None})

    stopped = run_campaign(spark, receivers, regs, templates, stores, p, stop_before="done", transport=record)
    ids = {r["message_uuid"] for r in stopped.send_set.collect()}
    assert os.listdir(calls) == []
    rerun = run_campaign(spark, receivers, regs, templates, stores, p, transport=record)
    assert {r["message_uuid"] for r in rerun.send_set.collect()} == ids
    assert {m: open(os.path.join(calls, m)).read() for m in os.listdir(calls)} == {m: "x" for m in ids}
    done = read_ledger(spark, stores).where(F.col("status") == "DONE").join(rerun.send_set.select("element_id"), "element_id")
    assert done.count() == len(ids)
    third = run_campaign(spark, receivers, regs, templates, stores, p, transport=record)
    assert third.send_set.count() == 0


def test_stream_reads_a_table_stored_as_part_files(spark, data_root):
    folder = tempfile.mkdtemp(prefix="cohortflow-parts-")
    spark.read.parquet(f"{data_root}/sf0.01/send_receipts.parquet").repartition(3).write.parquet(f"{folder}/send_receipts.parquet")
    got = jobs.receipt_stream_dedup(spark, stream_table(spark, folder, "send_receipts"), tempfile.mkdtemp(prefix="cohortflow-stream-"))
    assert got.count() == spark.read.parquet(f"{data_root}/sf0.01/send_receipts.parquet").select("receipt_id").distinct().count()


def test_rerun_writes_the_audit_events_of_a_run_stopped_before_them(spark, data_root):
    from cohortflow.operators.delivery import read_audit, run_campaign
    from cohortflow.plans import campaign
    from cohortflow.sources.tables import scan_registrations, scan_templates

    tables, p = f"{data_root}/sf0.01", campaign.DEFAULT
    stores = campaign.campaign_stores(spark, tables, "audit_test")
    given = campaign.receivers_for(spark, tables, p), scan_registrations(spark, tables), scan_templates(spark, tables), stores, p
    sent = run_campaign(spark, *given, stop_before="audit").send_set.count()
    assert sent and read_audit(spark, stores).count() == 0
    run_campaign(spark, *given)
    run_campaign(spark, *given)
    assert read_audit(spark, stores).count() == sent


def test_resend_rules(spark):
    """People, answers and ledger rows made up for the test."""
    import datetime as dt

    from pyspark.sql import functions as F

    from cohortflow.functions.scalars import hash_reference
    from cohortflow.operators.resend import judge_elements
    from cohortflow.params import CampaignParams
    from cohortflow.schemas import LEDGER, REGISTRATIONS, SEND_RECEIPTS

    at = dt.datetime(2024, 3, 1)
    names = ["sent", "unknown", "off", "open", "twice", "accepted"]
    people = spark.createDataFrame([(n, n, 0, None) for n in names if n != "unknown"], "person_id string, given_name string, is_missing int, death_date date")
    keys = {r.n: r.r for r in spark.createDataFrame([(n,) for n in names], "n string").select("n", hash_reference("n", "n").alias("r")).collect()}
    elements = spark.createDataFrame([(f"{n}-{k}", keys[n], at + dt.timedelta(days=k)) for n in names for k in ((0, 1) if n == "twice" else (0,))], "element_id string, reference string, created_at timestamp")
    ledger = spark.createDataFrame([("old", "welcome", keys["sent"], "DONE", None, None, at, at, 1), ("got", "welcome", keys["accepted"], "FAILED", None, None, at, at, 1)], LEDGER)
    receipts = spark.createDataFrame([(1, "got", "m", 1, "ACCEPTED", None, None, at)], SEND_RECEIPTS)
    answers = spark.createDataFrame([("off", "digitalpost", False, at), ("twice", "digitalpost", True, at), ("sent", "digitalpost", True, at)], REGISTRATIONS)
    judged = judge_elements(elements, ledger, receipts, people, answers, CampaignParams())
    assert {r.element_id: r.outcome for r in judged.collect()} == {
        "sent-0": "already_sent", "unknown-0": "no_recipient", "off-0": "not_registered", "open-0": "deferred",
        "twice-0": "send", "twice-1": "already_sent", "accepted-0": "already_sent",
    }


def test_drained_and_retried_elements_end_on_done_or_a_reason(spark, data_root):
    from cohortflow.operators.ledger import current_rows
    from cohortflow.plans import maintenance
    from cohortflow.schemas import LEDGER
    from cohortflow.session import child_folders, work_root

    tables = f"{data_root}/sf0.01"
    for query, column in ((maintenance.queue_drain_run, "claim_seq"), (maintenance.delivery_retry_run, "attempt")):
        name = query.__name__
        root = f"{work_root(spark)}/cohortflow/{name}"
        before = set(child_folders(spark, root, ""))
        taken = {r.element_id: r for r in query(spark, tables).collect()}
        assert taken and all(r[column] > 1 for r in taken.values())
        new = [f for f in child_folders(spark, root, "") if f not in before and child_folders(spark, f"{root}/{f}", "ledger")]
        written = spark.read.parquet(f"{root}/{new[0]}/ledger").where("step <> 'receipts'").select(*LEDGER.names)
        last = {r.element_id: (r.status, r.message) for r in current_rows(written, ["element_id"]).collect()}
        assert all(status == "DONE" or (status == "FAILED" and message) for status, message in last.values())
        sends = {e for e, r in taken.items() if "outcome" not in r or r.outcome == "send"}
        assert set(last) == sends


def test_a_refused_letter_is_handed_over_again_until_it_arrives(spark, data_root):
    """On the stores of a first run: one new hand-over for each attempt, three
    at most, none after a business error, and nothing once all have ended."""
    import pandas as pd

    from cohortflow.operators.delivery import read_handovers
    from cohortflow.plans import maintenance

    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_attempts")

    def channel(kinds):
        # A made-up channel that refuses some messages for a stated kind of reason.
        def answer(batch: pd.DataFrame) -> pd.DataFrame:
            kind = batch["message_uuid"].map(lambda m: kinds.get(m, "accepted"))
            refused = kind != "accepted"
            return pd.DataFrame({"message_uuid": batch["message_uuid"], "accepted": ~refused, "error": kind.where(refused, None), "error_kind": kind.where(refused, None)})

        return answer

    planned = run_campaign(spark, receivers, regs, templates, stores, p, stop_before="outbox").send_set
    sent = {r.message_uuid: r.element_id for r in planned.collect()}
    once, twice, final = (sorted(sent)[i::4] for i in range(3))
    assert final
    passing = dict.fromkeys([*once, *twice], "technical")
    run_campaign(spark, receivers, regs, templates, stores, p, transport=channel(passing | dict.fromkeys(final, "business")))

    def retry(kinds):
        before = {r.run_id for r in read_handovers(spark, stores).select("run_id").distinct().collect()}
        rows = maintenance.delivery_retry_run(spark, tables, p, stores=stores, transport=channel(kinds)).collect()
        handed = Counter((r.message_uuid, r.attempt) for r in read_handovers(spark, stores).collect() if r.run_id not in before and r.message_uuid in sent)
        return {r.element_id: (r.attempt, r.outcome) for r in rows if r.outcome == "send" and r.element_id in sent.values()}, handed

    still = dict.fromkeys(twice, "technical")
    assert retry(still) == ({sent[m]: (2, "send") for m in [*once, *twice]}, {(m, 2): 1 for m in [*once, *twice]})
    assert retry(still) == ({sent[m]: (3, "send") for m in twice}, {(m, 3): 1 for m in twice})
    assert retry({}) == ({}, {})
    written = Counter((r.message_uuid, r.attempt) for r in spark.read.parquet(stores.outbox_dir).collect() if r.message_uuid in sent)
    assert written == Counter([*[(m, 1) for m in sent], *[(m, 2) for m in [*once, *twice]], *[(m, 3) for m in twice]])
    done = {r.element_id for r in read_ledger(spark, stores).where("status = 'DONE'").collect()}
    assert {m for m, e in sent.items() if e in done} == set(sent) - {*twice, *final}


def test_a_run_asks_the_channel_only_about_people_it_may_help(spark, data_root):
    from cohortflow.operators.registrations import lookup_registrations

    tables = f"{data_root}/sf0.01"
    p, receivers, regs, templates = _inputs(spark, tables)
    stores = campaign.campaign_stores(spark, tables, "test_channel")
    calls = tempfile.mkdtemp(prefix="cohortflow-calls-")

    def ask(reply):
        class Service:
            # A made-up service that notes who it is asked about.
            def is_registered(self, person_id, service):
                with open(os.path.join(calls, person_id), "a") as f:
                    f.write("x")
                return reply(person_id)

        return lambda people: lookup_registrations(people, p.service, Service, p.run_ts, people_per_task=3)

    def says(person_id):
        if person_id[-1] in "01":
            raise TimeoutError("made up for the test")
        return person_id[-1] in "23456"

    worklist = {r.person_id for r in campaign.lookup_worklist(spark, tables).collect()}
    known = {(r.person_id, r.given_name, r.arrival_date): r.outcome for r in campaign.classified_receivers(spark, tables).collect()}
    first = run_campaign(spark, receivers, regs, templates, stores, p, channel=ask(says))
    assert {name: open(os.path.join(calls, name)).read() for name in os.listdir(calls)} == dict.fromkeys(worklist, "x")
    assert {r.person_id: r.is_registered for r in first.answers.collect()} == {i: None if i[-1] in "01" else i[-1] in "23456" for i in worklist}
    want = {"0": "deferred", "1": "deferred", "7": "not_registered", "8": "not_registered", "9": "not_registered"}
    for r in first.outcomes.collect():
        before = known[r.person_id, r.given_name, r.arrival_date]
        if before in ("deferred", "not_registered"):
            assert r.outcome in (want.get(r.person_id[-1], "send"), "already_sent")
    assert {r.recipient_id for r in read_outbox(spark, stores).collect()} >= {i for i in worklist if i[-1] in "23456"}

    second = run_campaign(spark, receivers, regs, templates, stores, p, channel=ask(lambda person_id: True))
    assert {r.person_id for r in second.answers.collect()} == {i for i in worklist if i[-1] not in "23456"}
    plain = run_campaign(spark, receivers, regs, templates, stores, p)
    assert plain.send_set.count() == 0


def test_days_are_delivered_one_by_one_and_equal_the_replay(spark, data_root):
    """Who is sent what on which day, with a stop after the second day."""
    import datetime as dt

    from cohortflow.operators.delivery import carry_sends
    from cohortflow.session import new_run_dir
    from cohortflow.streaming.delivery import incremental_delivery

    tables, p = f"{data_root}/sf0.01", campaign.DEFAULT
    period = dt.date(2024, 3, 10), dt.date(2024, 3, 13)
    weighted = carry_sends(campaign._period_weighted(spark, tables, p, period)).where("outcome = 'send'")
    want = Counter((r.reference, r.person_id, r.given_name, r.arrival_date, r.as_of) for r in weighted.collect())
    assert len({day for *_, day in want}) > 1
    work = new_run_dir(spark, "test_days")
    receivers = campaign.cohort_backfill(spark, tables, p, period, f"{work}/receivers")
    stores = campaign.campaign_stores(spark, tables, "test_days")
    given = scan_registrations(spark, tables), scan_templates(spark, tables), stores, p, f"{work}/checkpoint"
    first = incremental_delivery(spark, receivers, (period[0], dt.date(2024, 3, 11)), *given).collect()
    assert Counter(map(tuple, first)) == Counter({k: n for k, n in want.items() if k[-1] < dt.date(2024, 3, 12)})
    rows = incremental_delivery(spark, receivers, period, *given).collect()
    assert Counter(map(tuple, rows)) == want
    batches = [f for f in os.listdir(f"{stores.root}/runs".removeprefix("file:")) if f.startswith("batch-")]
    assert len(batches) == len({r.as_of for r in receivers.select("as_of").distinct().collect()})
    assert read_outbox(spark, stores).count() == len(rows)
