"""Send-once delivery: classify receivers, claim ledger elements, write the
outbox, record status and audit events.

Classification works on *distinct* receiver rows with a copy count, so a
person who appears thousands of times (repeated history rows) is one row in
every join and aggregate; the copies are expanded only at the very end, and
reports sum the counts instead.

The order of a run's writes is what makes it safe to stop at any point:

1. the cohort, the outcomes and the send set are written to the run's
   folder and read back, so later steps never re-evaluate a plan over the
   ledger they are appending to (and joins with the large ledger, outbox
   and registrations first narrow them to the stored keys);
2. NEW (for new elements) and IN_PROGRESS rows are appended to the ledger;
3. messages are appended to the outbox, skipping message ids already there;
4. DONE rows are appended;
5. audit events are appended.

With a channel to ask, a run first asks it about everyone whose answer stands
between them and a letter, stores the answers, timeouts included, and judges
these people by them. Later runs know the stored answers too.

Every write goes to a folder of its own (run, step), so repeating a step
rewrites the same rows instead of adding copies, and the message id depends
only on the element, so a rerun after a stop before DONE finds its message
already in the outbox. A letter that was handed over and failed keeps its
message id and gets a new attempt number, under which it is written and handed
over again. An external transport is at-least-once unless it also deduplicates
on the message id and attempt.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.scalars import element_id_for, format_arrival, letter_reference, message_uuid_for, utc_timestamp
from cohortflow.operators.ledger import LEDGER_COLUMNS, oldest_elements, sent_references
from cohortflow.operators.messages import compose_messages, render_documents, Renderer
from cohortflow.operators.registrations import answers_on
from cohortflow.operators.sizing import expand_copies, only_keys
from cohortflow.params import DONE, FAILED, IN_PROGRESS, NEW, OUTCOMES, CampaignParams
from cohortflow.schemas import AUDIT_EVENTS, HANDOVERS, LEDGER, OUTBOX, REGISTRATIONS, SEND_RECEIPTS
from cohortflow.session import child_folders, empty_table, is_complete, path_exists

#: Audit event text written for every letter sent.
SENT_EVENT = "Sent letter"

#: Takes messages and answers each with message_uuid, accepted, error and,
#: if it likes, error_kind: ``business`` errors are final, others may pass.
Transport = Callable[["pd.DataFrame"], "pd.DataFrame"]

#: Takes people (person_id) and returns one registrations row for each.
Channel = Callable[[DataFrame], DataFrame]


# --------------------------------------------------------------------------
# Classification


def classify(
    receivers: DataFrame, ledger: DataFrame, registrations: DataFrame, p: CampaignParams, start: dt.date, end: dt.date
) -> DataFrame:
    """Weighted outcomes of receiver rows tagged with their run day.

    ``receivers`` has as_of, person_id, given_name, arrival_date (days in
    ``[start, end]``) and optionally ``n``, the number of rows each stands
    for (1 when absent). The result has one row per distinct receiver row and
    outcome, with ``n`` = how many of the input rows get that outcome:
    as_of, person_id, given_name, arrival_date, reference, outcome, n.

    Rules, first match wins: ``invalid`` (no reference), ``already_sent``
    (a DONE row of the queue carries the reference, or another row of the
    same day and reference goes on: the one with the latest arrival date,
    and of its copies only the first), ``not_registered``, ``deferred``
    (answer unknown on that day), ``send``.
    """
    keys = ["as_of", "person_id", "given_name", "arrival_date"]
    copies = F.sum("n") if "n" in receivers.columns else F.count(F.lit(1))
    rows = (
        receivers.groupBy(*keys)
        .agg(copies.cast("long").alias("_copies"))
        .withColumn("reference", letter_reference(p.reference_secret))
    )
    sent = sent_references(ledger, p.queue_name).withColumn("_sent", F.lit(True))
    rows = rows.join(sent, "reference", "left").withColumn("_sent", F.coalesce("_sent", F.lit(False)))
    live = rows.where(F.col("reference").isNotNull() & ~F.col("_sent"))
    winners = live.groupBy("as_of", "reference").agg(
        F.max(F.struct("arrival_date", "person_id", "given_name")).alias("_w")
    ).select("as_of", "reference", F.lit(True).alias("_winner"), F.col("_w.person_id").alias("_wp"), F.col("_w.given_name").alias("_wg"), F.col("_w.arrival_date").alias("_wa"))
    rows = rows.join(winners, ["as_of", "reference"], "left")
    is_winner = (
        F.coalesce(F.col("_winner"), F.lit(False))
        & F.col("person_id").eqNullSafe(F.col("_wp"))
        & F.col("given_name").eqNullSafe(F.col("_wg"))
        & (F.col("arrival_date") == F.col("_wa"))
    )
    rows = rows.withColumn("_is_winner", is_winner)
    answered = answers_on(rows.select("person_id", "as_of").distinct(), registrations, p.service, start, end)
    rows = rows.join(answered, ["person_id", "as_of"], "left")
    answer_outcome = (
        F.when(F.col("is_registered") == F.lit(False), "not_registered").when(F.col("is_registered").isNull(), "deferred").otherwise("send")
    )
    first = (
        F.when(F.col("reference").isNull(), "invalid")
        .when(F.col("_sent") | ~F.col("_is_winner"), "already_sent")
        .otherwise(answer_outcome)
    )
    base = ["as_of", "person_id", "given_name", "arrival_date", "reference"]
    head = rows.select(*base, first.alias("outcome"), F.when(F.col("_is_winner") & (first != "already_sent"), F.lit(1)).otherwise(F.col("_copies")).alias("n"))
    rest = rows.where(F.col("_is_winner") & (first != "already_sent") & (F.col("_copies") > 1)).select(
        *base, F.lit("already_sent").alias("outcome"), (F.col("_copies") - 1).alias("n")
    )
    return head.unionByName(rest)


def carry_sends(weighted: DataFrame) -> DataFrame:
    """Replay consecutive days: once a reference is sent, every later day's
    rows of it become ``already_sent``.

    Only the first day a reference would be sent is a real send: before
    it the reference has no carried send, so each day's own classification
    holds; after it, the carried DONE row decides."""
    first = (
        weighted.where(F.col("outcome") == "send").groupBy("reference").agg(F.min("as_of").alias("_first_send"))
    )
    out = weighted.join(first, "reference", "left")
    outcome = F.when(F.col("as_of") > F.col("_first_send"), F.lit("already_sent")).otherwise(F.col("outcome"))
    return out.withColumn("outcome", outcome).drop("_first_send")


def expand_outcomes(weighted: DataFrame) -> DataFrame:
    """One row per receiver row: expand the weighted outcomes."""
    return expand_copies(weighted, "n").drop("n", "_copy")


def outcome_counts(weighted: DataFrame, by: list[str]) -> DataFrame:
    """Rows per ``by`` and outcome, from weighted outcomes."""
    return weighted.groupBy(*by, "outcome").agg(F.sum("n").cast("long").alias("receivers"))


def pivot_outcomes(counts: DataFrame, by: list[str]) -> DataFrame:
    """One column per outcome (zero when absent)."""
    wide = counts.groupBy(*by).pivot("outcome", list(OUTCOMES)).agg(F.first("receivers"))
    for o in OUTCOMES:
        wide = wide.withColumn(o, F.coalesce(F.col(o), F.lit(0)).cast("long"))
    return wide


# --------------------------------------------------------------------------
# Stores


@dataclasses.dataclass(frozen=True)
class Stores:
    """Where a campaign keeps its state.

    ``base_ledger`` is an existing ledger table that is only read; every row
    the campaign adds goes to ``root``/ledger, partitioned by run and step.
    The current ledger is the union of the two.
    """

    root: str
    base_ledger: str | None = None

    @property
    def ledger_dir(self) -> str:
        return f"{self.root}/ledger"

    @property
    def outbox_dir(self) -> str:
        return f"{self.root}/outbox"

    @property
    def audit_dir(self) -> str:
        return f"{self.root}/audit"

    @property
    def handovers_dir(self) -> str:
        return f"{self.root}/handovers"

    @property
    def answers_dir(self) -> str:
        return f"{self.root}/answers"

    def run_dir(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"


def _with_run(schema: T.StructType, *extra: str) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(c, T.StringType()) for c in extra])


_STORED_OUTBOX = _with_run(T.StructType([*OUTBOX.fields, T.StructField("attempt", T.IntegerType())]), "run_id")


def open_stores(spark: SparkSession, root: str, base_ledger: str | None = None) -> Stores:
    """Stores under ``root``; their tables appear with the first write, and
    until then read as empty tables."""
    return Stores(root.rstrip("/"), base_ledger)


def _read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A store table, or an empty one with the same schema before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def read_ledger(spark: SparkSession, stores: Stores) -> DataFrame:
    """The current ledger: the base table plus every appended row."""
    appended = _read_store(spark, stores.ledger_dir, _with_run(LEDGER, "run_id", "step")).select(*LEDGER_COLUMNS)
    if stores.base_ledger is None:
        return appended
    return spark.read.schema(LEDGER).parquet(stores.base_ledger).select(*LEDGER_COLUMNS).unionByName(appended)


def read_outbox(spark: SparkSession, stores: Stores, run_id: str | None = None) -> DataFrame:
    df = _read_store(spark, stores.outbox_dir, _STORED_OUTBOX)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select(*[f.name for f in OUTBOX.fields])


def read_handovers(spark: SparkSession, stores: Stores) -> DataFrame:
    """Every hand-over of a message to a transport, with its answer."""
    return _read_store(spark, stores.handovers_dir, _with_run(HANDOVERS, "run_id"))


def own_receipts(spark: SparkSession, stores: Stores) -> DataFrame:
    """The refused hand-overs in the form of delivery receipts, under negative
    receipt numbers, so that they count as attempts beside the channel's."""
    refused = read_handovers(spark, stores).where(~F.col("accepted"))
    number = F.lit(-1) - F.pmod(F.xxhash64("message_uuid", "attempt"), F.lit(1 << 62))
    return refused.select(
        number.alias("receipt_id"), "element_id", "message_uuid", "attempt", F.lit("REJECTED").alias("outcome"),
        F.coalesce("error_kind", F.lit("technical")).alias("error_kind"), F.col("error").alias("error_text"), F.col("run_ts").alias("received_at"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in SEND_RECEIPTS.fields])


def read_answers(spark: SparkSession, stores: Stores) -> DataFrame:
    """The channel's answers that runs have stored, as registrations rows with their run."""
    return _read_store(spark, stores.answers_dir, _with_run(REGISTRATIONS, "run_id"))


def read_audit(spark: SparkSession, stores: Stores) -> DataFrame:
    return _read_store(spark, stores.audit_dir, _with_run(AUDIT_EVENTS, "run_id"))


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete copy is there; read it back."""
    if not is_complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------------
# Claim and deliver


def claim_elements(sends: DataFrame, ledger: DataFrame, p: CampaignParams) -> DataFrame:
    """Get-or-create one element per send row (one row per reference).

    An existing element of the queue is reused (the reference's oldest by
    created_at, then element_id) with its data untouched; otherwise a new
    element gets an id derived from queue, reference and arrival date.
    Adds element_id, is_new, created_at, data, claim_seq, message_uuid."""
    oldest = oldest_elements(only_keys(ledger, sends, ["reference"]), p.queue_name).select(
        "reference", F.col("element_id").alias("_eid"), F.col("created_at").alias("_created"), F.col("data").alias("_data"), "max_seq"
    )
    joined = sends.join(oldest, "reference", "left")
    is_new = F.col("_eid").isNull()
    out = joined.select(
        *sends.columns,
        F.when(is_new, element_id_for(F.lit(p.queue_name), F.col("reference"), F.col("arrival_date"))).otherwise(F.col("_eid")).alias("element_id"),
        is_new.alias("is_new"),
        F.when(is_new, F.col("run_ts")).otherwise(F.col("_created")).alias("created_at"),
        F.when(is_new, format_arrival("arrival_date")).otherwise(F.col("_data")).alias("data"),
        F.when(is_new, F.lit(2).cast("long")).otherwise(F.col("max_seq") + 1).alias("claim_seq"),
    )
    return out.withColumn("message_uuid", message_uuid_for(F.col("element_id")))


def _status_rows(send_set: DataFrame, status: str | Column, seq: Column, p: CampaignParams, message: Column | None = None) -> DataFrame:
    return send_set.select(
        "element_id",
        F.lit(p.queue_name).alias("queue_name"),
        "reference",
        (F.lit(status) if isinstance(status, str) else status).alias("status"),
        "data",
        (message if message is not None else F.lit(None).cast("string")).alias("message"),
        "created_at",
        F.col("run_ts").alias("updated_at"),
        seq.cast("long").alias("seq"),
    )


def _write_step(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def number_attempts(spark: SparkSession, send_set: DataFrame, stores: Stores, run_id: str) -> DataFrame:
    """``send_set`` with ``attempt``: one more than the letter's failed
    attempts, of which earlier runs logged some and ``attempts``, where the
    send set has that column, counts those known from receipts. A run that
    was stopped before its answers has not failed, so its number is used again."""
    known = F.col("attempts") if "attempts" in send_set.columns else F.lit(0)
    if not path_exists(spark, stores.handovers_dir):
        return send_set.withColumn("attempt", (known + 1).cast("int"))
    refused = read_handovers(spark, stores).where((F.col("run_id") != run_id) & ~F.col("accepted"))
    refused = only_keys(refused, send_set, ["message_uuid"]).groupBy("message_uuid").agg(F.max("attempt").alias("_failed"))
    number = F.greatest(F.coalesce("_failed", F.lit(0)), known) + 1
    return send_set.join(refused, "message_uuid", "left").withColumn("attempt", number.cast("int")).drop("_failed")


def _hand_over(transport: Transport, batches):
    """The transport's answers, each with the element and attempt it is for."""
    for batch in batches:
        own = ["element_id", "attempt", "run_ts"]
        answers = transport(batch.drop(columns=own)).merge(batch[["message_uuid", *own]], on="message_uuid")
        yield answers.assign(error_kind=answers.get("error_kind"))[HANDOVERS.names]


def deliver(
    spark: SparkSession,
    send_set: DataFrame,
    templates: DataFrame,
    stores: Stores,
    run_id: str,
    p: CampaignParams,
    renderer: Renderer | None = None,
    stop_before: str | None = None,
    transport: Transport | None = None,
) -> None:
    """Append ledger rows, outbox messages and audit events for a stored
    send set (see the module notes for the order). ``stop_before`` names a
    step (``outbox``, ``done``, ``audit``) at which to return early, as a
    scheduler's cancellation would.

    With ``transport``, the send set's messages are also handed to it in
    ``mapInPandas`` (one call per Arrow batch), except those whose attempt it
    accepted in an earlier run. Each hand-over is logged with its answer, and
    only accepted letters get DONE, the rest FAILED with the error text, to be
    tried again by a later run under the next attempt number."""
    ledger_dir = stores.ledger_dir
    claimed = _status_rows(send_set.where(F.col("is_new")), NEW, F.col("claim_seq") - 1, p).unionByName(
        _status_rows(send_set, IN_PROGRESS, F.col("claim_seq"), p)
    )
    _write_step(claimed, f"{ledger_dir}/run_id={run_id}/step=claim")
    if stop_before == "outbox":
        return
    attempt = ["message_uuid", "attempt"]
    recipients = number_attempts(spark, send_set, stores, run_id).select("element_id", "person_id", "given_name", "reference", "run_ts", "attempt")
    docs = render_documents(recipients, templates, p, renderer)
    messages = compose_messages(docs, p, "element_id", "attempt", "run_ts")
    earlier = _read_store(spark, stores.outbox_dir, _STORED_OUTBOX).where(F.col("run_id") != run_id).select(*attempt)
    earlier = only_keys(earlier, messages, attempt)
    new_messages = messages.join(earlier, attempt, "left_anti")
    _write_step(new_messages.select(*OUTBOX.names, "attempt"), f"{stores.outbox_dir}/run_id={run_id}")
    if stop_before == "done":
        return
    if transport is None:
        _write_step(_status_rows(send_set, DONE, F.col("claim_seq") + 1, p), f"{ledger_dir}/run_id={run_id}/step=done")
    else:
        # Attempts accepted in an earlier run (one stopped before its DONE
        # rows) are not handed over again; every other message of the send
        # set is, including those already in the outbox from such a run.
        accepted = read_handovers(spark, stores).where((F.col("run_id") != run_id) & F.col("accepted")).select(*attempt)
        accepted = only_keys(accepted, messages, attempt).distinct()
        answers_dir = f"{stores.handovers_dir}/run_id={run_id}"
        if not is_complete(spark, answers_dir):
            pending = messages.join(accepted, attempt, "left_anti").select(*OUTBOX.names, "element_id", "attempt", "run_ts")
            _write_step(pending.mapInPandas(lambda batches: _hand_over(transport, batches), HANDOVERS), answers_dir)
        answers = spark.read.schema(HANDOVERS).parquet(answers_dir).select("message_uuid", "accepted", "error")
        answers = answers.unionByName(accepted.select("message_uuid", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("error")))
        judged = send_set.join(answers, "message_uuid", "left")
        ok = F.coalesce(F.col("accepted"), F.lit(False))
        status = F.when(ok, F.lit(DONE)).otherwise(F.lit(FAILED))
        message = F.when(ok, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("error"), F.lit("no answer from transport")))
        final = _status_rows(judged, status, F.col("claim_seq") + 1, p, message)
        _write_step(final, f"{ledger_dir}/run_id={run_id}/step=done")
        send_set = judged.where(ok)
    if stop_before == "audit":
        return
    events = send_set.select(F.lit(p.process_name).alias("process_name"), F.lit(SENT_EVENT).alias("event"), F.col("run_ts"))
    _write_step(events, f"{stores.audit_dir}/run_id={run_id}")


def complete_audits(spark: SparkSession, stores: Stores, p: CampaignParams) -> None:
    """Write the audit events of earlier runs that were stopped after their
    DONE rows, which later runs would take for finished."""
    for run in child_folders(spark, stores.ledger_dir, "run_id="):
        done, audit = f"{stores.ledger_dir}/{run}/step=done", f"{stores.audit_dir}/{run}"
        if is_complete(spark, done) and not is_complete(spark, audit):
            sent = spark.read.schema(LEDGER).parquet(done).where(F.col("status") == DONE)
            _write_step(sent.select(F.lit(p.process_name).alias("process_name"), F.lit(SENT_EVENT).alias("event"), F.col("updated_at").alias("run_ts")), audit)


def audit_sends(spark: SparkSession, stores: Stores, send_set: DataFrame) -> DataFrame:
    """Per letter of a stored send set: how many messages and DONE rows the
    stores hold for it, and whether both are exactly one."""
    messages = read_outbox(spark, stores).groupBy("message_uuid").agg(F.count(F.lit(1)).alias("_messages"))
    written = _read_store(spark, stores.ledger_dir, _with_run(LEDGER, "run_id", "step")).where(F.col("status") == DONE)
    done = written.groupBy("element_id").agg(F.count(F.lit(1)).alias("_done"))
    found = send_set.join(messages, "message_uuid", "left").join(done, "element_id", "left")
    counts = found.select("reference", F.coalesce("_messages", F.lit(0)).alias("outbox_messages"), F.coalesce("_done", F.lit(0)).alias("done_rows"))
    return counts.withColumn("complete", (F.col("outbox_messages") == 1) & (F.col("done_rows") == 1))


# --------------------------------------------------------------------------
# Asking the mail channel

#: Outcomes that another answer of the channel would change.
OPEN_TO_ANSWERS = ("deferred", "not_registered")


def judge_by_answers(weighted: DataFrame, answers: DataFrame) -> DataFrame:
    """``classify`` outcomes with the channel's new ``answers`` (person_id,
    is_registered) in place of what was known of these people."""
    new = answers.select("person_id", F.col("is_registered").alias("_answer"), F.lit(True).alias("_asked"))
    answered = F.when(F.col("_answer"), "send").when(~F.col("_answer"), "not_registered").otherwise("deferred")
    changed = F.col("_asked") & F.col("outcome").isin(*OPEN_TO_ANSWERS)
    rows = weighted.join(new, "person_id", "left")
    return rows.select(*[F.when(changed, answered).otherwise(F.col("outcome")).alias(c) if c == "outcome" else F.col(c) for c in weighted.columns])


# --------------------------------------------------------------------------
# One run


@dataclasses.dataclass(frozen=True)
class RunResult:
    run_id: str
    outcomes: DataFrame
    send_set: DataFrame
    answers: DataFrame | None = None  # what the channel said, one row for each person asked


def run_campaign(
    spark: SparkSession,
    receivers: DataFrame,
    registrations: DataFrame,
    templates: DataFrame,
    stores: Stores,
    p: CampaignParams,
    *,
    renderer: Renderer | None = None,
    max_attempts: int | None = None,
    run_id: str | None = None,
    stop_before: str | None = None,
    transport: Transport | None = None,
    channel: Channel | None = None,
) -> RunResult:
    """One campaign run for ``p.as_of`` over ``receivers`` (person_id,
    given_name, arrival_date, optionally a row count ``n``). Retries a failed attempt up to
    ``max_attempts`` times, then raises. A second run on the same inputs
    sends nothing, because the first run's DONE rows are in the stores.

    With ``channel``, people whom only their registration keeps from a letter
    are asked about once, after the ledger was checked, and judged by the answer."""
    run_id = run_id or uuid.uuid4().hex
    attempts = max_attempts or p.max_attempts
    for attempt in range(1, attempts + 1):
        try:
            return _attempt(spark, receivers, registrations, templates, stores, p, run_id, renderer, stop_before, transport, channel)
        except Exception:
            if attempt == attempts:
                raise
    raise AssertionError("unreachable")


def _attempt(spark, receivers, registrations, templates, stores, p, run_id, renderer, stop_before, transport, channel) -> RunResult:
    complete_audits(spark, stores, p)
    run_dir = stores.run_dir(run_id)
    cols = ["person_id", "given_name", "arrival_date"] + (["n"] if "n" in receivers.columns else [])
    stored = _materialise(spark, receivers.select(*cols), f"{run_dir}/receivers")
    day = stored.withColumn("as_of", F.lit(p.as_of))
    ledger = read_ledger(spark, stores)
    # The stored cohort is small and cheap to read again, so the ledger is
    # narrowed to its references before any shuffle of the ledger.
    refs = stored.select(letter_reference(p.reference_secret).alias("reference"))
    if path_exists(spark, stores.answers_dir):
        earlier = read_answers(spark, stores).where(F.col("run_id") != run_id)
        registrations = registrations.select(*REGISTRATIONS.names).unionByName(earlier.select(*REGISTRATIONS.names))
    weighted = classify(day, only_keys(ledger, refs, ["reference"]), registrations, p, p.as_of, p.as_of)
    answers = None
    if channel:
        weighted = _materialise(spark, weighted, f"{run_dir}/known_outcomes")
        people = weighted.where(F.col("outcome").isin(*OPEN_TO_ANSWERS)).select("person_id").distinct()
        answers = _materialise(spark, channel(people).select(*REGISTRATIONS.names), f"{stores.answers_dir}/run_id={run_id}")
        weighted = judge_by_answers(weighted, answers)
    outcomes = _materialise(
        spark,
        expand_outcomes(weighted).select("person_id", "given_name", "arrival_date", "reference", "outcome"),
        f"{run_dir}/outcomes",
    )
    sends = outcomes.where(F.col("outcome") == "send").withColumn("run_ts", utc_timestamp(p.run_ts))
    send_set = _materialise(spark, claim_elements(sends, ledger, p), f"{run_dir}/send_set")
    deliver(spark, send_set, templates, stores, run_id, p, renderer, stop_before, transport)
    return RunResult(run_id, outcomes, send_set, answers)
