"""Cohort selection and campaign runs, each a function of (spark, tables_dir).

Runs that write (ledger rows, outbox, audit, backfill tables) keep their
stores in a fresh folder under the session's shared work folder
(``spark.checkpoint.dir``); the input tables are only read. Reports that
classify the cohort store the (small) weighted cohort there first, so the
history window behind it runs once however often classification reads it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions.scalars import base_name, hash_reference
from cohortflow.operators import cohort, delivery, maintenance, messages
from cohortflow.operators.delivery import Stores, classify, open_stores, read_outbox, run_campaign
from cohortflow.operators.history import latest_arrival
from cohortflow.operators.quality import move_history_rules, residents_rules
from cohortflow.operators.receipts import letter_outcomes
from cohortflow.operators.residents import current_residents
from cohortflow.operators.sizing import HOT_ROWS, crowded_keys, join_spread
from cohortflow.params import CampaignParams
from cohortflow.session import calendar, new_run_dir, stored
from cohortflow.sources.tables import (
    scan_ledger,
    scan_move_history,
    scan_municipalities,
    scan_pdf_templates,
    scan_receipts,
    scan_registrations,
    scan_residents,
    scan_templates,
    table_path,
)

DEFAULT = CampaignParams()
PERIOD = (dt.date(2024, 3, 1), dt.date(2024, 4, 30))


def receivers_for(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Receiver rows due on ``p.as_of``, one per row (repeats kept)."""
    return cohort.expand_weighted(weighted_receivers_for(spark, tables_dir, p))


def weighted_receivers_for(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Distinct receiver rows due on ``p.as_of`` with their count ``n``."""
    return cohort.weighted_letter_receivers(
        scan_residents(spark, tables_dir), scan_move_history(spark, tables_dir), scan_municipalities(spark, tables_dir), p
    )


def letter_receivers(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Everyone whose welcome letter is due on ``p.as_of``."""
    return receivers_for(spark, tables_dir, p)


def backfill_rows(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, period=PERIOD) -> DataFrame:
    return cohort.expand_weighted(weighted_backfill_rows(spark, tables_dir, p, period))


def weighted_backfill_rows(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, period=PERIOD) -> DataFrame:
    return cohort.weighted_backfill(
        scan_residents(spark, tables_dir), scan_move_history(spark, tables_dir), scan_municipalities(spark, tables_dir), p, *period
    )


def cohort_backfill(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, period=PERIOD, out_dir: str | None = None) -> DataFrame:
    """Due receivers for every day of a period, written partitioned by as_of
    and read back."""
    out = out_dir or f"{new_run_dir(spark, 'cohort_backfill')}/receivers"
    backfill_rows(spark, tables_dir, p, period).hint("rebalance", "as_of").write.mode("errorifexists").partitionBy("as_of").parquet(out)
    return spark.read.schema(schemas.DAILY_RECEIVERS).parquet(out).select("as_of", "person_id", "given_name", "arrival_date")


def exclusion_rows(spark: SparkSession, tables_dir: str, p: CampaignParams, start: dt.date, end: dt.date) -> DataFrame:
    return cohort.exclusion_reasons(
        scan_residents(spark, tables_dir), scan_move_history(spark, tables_dir), scan_municipalities(spark, tables_dir), p, start, end
    )


def cohort_exclusion_reasons(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Candidates in the target city by the first rule that keeps them from a letter."""
    rows = exclusion_rows(spark, tables_dir, p, p.as_of, p.as_of)
    return rows.groupBy("reason").agg(F.sum("n").cast("long").alias("candidates"))


def _weighted(spark: SparkSession, tables_dir: str, p: CampaignParams) -> DataFrame:
    cohort_rows = stored(spark, weighted_receivers_for(spark, tables_dir, p), "cohort")
    day = cohort_rows.withColumn("as_of", F.lit(p.as_of))
    return classify(day, scan_ledger(spark, tables_dir), scan_registrations(spark, tables_dir), p, p.as_of, p.as_of)


def classified_receivers(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """One run's receivers with reference and outcome, without sending."""
    return delivery.expand_outcomes(_weighted(spark, tables_dir, p)).select(
        "person_id", "given_name", "arrival_date", "reference", "outcome"
    )


def run_summary(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Receivers of one run by outcome."""
    return delivery.outcome_counts(_weighted(spark, tables_dir, p), [])


def lookup_worklist(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Due people whose registration must be asked again."""
    weighted = _weighted(spark, tables_dir, p)
    return weighted.where(F.col("outcome").isin("deferred", "not_registered")).select("person_id").distinct()


def personalised_documents(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """The filled-in document of every letter the run sends."""
    sends = _weighted(spark, tables_dir, p).where(F.col("outcome") == "send")
    return messages.personalised_documents(sends, scan_templates(spark, tables_dir), p)


def pdf_documents(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """Page one of the PDF template for every letter the run sends, with the
    recipient's name on it."""
    sends = _weighted(spark, tables_dir, p).where(F.col("outcome") == "send").select("person_id", "given_name", "reference")
    rendered = messages.render_documents(sends, scan_pdf_templates(spark, tables_dir), p, messages.pdf_renderer)
    return rendered.select("person_id", "reference", base_name("tpl_filename").alias("filename"), "document")


def attachment_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each template's attachment as base file name and base64 text."""
    return messages.attachment_encoding(scan_templates(spark, tables_dir))


def campaign_stores(spark: SparkSession, tables_dir: str, name: str) -> Stores:
    """Fresh stores whose ledger starts as the given ledger table."""
    return open_stores(spark, new_run_dir(spark, name), table_path(tables_dir, "ledger"))


def welcome_letter_run(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, stores: Stores | None = None) -> DataFrame:
    """One full run: classify, claim, send once, record ledger, outbox and
    audit. Returns the stored outcome of every receiver row."""
    stores = stores or campaign_stores(spark, tables_dir, "welcome_letter_run")
    result = run_campaign(
        spark, weighted_receivers_for(spark, tables_dir, p), scan_registrations(spark, tables_dir), scan_templates(spark, tables_dir), stores, p
    )
    return result.outcomes


def prepare_tables(
    spark: SparkSession, tables_dir: str, root: str, p: CampaignParams = DEFAULT, hot_rows: int = HOT_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Clean people and moves for a run, written under ``root`` beside the
    rejected rows with their reasons: one row per person, and one history
    whose interval ends and arrival dates are derived from its moves alone."""
    clean, _ = maintenance.ingest(scan_residents(spark, tables_dir), residents_rules(), f"{root}/ingest/residents")
    current_residents(spark.read.schema(schemas.RESIDENTS).parquet(clean)).write.mode("errorifexists").parquet(table_path(root, "residents"))
    clean, _ = maintenance.ingest(scan_move_history(spark, tables_dir), move_history_rules(), f"{root}/ingest/move_history")
    maintenance.write_history(spark.read.schema(schemas.MOVE_HISTORY).parquet(clean), f"{root}/intervals")
    history = maintenance.read_history(spark, f"{root}/intervals")
    arrivals = latest_arrival(history.withColumn("last_arrival_date", F.lit(None).cast("date")), p.target_muni)
    history = join_spread(history, arrivals, "person_id", "left", crowded_keys(history, "person_id", hot_rows))
    history.write.mode("errorifexists").parquet(table_path(root, "move_history"))
    return scan_residents(spark, root), scan_move_history(spark, root)


def nightly_letter_run(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, stores: Stores | None = None) -> DataFrame:
    """The whole nightly job from raw tables: clean them, derive who arrived
    when, and send each letter that is due once. Returns everyone due with
    what became of their letter."""
    stores = stores or campaign_stores(spark, tables_dir, "nightly_letter_run")
    people, history = prepare_tables(spark, tables_dir, new_run_dir(spark, "nightly_tables"), p)
    due = cohort.weighted_letter_receivers(people, history, scan_municipalities(spark, tables_dir), p).drop("n")
    return run_campaign(spark, due, scan_registrations(spark, tables_dir), scan_templates(spark, tables_dir), stores, p).outcomes


def outbox_messages(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """The messages one run appends to the outbox."""
    stores = campaign_stores(spark, tables_dir, "outbox_messages")
    result = run_campaign(
        spark, weighted_receivers_for(spark, tables_dir, p), scan_registrations(spark, tables_dir), scan_templates(spark, tables_dir), stores, p
    )
    return read_outbox(spark, stores, result.run_id)


def send_set_audit(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT) -> DataFrame:
    """A drill on stores of its own: a run is stopped between its outbox
    messages and DONE rows and finished by a rerun. Returns, for both moments
    and each letter, what the stores held and whether that was one message
    and one DONE row."""
    stores = campaign_stores(spark, tables_dir, "send_set_audit")
    receivers = stored(spark, weighted_receivers_for(spark, tables_dir, p), "send_set_audit")
    given = receivers, scan_registrations(spark, tables_dir), scan_templates(spark, tables_dir), stores, p
    stopped = run_campaign(spark, *given, stop_before="done")
    before = stored(spark, delivery.audit_sends(spark, stores, stopped.send_set), "send_set_audit")
    finished = run_campaign(spark, *given)
    after = delivery.audit_sends(spark, stores, finished.send_set)
    return before.select(F.lit("stopped").alias("moment"), "*").unionByName(after.select(F.lit("finished").alias("moment"), "*"))


def letter_outcomes_by_arrival(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, period=PERIOD) -> DataFrame:
    """What became of the letters that fell due in a period, by arrival date."""
    due = weighted_backfill_rows(spark, tables_dir, p, period).where("given_name is not null").select("person_id", "given_name", "arrival_date").distinct()
    letters = stored(spark, due.select("arrival_date", hash_reference("person_id", "given_name").alias("reference")), "letters_due")
    ledger = scan_ledger(spark, tables_dir).where(F.col("queue_name") == p.queue_name)
    return letter_outcomes(letters, ledger, scan_receipts(spark, tables_dir))


def _period_weighted(spark: SparkSession, tables_dir: str, p: CampaignParams, period) -> DataFrame:
    rows = stored(spark, weighted_backfill_rows(spark, tables_dir, p, period), "cohort_period")
    return classify(rows, scan_ledger(spark, tables_dir), scan_registrations(spark, tables_dir), p, *period)


def campaign_replay(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, period=PERIOD) -> DataFrame:
    """Daily runs over a period, each seeing the sends of the days before."""
    weighted = delivery.carry_sends(_period_weighted(spark, tables_dir, p, period))
    return delivery.outcome_counts(weighted, ["as_of"]).withColumnRenamed("as_of", "run_date")


def campaign_funnel(spark: SparkSession, tables_dir: str, p: CampaignParams = DEFAULT, period=PERIOD) -> DataFrame:
    """Per day: candidates, receivers and receivers by outcome, each day on its own."""
    weighted = _period_weighted(spark, tables_dir, p, period)
    outcomes = delivery.pivot_outcomes(delivery.outcome_counts(weighted, ["as_of"]), ["as_of"])
    candidates = exclusion_rows(spark, tables_dir, p, *period).groupBy("as_of").agg(F.sum("n").alias("candidates"))
    days_table = calendar(spark, *period, name="as_of")
    out = days_table.join(candidates, "as_of", "left").join(outcomes, "as_of", "left")
    cols = ["candidates", *delivery.OUTCOMES]
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    receivers = sum((F.col(o) for o in delivery.OUTCOMES), F.lit(0)).cast("long")
    return out.select("as_of", "candidates", receivers.alias("receivers"), *delivery.OUTCOMES)
