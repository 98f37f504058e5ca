"""Reports over the ledger, receipts and registrations; each a function of
(spark, tables_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.scalars import utc_date
from cohortflow.operators import known
from cohortflow.operators import ledger as led
from cohortflow.operators import receipts as rec
from cohortflow.operators import registrations as reg
from cohortflow.operators.casefile import case_files, write_case_files
from cohortflow.operators.residents import current_residents, eligible_adults, hash_references, reference_collisions
from cohortflow.params import CampaignParams
from cohortflow.session import new_run_dir, stored
from cohortflow.sources.tables import scan_ledger, scan_move_history, scan_municipalities, scan_receipts, scan_registrations, scan_residents

QUEUE = "welcome"
SERVICE = "digitalpost"


def ledger_state(spark: SparkSession, tables_dir: str, queue_name: str = QUEUE) -> DataFrame:
    """Current row of every element of one queue."""
    return led.ledger_state(scan_ledger(spark, tables_dir), queue_name)


def sent_flags(spark: SparkSession, tables_dir: str, queue_name: str = QUEUE) -> DataFrame:
    """Per reference: was a letter already sent, and in how many elements."""
    return led.sent_flags(scan_ledger(spark, tables_dir), queue_name)


def queue_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements per queue and current status, with the oldest creation time."""
    return led.queue_backlog(scan_ledger(spark, tables_dir))


def stuck_elements(
    spark: SparkSession, tables_dir: str, as_ts: dt.datetime = dt.datetime(2024, 4, 1), stuck_hours: float = 24
) -> DataFrame:
    """Elements left IN_PROGRESS for longer than ``stuck_hours``."""
    return led.stuck_elements(scan_ledger(spark, tables_dir), as_ts, stuck_hours)


def duplicate_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References sent in more than one element of a queue."""
    return led.duplicate_sends(scan_ledger(spark, tables_dir))


def ledger_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes per queue."""
    return led.status_transitions(scan_ledger(spark, tables_dir))


def receipt_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements whose ledger status and delivery receipts disagree."""
    return rec.receipt_reconciliation(scan_receipts(spark, tables_dir), scan_ledger(spark, tables_dir))


def delivery_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily receipts by outcome and error kind."""
    return rec.delivery_failure_summary(scan_receipts(spark, tables_dir))


def delivery_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of creation-to-delivery seconds per queue."""
    lat = rec.delivery_latency(scan_receipts(spark, tables_dir), scan_ledger(spark, tables_dir))
    return rec.approx_quantiles(lat, "queue_name", "latency_s", "elements")


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent references that no snapshot row hashes to any more."""
    known = hash_references(scan_residents(spark, tables_dir)).select("reference").distinct()
    done = scan_ledger(spark, tables_dir).where(F.col("status") == "DONE").select("queue_name", "reference").distinct()
    return done.join(known, "reference", "left_anti").select("queue_name", "reference")


def repeat_letter_risk(spark: SparkSession, tables_dir: str, queue_name: str = QUEUE) -> DataFrame:
    """People with both a sent and an unsent reference (a name change)."""
    refs = hash_references(scan_residents(spark, tables_dir)).select("person_id", "reference").distinct()
    sent = led.sent_references(scan_ledger(spark, tables_dir), queue_name).withColumn("_sent", F.lit(1))
    per_person = (
        refs.join(sent, "reference", "left")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("references"), F.count("_sent").alias("sent_references"))
    )
    return per_person.where((F.col("sent_references") >= 1) & (F.col("sent_references") < F.col("references")))


def registration_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest registration answer per person and channel."""
    return reg.registration_status(scan_registrations(spark, tables_dir))


def newly_registered(spark: SparkSession, tables_dir: str, service: str = SERVICE) -> DataFrame:
    """People registered now after an earlier 'not registered' answer."""
    return reg.newly_registered(scan_registrations(spark, tables_dir), service)


def registration_coverage(spark: SparkSession, tables_dir: str, service: str = SERVICE) -> DataFrame:
    """Reachable share of eligible adults by age band."""
    persons = eligible_adults(current_residents(scan_residents(spark, tables_dir))).select("person_id", "age")
    status = reg.registration_status(scan_registrations(spark, tables_dir).where(F.col("service") == service))
    return reg.registration_coverage(persons, status)


def residents_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current snapshot row per person."""
    return current_residents(scan_residents(spark, tables_dir))


def hash_references_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudonymous reference of every named snapshot row."""
    return hash_references(scan_residents(spark, tables_dir))


def failed_delivery_decisions(spark: SparkSession, tables_dir: str, max_attempts: int = 3) -> DataFrame:
    """Per element with receipts: done, failed for good, retry or exhausted."""
    return rec.retry_decisions(scan_receipts(spark, tables_dir), max_attempts)


def registration_labels(spark: SparkSession, tables_dir: str, service: str = SERVICE) -> DataFrame:
    """Known (non-NULL) latest answers per person for one channel."""
    status = reg.registration_status(scan_registrations(spark, tables_dir).where(F.col("service") == service))
    return status.where(F.col("is_registered").isNotNull()).select("person_id", "is_registered")


def registration_propensity(spark: SparkSession, tables_dir: str, service: str = SERVICE) -> DataFrame:
    """Chance of being registered on the channel for every current person."""
    from cohortflow.operators.propensity import fit_and_score

    persons = current_residents(scan_residents(spark, tables_dir))
    return fit_and_score(persons, registration_labels(spark, tables_dir, service))


def reference_collisions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References shared by different (person, name) pairs."""
    return reference_collisions(scan_residents(spark, tables_dir))


def person_case_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write everything held about each person as one timeline, sorted so
    that one person can be read alone, and return it."""
    out = f"{new_run_dir(spark, 'person_case_file')}/facts"
    facts = case_files(
        scan_residents(spark, tables_dir), scan_move_history(spark, tables_dir), scan_registrations(spark, tables_dir), scan_ledger(spark, tables_dir), scan_receipts(spark, tables_dir)
    )
    write_case_files(facts, out)
    return spark.read.schema(facts.schema).parquet(out)


def sent_letter_review(spark: SparkSession, tables_dir: str, p: CampaignParams = CampaignParams()) -> DataFrame:
    """Check every letter ever sent: whose it was, whether it was their first,
    and whether they were due it by what was known on the day they were found."""
    done = scan_ledger(spark, tables_dir).where((F.col("queue_name") == p.queue_name) & (F.col("status") == "DONE"))
    letters = done.groupBy("element_id", "reference").agg(F.min("created_at").alias("sent_at"))
    residents = scan_residents(spark, tables_dir)
    people = hash_references(residents).groupBy("reference").agg(F.min("person_id").alias("person_id"))
    letters = stored(spark, letters.withColumn("found_on", utc_date("sent_at")).join(people, "reference", "left"), "letters_sent")
    asked = letters.where("person_id is not null").select("person_id", F.col("found_on").alias("as_of"))
    moves = stored(spark, known.moves_known_on(scan_move_history(spark, tables_dir), asked), "moves_known")
    arrivals = known.arrivals_judged(moves, scan_municipalities(spark, tables_dir), p)
    return known.review_letters(letters, known.due_days_judged(arrivals, current_residents(residents), p))
