"""Operators over delivery receipts and their match with the ledger.

Receipts that share a ``receipt_id`` are copies of one receipt; each
operator first reduces them to one row per id with an aggregate, which
combines copies map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import utc_date
from cohortflow.operators.sizing import only_keys
from cohortflow.params import DONE
from cohortflow.schemas import SEND_RECEIPTS

RECEIPT_COLUMNS = [f.name for f in SEND_RECEIPTS.fields]


def unique_receipts(receipts: DataFrame) -> DataFrame:
    """One row per receipt_id (copies are equal, so any one will do)."""
    return receipts.dropDuplicates(["receipt_id"])


def delivery_failure_summary(receipts: DataFrame) -> DataFrame:
    """Per day of arrival, outcome and error kind: receipts and elements."""
    return (
        unique_receipts(receipts)
        .groupBy(utc_date("received_at").alias("day"), "outcome", "error_kind")
        .agg(F.count(F.lit(1)).alias("receipts"), F.countDistinct("element_id").alias("elements"))
    )


def retry_decisions(receipts: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per element with receipts: attempts, decision and last error.

    decision: ``done`` when any receipt is ACCEPTED, else ``failed_final``
    on a business error, else ``exhausted`` after ``max_attempts``
    attempts, else ``retry``."""
    failed_key = F.when(
        F.col("outcome") != "ACCEPTED", F.struct("attempt", "received_at", "receipt_id", "error_text")
    )
    per_element = unique_receipts(receipts).groupBy("element_id").agg(
        F.countDistinct("attempt").cast("int").alias("attempts"),
        F.bool_or(F.col("outcome") == "ACCEPTED").alias("_accepted"),
        F.bool_or(F.coalesce(F.col("error_kind") == "business", F.lit(False))).alias("_business"),
        F.max(failed_key).alias("_last"),
    )
    decision = (
        F.when(F.col("_accepted"), "done")
        .when(F.col("_business"), "failed_final")
        .when(F.col("attempts") >= max_attempts, "exhausted")
        .otherwise("retry")
    )
    return per_element.select(
        "element_id",
        "attempts",
        decision.alias("decision"),
        F.when(~F.col("_accepted"), F.col("_last.error_text")).alias("last_error"),
    )


def receipt_reconciliation(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Elements whose ledger status and channel answers disagree."""
    rec = unique_receipts(receipts).groupBy("element_id").agg(F.bool_or(F.col("outcome") == "ACCEPTED").alias("accepted"))
    led = ledger.groupBy("element_id").agg(F.bool_or(F.col("status") == DONE).alias("done"))
    joined = rec.join(led, "element_id", "full")
    issue = F.array(
        F.when(F.col("accepted") & ~F.coalesce(F.col("done"), F.lit(False)), F.lit("accepted_not_done")),
        F.when(F.col("done") & ~F.coalesce(F.col("accepted"), F.lit(False)), F.lit("done_without_receipt")),
        F.when(F.col("accepted").isNotNull() & F.col("done").isNull(), F.lit("unknown_element")),
    )
    return joined.select("element_id", F.explode(issue).alias("issue")).where(F.col("issue").isNotNull())


def letter_outcomes(letters: DataFrame, ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per ``arrival_date`` of ``letters`` (arrival_date, reference), how many
    were due and what became of them, first match wins: ``delivered`` (an
    element on the reference's ledger rows was accepted), ``unconfirmed``
    (DONE), ``unfinished`` (has ledger rows), ``never_begun``; and the mean
    number of days from the arrival to the first DONE row."""
    own = only_keys(ledger, letters, ["reference"]).select("reference", "element_id", "status", "updated_at")
    accepted = receipts.where(F.col("outcome") == "ACCEPTED").select("element_id").distinct().withColumn("_accepted", F.lit(True))
    done = F.col("status") == DONE
    known = own.join(accepted, "element_id", "left").groupBy("reference").agg(
        F.when(F.bool_or("_accepted"), "delivered").when(F.bool_or(done), "unconfirmed").otherwise("unfinished").alias("_fate"),
        utc_date(F.min(F.when(done, F.col("updated_at")))).alias("_done_on"),
    )
    fate = F.coalesce("_fate", F.lit("never_begun"))
    return letters.join(known, "reference", "left").groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("due"),
        *[F.count_if(fate == name).alias(name) for name in ("delivered", "unconfirmed", "unfinished", "never_begun")],
        F.avg(F.datediff("_done_on", "arrival_date")).alias("avg_days_to_done"),
    )


def delivery_latency(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per ledger element with an accepted receipt: seconds from its earliest
    created_at to its earliest accepted receipt."""
    accepted = (
        unique_receipts(receipts).where(F.col("outcome") == "ACCEPTED").groupBy("element_id").agg(F.min("received_at").alias("_acc"))
    )
    created = ledger.groupBy("queue_name", "element_id").agg(F.min("created_at").alias("_created"))
    return created.join(accepted, "element_id").select(
        "queue_name",
        "element_id",
        ((F.unix_micros("_acc") - F.unix_micros("_created")) / F.lit(1_000_000.0)).alias("latency_s"),
    )


def approx_quantiles(df: DataFrame, group: str, value: str, count_name: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate p50, p90, p99 of ``value``
    (``percentile_approx`` keeps a bounded sketch per group, so a large group
    never needs sorting)."""
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q")).select(
        group,
        count_name,
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )
