"""Decide which unfinished queue elements can be sent, and send them.

An element knows its reader only by a pseudonymous reference. The person
behind it is looked up in the snapshot, and the rules of a first send apply
again: one letter per reference, to people registered on the channel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.scalars import letter_reference, message_uuid_for, utc_timestamp
from cohortflow.operators.delivery import Stores, Transport, deliver
from cohortflow.operators.registrations import registration_status
from cohortflow.operators.sizing import only_keys
from cohortflow.params import DONE, CampaignParams


def judge_elements(
    elements: DataFrame, ledger: DataFrame, receipts: DataFrame, residents: DataFrame, registrations: DataFrame, p: CampaignParams
) -> DataFrame:
    """``elements`` (element_id, reference, created_at, ...) with person_id,
    given_name and ``outcome``, first match wins: ``already_sent``,
    ``no_recipient``, ``not_registered``, ``deferred`` (answer unknown),
    ``send``. Of several elements to send for one reference, the oldest stays."""
    own = only_keys(ledger.where(F.col("queue_name") == p.queue_name), elements, ["reference"])
    accepted = receipts.where("outcome = 'ACCEPTED'").select("element_id").distinct().withColumn("_accepted", F.lit(True))
    sent = own.join(accepted, "element_id", "left").where((F.col("status") == DONE) | F.col("_accepted"))
    sent = sent.select("reference").distinct().withColumn("_sent", F.lit(True))
    living = residents.where("is_missing = 0 and death_date is null")
    people = living.select(letter_reference(p.reference_secret).alias("reference"), "person_id", "given_name")
    people = only_keys(people, elements, ["reference"]).groupBy("reference").agg(F.min(F.struct("person_id", "given_name")).alias("_p"))
    people = people.select("reference", "_p.person_id", "_p.given_name")
    answers = registration_status(registrations).where(F.col("service") == p.service).select("person_id", "is_registered")
    rows = elements.join(sent, "reference", "left").join(people, "reference", "left").join(answers, "person_id", "left")
    outcome = (
        F.when(F.col("_sent"), "already_sent")
        .when(F.col("person_id").isNull(), "no_recipient")
        .when(F.col("is_registered").isNull(), "deferred")
        .when(~F.col("is_registered"), "not_registered")
        .otherwise("send")
    )
    rows = rows.withColumn("outcome", outcome)
    oldest = rows.where("outcome = 'send'").groupBy("reference").agg(F.min(F.struct("created_at", "element_id"))["element_id"].alias("_oldest"))
    rows = rows.join(oldest, "reference", "left")
    later = (F.col("outcome") == "send") & (F.col("element_id") != F.col("_oldest"))
    return rows.select(*elements.columns, "person_id", "given_name", F.when(later, "already_sent").otherwise(F.col("outcome")).alias("outcome"))


def send_elements(
    spark: SparkSession,
    judged: DataFrame,
    templates: DataFrame,
    stores: Stores,
    run_id: str,
    p: CampaignParams,
    run_ts: dt.datetime,
    transport: Transport | None = None,
) -> None:
    """Deliver the ``send`` rows of a stored ``judge_elements`` result, which
    also carries data, claim_seq and, where receipts tell it, the number of
    ``attempts`` so far, each under its element's message id."""
    attempts = [c for c in judged.columns if c == "attempts"]
    send_set = judged.where("outcome = 'send'").select(
        "element_id", "reference", "person_id", "given_name", "data", "created_at", "claim_seq", *attempts,
        F.lit(False).alias("is_new"), message_uuid_for(F.col("element_id")).alias("message_uuid"), utc_timestamp(run_ts).alias("run_ts"),
    )
    deliver(spark, send_set, templates, stores, run_id, p, transport=transport)
