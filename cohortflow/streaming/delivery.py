"""Incremental letter delivery: the days of a period as a stream.

Each micro-batch is a day, in date order, and takes the receiver rows that the
cohort query produced for it. They are classified against the ledger as it
stands after every earlier day, so a reference is sent at most once over all
days. A batch may also hold several days: each is then classified on its own
and only the first one on which a reference would be sent is a real send,
which equals running the days one by one.

A batch's send set is stored under the batch id before anything else is
written, so a batch replayed after a stop reuses it; the delivery steps are
the idempotent steps of a campaign run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.scalars import letter_reference, utc_midnight_micros
from cohortflow.operators.delivery import (
    Stores,
    carry_sends,
    claim_elements,
    classify,
    deliver,
    read_ledger,
)
from cohortflow.operators.sizing import only_keys
from cohortflow.params import CampaignParams
from cohortflow.session import empty_table, is_complete, path_exists, stored
from cohortflow.streaming.days import day_stream, run_to_the_end

SENT_COLUMNS = ["reference", "person_id", "given_name", "arrival_date", "sent_on"]


def _run_ts(p: CampaignParams):
    """Per row: the run time of its day (the day at the run's time of day)."""
    seconds = p.run_ts.hour * 3600 + p.run_ts.minute * 60 + p.run_ts.second
    return F.timestamp_micros(utc_midnight_micros("as_of") + F.lit(seconds * 1_000_000))


def deliver_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, registrations: DataFrame, templates: DataFrame, stores: Stores, p: CampaignParams
) -> None:
    """Classify, claim and deliver one micro-batch of daily receiver rows."""
    run_id = f"batch-{batch_id:012d}"
    send_path = f"{stores.run_dir(run_id)}/send_set"
    if not is_complete(spark, send_path):
        rows = batch.where(
            F.col("arrival_date").between(F.date_sub("as_of", p.max_days), F.date_sub("as_of", p.min_days))
        ).select("as_of", "person_id", "given_name", "arrival_date")
        rows = stored(spark, rows, "daily_receivers")
        bounds = rows.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi")).first()
        if bounds["lo"] is None:
            return
        refs = rows.select(letter_reference(p.reference_secret).alias("reference"))
        ledger = only_keys(read_ledger(spark, stores), refs, ["reference"])
        weighted = classify(rows, ledger, registrations, p, bounds["lo"], bounds["hi"])
        if bounds["lo"] < bounds["hi"]:
            weighted = carry_sends(weighted)
        sends = weighted.where(F.col("outcome") == "send").select("as_of", "person_id", "given_name", "arrival_date", "reference")
        claim_elements(sends.withColumn("run_ts", _run_ts(p)), ledger, p).write.mode("overwrite").parquet(send_path)
    send_set = spark.read.parquet(send_path)
    deliver(spark, send_set, templates, stores, run_id, p)


def read_sent(spark: SparkSession, stores: Stores) -> DataFrame:
    """Every letter sent by the stream so far, with the day that sent it."""
    root = f"{stores.root}/runs"
    if not path_exists(spark, root):
        return empty_table(spark, "reference string, person_id string, given_name string, arrival_date date, sent_on date")
    sets = spark.read.parquet(f"{root}/batch-*/send_set")
    return sets.select("reference", "person_id", "given_name", "arrival_date", F.col("as_of").alias("sent_on"))


def incremental_delivery(
    spark: SparkSession,
    receivers: DataFrame,
    period: tuple[dt.date, dt.date],
    registrations: DataFrame,
    templates: DataFrame,
    stores: Stores,
    p: CampaignParams,
    checkpoint: str,
    days: int = 1,
) -> DataFrame:
    """Deliver the letters of every day of ``period`` that the checkpoint has
    not seen, ``days`` at a time, and return every letter sent so far (one row
    per reference). ``receivers`` (as_of, person_id, given_name, arrival_date)
    should be partitioned by as_of, so that a batch reads its own days only."""

    def deliver_days(batch: DataFrame, batch_id: int) -> None:
        own = [row.day for row in batch.collect()]  # at most ``days`` of them
        deliver_batch(spark, receivers.where(F.col("as_of").isin(own)), batch_id, registrations, templates, stores, p)

    stream = day_stream(spark, *period, days=days)
    run_to_the_end(stream.writeStream.foreachBatch(deliver_days).option("checkpointLocation", checkpoint))
    return read_sent(spark, stores)
