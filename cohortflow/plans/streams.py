"""Streaming jobs over the input tables, each a function of (spark,
tables_dir). The table file is read as a file stream with its declared
schema; each call keeps its checkpoint and sinks in a fresh folder under the
session's shared work folder and runs until all available input is in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.scalars import hash_reference
from cohortflow.operators.delivery import open_stores
from cohortflow.operators.sizing import only_keys
from cohortflow.params import CampaignParams
from cohortflow.plans import campaign
from cohortflow.session import new_run_dir, stored
from cohortflow.sources.tables import scan_ledger, scan_registrations, scan_templates, stream_table
from cohortflow.streaming import jobs
from cohortflow.streaming.delivery import incremental_delivery


def ledger_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row of every (queue, element) kept from the ledger stream."""
    work = new_run_dir(spark, "ledger_state_stream")
    return jobs.ledger_state_stream(spark, stream_table(spark, tables_dir, "ledger"), work)


def receipt_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery receipt kept once from the receipts stream."""
    work = new_run_dir(spark, "receipt_stream_dedup")
    return jobs.receipt_stream_dedup(spark, stream_table(spark, tables_dir, "send_receipts"), work)


def streaming_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves into the target city per day of recording, from the history stream."""
    work = new_run_dir(spark, "streaming_arrival_counts")
    return jobs.streaming_arrival_counts(spark, stream_table(spark, tables_dir, "move_history"), work)


def streaming_done_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letters finished per queue and hour, from the ledger stream."""
    work = new_run_dir(spark, "streaming_done_per_hour")
    return jobs.streaming_done_per_hour(spark, stream_table(spark, tables_dir, "ledger"), work)


def incremental_letter_delivery(
    spark: SparkSession, tables_dir: str, p: CampaignParams = CampaignParams(), period=campaign.PERIOD, days: int = 8
) -> DataFrame:
    """Deliver the letters due on each day of a period, in date order. Returns
    every letter with the day that sent it. The run of each day sees the sends
    of the days before, also where a batch holds several ``days``."""
    work = new_run_dir(spark, "incremental_letter_delivery")
    receivers = campaign.cohort_backfill(spark, tables_dir, p, period, f"{work}/receivers")
    # every day's batch judges only these people, so the large tables are narrowed to them once
    people = stored(spark, receivers.select("person_id", hash_reference("person_id", "given_name").alias("reference")).distinct(), "people_due")
    registrations = stored(spark, only_keys(scan_registrations(spark, tables_dir), people, ["person_id"]), "their_answers")
    only_keys(scan_ledger(spark, tables_dir), people, ["reference"]).write.parquet(f"{work}/known_ledger")
    stores = open_stores(spark, f"{work}/stores", f"{work}/known_ledger")
    return incremental_delivery(spark, receivers, period, registrations, scan_templates(spark, tables_dir), stores, p, f"{work}/checkpoint", days)
