"""Jobs that write tables: ingest, history merge, retention, queue drain and
recording delivery results. Each is a function of (spark, tables_dir) that
keeps its output under a fresh folder of the session's shared work folder
and returns the written table read back."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow import schemas
from cohortflow.functions.scalars import utc_timestamp
from cohortflow.operators import maintenance as mt
from cohortflow.operators import erasure
from cohortflow.operators.delivery import Stores, Transport, open_stores, own_receipts, read_ledger
from cohortflow.operators.ledger import LEDGER_COLUMNS, current_rows
from cohortflow.operators.quality import move_history_rules, residents_rules
from cohortflow.operators.receipts import retry_decisions
from cohortflow.operators.rekey import rekey
from cohortflow.operators.resend import judge_elements, send_elements
from cohortflow.operators.residents import RESIDENT_COLUMNS, current_residents
from cohortflow.operators.sizing import only_keys
from cohortflow.params import CampaignParams
from cohortflow.session import new_run_dir, path_exists, stored
from cohortflow.sources.tables import (
    read_table,
    scan_ledger,
    scan_move_history,
    scan_receipts,
    scan_registrations,
    scan_residents,
    scan_templates,
    table_path,
)

HISTORY_COLUMNS = [f.name for f in schemas.MOVE_HISTORY.fields]


def residents_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the snapshot, quarantine rows that break basic rules, and
    return the clean table."""
    clean, _ = mt.ingest(scan_residents(spark, tables_dir), residents_rules(), f"{new_run_dir(spark, 'residents_ingest')}/residents")
    return spark.read.schema(schemas.RESIDENTS).parquet(clean).select(*RESIDENT_COLUMNS)


def residents_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one current row per person as a table and return it."""
    out = f"{new_run_dir(spark, 'residents_current')}/residents_current"
    current_residents(scan_residents(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.RESIDENTS).parquet(out).select(*RESIDENT_COLUMNS)


def move_history_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the history, quarantine rows that break interval rules, write the
    rest partitioned by year of move, and return the clean table."""
    clean, _ = mt.ingest(
        scan_move_history(spark, tables_dir),
        move_history_rules(),
        f"{new_run_dir(spark, 'move_history_ingest')}/move_history",
        [("move_year", F.year("move_in_date"))],
    )
    return spark.read.parquet(clean).select(*[F.col(f.name).cast(f.dataType) for f in schemas.MOVE_HISTORY.fields])


def move_history_merge(
    spark: SparkSession, tables_dir: str, split: dt.datetime = dt.datetime(2024, 3, 1)
) -> DataFrame:
    """Write the moves recorded before ``split`` as a history table, merge
    the later ones into it person by person, and return the merged table."""
    root = new_run_dir(spark, "move_history_merge")
    history = scan_move_history(spark, tables_dir)
    base = history.where(F.col("recorded_at") < utc_timestamp(split))
    changes = history.where(F.col("recorded_at") >= utc_timestamp(split))
    table = f"{root}/history"
    mt.write_history(base, table)
    mt.merge_history(spark, changes, table)
    return mt.read_history(spark, table).select(*mt.MERGED_COLUMNS)


def ledger_retention(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2024, 3, 31), max_days: int = 30) -> DataFrame:
    """Write the ledger without elements older than the look-back as a new
    snapshot and return it."""
    ledger = scan_ledger(spark, tables_dir)
    keep = mt.element_ages(ledger, as_of).where(F.col("age_days") <= max_days).select("element_id")
    out = f"{new_run_dir(spark, 'ledger_retention')}/ledger"
    ledger.join(keep, "element_id", "left_semi").select(*LEDGER_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.LEDGER).parquet(out).select(*LEDGER_COLUMNS)


def _stores(spark: SparkSession, tables_dir: str, name: str, stores: Stores | None) -> Stores:
    """The given stores, or fresh ones over the ledger table."""
    return stores or open_stores(spark, new_run_dir(spark, name), table_path(tables_dir, "ledger"))


def queue_drain_run(
    spark: SparkSession,
    tables_dir: str,
    queue_name: str = "welcome",
    max_tasks: int = 500,
    run_ts: dt.datetime = dt.datetime(2024, 4, 1, 8, 0, 0),
    stores: Stores | None = None,
) -> DataFrame:
    """Take up to ``max_tasks`` waiting elements and send their letters, with
    the send-once and registration rules applied: each ends on DONE, or on
    FAILED with the reason. Returns the taken elements."""
    p, run_id = CampaignParams(queue_name=queue_name), f"drain-{uuid.uuid4().hex}"
    stores = _stores(spark, tables_dir, "queue_drain_run", stores)
    ledger = read_ledger(spark, stores)
    taken = stored(spark, mt.waiting_elements(ledger, queue_name, max_tasks), "queue_drain_run")
    judged = stored(spark, _judged(spark, tables_dir, taken, ledger, p), "queue_drain_run")
    mt.refused_rows(judged.where("outcome <> 'send'"), run_ts).write.mode("errorifexists").parquet(f"{stores.ledger_dir}/run_id={run_id}/step=refused")
    send_elements(spark, judged, scan_templates(spark, tables_dir), stores, run_id, p, run_ts)
    return taken.select("element_id", "reference", "created_at", F.col("claim_seq").cast("long").alias("claim_seq"))


def _judged(spark: SparkSession, tables_dir: str, elements: DataFrame, ledger: DataFrame, p: CampaignParams) -> DataFrame:
    return judge_elements(
        elements, ledger, scan_receipts(spark, tables_dir), scan_residents(spark, tables_dir), scan_registrations(spark, tables_dir), p
    )


def record_results(spark: SparkSession, tables_dir: str, stores: Stores, run_id: str, max_attempts: int, run_ts: dt.datetime) -> DataFrame:
    """Judge every element by the channel's receipts and the refusals of
    earlier runs on these stores, record missing FAILED and DONE rows in the
    ledger, and return the stored decisions."""
    receipts = scan_receipts(spark, tables_dir)
    if path_exists(spark, stores.handovers_dir):
        receipts = receipts.unionByName(own_receipts(spark, stores))
    path = f"{stores.run_dir(run_id)}/decisions"
    retry_decisions(receipts, max_attempts).write.mode("errorifexists").parquet(path)
    decisions = spark.read.parquet(path)
    rows = mt.receipt_ledger_rows(receipts, read_ledger(spark, stores), decisions, run_ts)
    rows.write.mode("errorifexists").parquet(f"{stores.ledger_dir}/run_id={run_id}/step=receipts")
    return decisions


def delivery_retry_run(
    spark: SparkSession,
    tables_dir: str,
    p: CampaignParams = CampaignParams(),
    max_attempts: int = 3,
    stores: Stores | None = None,
    transport: Transport | None = None,
) -> DataFrame:
    """Record what became of earlier sends, and send again the letters whose
    delivery failed for a passing reason, each as a new attempt under its
    element's message id. Returns each such element with the number of its
    next attempt, the person behind it and what became of it.

    On the same ``stores``, another run sends only what failed since: an
    accepted letter is DONE, a business error or ``max_attempts`` end the tries."""
    run_id = f"retry-{uuid.uuid4().hex}"
    stores = _stores(spark, tables_dir, "delivery_retry_run", stores)
    decisions = record_results(spark, tables_dir, stores, run_id, max_attempts, p.run_ts)
    again = decisions.where("decision = 'retry'").select("element_id", "attempts")
    ledger = read_ledger(spark, stores)
    current = current_rows(only_keys(ledger.where(F.col("queue_name") == p.queue_name), again, ["element_id"]), ["element_id"])
    elements = current.join(again, "element_id").select("element_id", "reference", "created_at", "data", "queue_name", (F.col("seq") + 1).alias("claim_seq"), "attempts")
    judged = stored(spark, _judged(spark, tables_dir, elements, ledger, p), "delivery_retry_run")
    send_elements(spark, judged, scan_templates(spark, tables_dir), stores, run_id, p, p.run_ts, transport)
    return judged.select("element_id", "reference", (F.col("attempts") + 1).cast("int").alias("attempt"), "person_id", "outcome")


def failed_delivery_retry(
    spark: SparkSession, tables_dir: str, max_attempts: int = 3, run_ts: dt.datetime = dt.datetime(2024, 4, 1, 8, 0, 0), stores: Stores | None = None
) -> DataFrame:
    """Decide per element from its receipts and record missing FAILED and
    DONE rows in the ledger: the first half of ``delivery_retry_run``, which
    also sends what is to be retried. Returns the decisions."""
    stores = _stores(spark, tables_dir, "failed_delivery_retry", stores)
    decisions = record_results(spark, tables_dir, stores, f"results-{uuid.uuid4().hex}", max_attempts, run_ts)
    return decisions.select("element_id", F.col("attempts").cast("int").alias("attempts"), "decision", "last_error")


def ledger_rekey(spark: SparkSession, tables_dir: str, secret: str = "example-key") -> DataFrame:
    """Write the ledger anew with references keyed by ``secret`` that do not
    depend on names, and return it. Runs on it as their base ledger need the
    same ``CampaignParams.reference_secret``."""
    out = f"{new_run_dir(spark, 'ledger_rekey')}/ledger.parquet"
    rows = rekey(scan_ledger(spark, tables_dir), scan_residents(spark, tables_dir), secret)
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.schema(rows.schema).parquet(out)


def write_without_deceased(spark: SparkSession, tables_dir: str) -> str:
    """Write every store of ``tables_dir`` without the dead to a new folder
    of tables, whose path is returned."""
    names = ("residents", "move_history", "registrations", "ledger", "send_receipts")
    stores = {name: read_table(spark, tables_dir, name) for name in names}
    out = new_run_dir(spark, "erase_deceased")
    for name, rows in erasure.without_people(stores, erasure.deceased(stores["residents"])).items():
        rows.write.mode("errorifexists").parquet(table_path(out, name))
    return out


def erase_deceased(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the dead from every store. Returns how many rows each lost and kept."""
    out = write_without_deceased(spark, tables_dir)
    counts = []
    for name in ("residents", "move_history", "registrations", "ledger", "send_receipts"):
        kept = read_table(spark, out, name).agg(F.count(F.lit(1)).alias("rows_kept"))
        rows = read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("_rows"))
        counts.append(rows.crossJoin(kept).select(F.lit(name).alias("store"), (F.col("_rows") - F.col("rows_kept")).alias("rows_erased"), "rows_kept"))
    return reduce(DataFrame.unionByName, counts)
