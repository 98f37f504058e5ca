"""Operators over the append-only ledger of queue elements.

The ledger is a log of status rows. An element's current row is the one
with the highest ``seq``; ties go to the latest ``updated_at`` and then to
the most advanced status (DONE, FAILED, IN_PROGRESS, NEW). Rows equal in
(element_id, seq) are copies. Every reduction is an aggregate (``max`` of a
struct) so copies and late rows are combined map-side and arrival order
never matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.scalars import utc_date, utc_timestamp
from cohortflow.operators.ordered import ordered_scan
from cohortflow.params import DONE, IN_PROGRESS, STATUS_RANK
from cohortflow.schemas import LEDGER

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]


def status_rank(status: Column) -> Column:
    """Preference of a status among rows tied on seq and updated_at."""
    rank = F.lit(0)
    for name, value in sorted(STATUS_RANK.items(), key=lambda kv: kv[1]):
        rank = F.when(status == name, F.lit(value)).otherwise(rank)
    return rank


def current_pick() -> Column:
    """The struct whose maximum over an element's rows is its current row:
    seq, then updated_at, then status preference, then every column."""
    return F.struct(
        F.col("seq"),
        F.col("updated_at"),
        status_rank(F.col("status")).alias("_rank"),
        *[F.col(c) for c in LEDGER_COLUMNS if c not in ("seq", "updated_at")],
    )


def unpick(best: Column | str = "_best") -> list[Column]:
    """Ledger columns out of a maximum of ``current_pick()``."""
    b = F.col(best) if isinstance(best, str) else best
    return [b[c].alias(c) for c in LEDGER_COLUMNS]


def current_rows(ledger: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys``: the element's current status row, all columns."""
    best = ledger.groupBy(*keys).agg(F.max(current_pick()).alias("_best"))
    return best.select(*unpick("_best"))


def ledger_state(ledger: DataFrame, queue_name: str) -> DataFrame:
    """Current row of every element of one queue."""
    return current_rows(ledger.where(F.col("queue_name") == queue_name), ["element_id"])


def sent_flags(ledger: DataFrame, queue_name: str) -> DataFrame:
    """Per reference in the queue: has any element reached DONE, and how many
    distinct elements carry it."""
    rows = ledger.where(F.col("queue_name") == queue_name)
    return rows.groupBy("reference").agg(
        F.bool_or(F.col("status") == DONE).alias("sent"),
        F.countDistinct("element_id").alias("elements"),
    )


def sent_references(ledger: DataFrame, queue_name: str) -> DataFrame:
    """Distinct references of the queue that have a DONE row."""
    return ledger.where((F.col("queue_name") == queue_name) & (F.col("status") == DONE)).select("reference").distinct()


def queue_backlog(ledger: DataFrame) -> DataFrame:
    """Elements per queue and current status, with the oldest creation time."""
    current = current_rows(ledger, ["queue_name", "element_id"])
    return current.groupBy("queue_name", "status").agg(
        F.count(F.lit(1)).alias("elements"), F.min("created_at").alias("oldest_created_at")
    )


def stuck_elements(ledger: DataFrame, as_ts: dt.datetime, stuck_hours: float) -> DataFrame:
    """Elements whose current status is IN_PROGRESS since more than
    ``stuck_hours`` before ``as_ts``."""
    current = current_rows(ledger, ["queue_name", "element_id"])
    hours = (F.unix_micros(utc_timestamp(as_ts)) - F.unix_micros(F.col("updated_at"))) / F.lit(3_600_000_000.0)
    return (
        current.where(F.col("status") == IN_PROGRESS)
        .withColumn("hours_stuck", hours)
        .where(F.col("hours_stuck") > stuck_hours)
        .select("queue_name", "element_id", "reference", "updated_at", "hours_stuck")
    )


def duplicate_sends(ledger: DataFrame) -> DataFrame:
    """(queue, reference) pairs that reached DONE in two or more elements."""
    done = ledger.where(F.col("status") == DONE)
    return (
        done.groupBy("queue_name", "reference")
        .agg(F.countDistinct("element_id").alias("done_elements"), F.min("updated_at").alias("first_done"))
        .where(F.col("done_elements") >= 2)
    )


def status_transitions(ledger: DataFrame) -> DataFrame:
    """Counts of (from_status, to_status) changes per queue, in each
    element's (seq, updated_at, status) order after removing repeated rows."""
    rows = ledger.dropDuplicates()
    steps = ordered_scan(rows, ["queue_name", "element_id"], ["seq", "updated_at", "status"], ["status"], prefix="from_")
    return (
        steps.groupBy("queue_name", "from_status", F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def retain_recent(ledger: DataFrame, as_of: dt.date, max_days: int) -> DataFrame:
    """Rows of elements aged at most ``max_days`` on ``as_of`` (age from the
    element's earliest created_at); an element is kept or dropped whole."""
    ages = ledger.groupBy("element_id").agg(F.datediff(F.lit(as_of), utc_date(F.min("created_at"))).alias("_age"))
    keep = ages.where(F.col("_age") <= max_days).select("element_id")
    return ledger.join(keep, "element_id", "left_semi").select(*LEDGER_COLUMNS)


def oldest_elements(ledger: DataFrame, queue_name: str) -> DataFrame:
    """Per reference in the queue: its oldest element (created_at, then
    element_id), with that element's data and highest seq."""
    rows = ledger.where(F.col("queue_name") == queue_name)
    per_element = rows.groupBy("reference", "element_id").agg(
        F.min("created_at").alias("created_at"), F.max("seq").alias("max_seq"), F.max_by("data", "seq").alias("data")
    )
    oldest = per_element.groupBy("reference").agg(
        F.min(F.struct("created_at", "element_id", "data", "max_seq")).alias("_o")
    )
    return oldest.select(
        "reference",
        F.col("_o.element_id").alias("element_id"),
        F.col("_o.created_at").alias("created_at"),
        F.col("_o.data").alias("data"),
        F.col("_o.max_seq").alias("max_seq"),
    )
