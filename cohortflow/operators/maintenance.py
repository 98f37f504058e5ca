"""Table maintenance: ingest with quarantine, type-2 history merge, ledger
retention, queue draining and recording delivery results.

Writers here never overwrite or delete what is already there: merges add a
generation, snapshots go to new folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.functions.scalars import utc_date, utc_timestamp
from cohortflow.operators.ledger import LEDGER_COLUMNS, current_rows
from cohortflow.operators.ordered import HOT_ROWS, ordered_scan
from cohortflow.operators.quality import tag_rejects
from cohortflow.operators.receipts import unique_receipts
from cohortflow.operators.sizing import crowded_keys, join_spread
from cohortflow.params import DONE, FAILED, IN_PROGRESS, NEW, OPEN_END
from cohortflow.schemas import MOVE_HISTORY

# --------------------------------------------------------------------------
# Ingest


def ingest(
    df: DataFrame,
    rules: Sequence[tuple[str, Column]],
    out_dir: str,
    partition_by: Sequence[tuple[str, Column]] = (),
) -> tuple[str, str]:
    """Split ``df`` into accepted rows and quarantined rows (with ``reason``)
    in one pass and write both under ``out_dir``.

    Returns the paths of the clean table and the quarantine table. Extra
    partition columns (name, expression) are added to both."""
    tagged = tag_rejects(df, rules)
    verdict = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    out = tagged.withColumn("verdict", verdict)
    for name, expr in partition_by:
        out = out.withColumn(name, expr)
    # rows of one partition go to few tasks, large partitions to several
    out = out.hint("rebalance", "verdict", *[n for n, _ in partition_by])
    out.write.mode("errorifexists").partitionBy("verdict", *[n for n, _ in partition_by]).parquet(out_dir)
    return f"{out_dir}/verdict=accepted", f"{out_dir}/verdict=quarantined"


# --------------------------------------------------------------------------
# Type-2 history merge

MOVE_KEY = ["person_id", "move_in_date", "muni_code", "street_code"]
MERGED_COLUMNS = ["person_id", "move_in_date", "move_out_date", "muni_code", "street_code", "recorded_at"]


def latest_per_move(moves: DataFrame) -> DataFrame:
    """One row per move identity (NULLs equal): the latest ``recorded_at``."""
    return moves.groupBy(*MOVE_KEY).agg(F.max("recorded_at").alias("recorded_at"))


def derive_intervals(moves: DataFrame, open_end: dt.date = OPEN_END, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Set each move's ``move_out_date`` to the next move's ``move_in_date``
    in person order (move_in_date, muni_code, street_code, NULLs first), and
    ``open_end`` on a person's last move. Moves must be unique per identity.

    The order is read from its end, where the row before a move is the next
    one in time."""
    order = ["move_in_date", "muni_code", "street_code"]
    rows = moves.select(*MOVE_KEY, "recorded_at")
    following = ordered_scan(rows, "person_id", order, ["move_in_date"], prefix="next_", hot_rows=hot_rows, descending=True)
    return following.withColumn("move_out_date", F.coalesce("next_move_in_date", F.lit(open_end))).select(*MERGED_COLUMNS)


# A history table is a folder of generations, ``gen=<n>``. The first holds
# everyone; a merge writes the people it changes, with all their moves, into a
# new one, and a person is read from the latest generation that has them.
# Nothing is ever overwritten or deleted, so a reader never sees half a merge,
# and a failed one leaves the table as it was (no _SUCCESS marker).


def _generations(spark: SparkSession, table: str) -> dict[int, bool]:
    """Number of each generation folder, and whether its write finished."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    folders = [status.getPath() for status in fs.listStatus(root) if status.getPath().getName().startswith("gen=")]
    return {int(f.getName()[4:]): fs.exists(path(f, "_SUCCESS")) for f in folders}


def history_generations(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the complete generations of a history table."""
    return sorted(n for n, complete in _generations(spark, table).items() if complete)


def read_history(spark: SparkSession, table: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """The current rows of a history table: each person from the latest
    generation that holds them."""
    generations = history_generations(spark, table)
    if not generations:
        raise ValueError(f"no complete generation in {table}")
    schema = T.StructType([f for f in MOVE_HISTORY.fields if f.name in MERGED_COLUMNS])
    read = lambda n: spark.read.schema(schema).parquet(f"{table}/gen={n:06d}").withColumn("gen", F.lit(n))
    first, *later = [read(n) for n in generations]
    if not later:
        return first.select(*MERGED_COLUMNS)
    changed = reduce(DataFrame.unionByName, later)
    latest = changed.groupBy("person_id").agg(F.max("gen").alias("latest"))
    crowded = crowded_keys(first.unionByName(changed), "person_id", hot_rows)
    kept = join_spread(first, latest, "person_id", "left_anti", crowded).select(*MERGED_COLUMNS)
    newest = join_spread(changed, latest, "person_id", "inner", crowded).where(F.col("gen") == F.col("latest"))
    return kept.unionByName(newest.select(*MERGED_COLUMNS))


def _write_generation(spark: SparkSession, moves: DataFrame, table: str) -> int:
    """Number the new generation past all others, finished or not."""
    number = max(_generations(spark, table), default=-1) + 1
    derived = derive_intervals(latest_per_move(moves)).hint("rebalance", "person_id")
    derived.write.mode("errorifexists").parquet(f"{table}/gen={number:06d}")
    return number


def write_history(moves: DataFrame, table: str) -> int:
    """Write the first generation of a history table: one row per move
    identity (latest recording) with intervals derived from the next move."""
    return _write_generation(moves.sparkSession, moves, table)


def merge_history(spark: SparkSession, changes: DataFrame, table: str, hot_rows: int = HOT_ROWS) -> int:
    """Upsert ``changes`` into the history ``table`` in place of a rewrite:
    only the people they name are derived again and written, as a new
    generation whose number is returned."""
    both = changes.select(*MOVE_KEY, "recorded_at")
    if history_generations(spark, table):
        people = changes.select("person_id").distinct()
        history = read_history(spark, table, hot_rows)
        known = join_spread(history, people, "person_id", "left_semi", crowded_keys(history, "person_id", hot_rows))
        both = known.select(*both.columns).unionByName(both)
    return _write_generation(spark, both, table)


# --------------------------------------------------------------------------
# Ledger retention


def element_ages(ledger: DataFrame, as_of: dt.date) -> DataFrame:
    """Per element: whole days from its earliest created_at to ``as_of``."""
    return ledger.groupBy("element_id").agg(F.datediff(F.lit(as_of), utc_date(F.min("created_at"))).alias("age_days"))


# --------------------------------------------------------------------------
# Queue draining

def waiting_elements(ledger: DataFrame, queue_name: str, max_tasks: int) -> DataFrame:
    """Up to ``max_tasks`` elements of the queue whose current status is
    NEW, oldest first (created_at, then element_id). The top-k is a
    per-partition top-k merged once (``TakeOrderedAndProject``)."""
    current = current_rows(ledger.where(F.col("queue_name") == queue_name), ["element_id"])
    waiting = current.where(F.col("status") == NEW)
    return waiting.orderBy("created_at", "element_id").limit(max_tasks).select(
        "element_id", "reference", "created_at", "data", "queue_name", (F.col("seq") + 1).alias("claim_seq")
    )


def status_rows(df: DataFrame, status: Column | str, seq: Column, updated_at: Column, message: Column | None = None) -> DataFrame:
    """Ledger rows for elements in ``df`` (element_id, queue_name,
    reference, data, created_at)."""
    return df.select(
        "element_id",
        "queue_name",
        "reference",
        (F.lit(status) if isinstance(status, str) else status).alias("status"),
        "data",
        (message if message is not None else F.lit(None).cast("string")).alias("message"),
        "created_at",
        updated_at.cast("timestamp").alias("updated_at"),
        seq.cast("long").alias("seq"),
    ).select(*LEDGER_COLUMNS)


def refused_rows(refused: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Ledger rows for taken elements that cannot be sent: an IN_PROGRESS
    claim, then FAILED with the ``outcome`` that says why."""
    claims = status_rows(refused, IN_PROGRESS, F.col("claim_seq"), utc_timestamp(run_ts))
    return claims.unionByName(status_rows(refused, FAILED, F.col("claim_seq") + 1, utc_timestamp(run_ts), F.col("outcome")))


# --------------------------------------------------------------------------
# Recording delivery results


def receipt_ledger_rows(receipts: DataFrame, ledger: DataFrame, decisions: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Ledger rows that bring the ledger in line with the receipts:

    * a FAILED row (with the error text) for each failed attempt beyond the
      FAILED rows the element already has, in attempt order;
    * a DONE row for accepted elements that have none yet, and for delivered
      ones that got a FAILED row just now, since DONE is final.

    Elements the ledger does not know get no rows (there is no queue or
    reference to record them under)."""
    per_element = ledger.groupBy("element_id").agg(
        F.max(F.struct("seq", "updated_at", "queue_name", "reference", "data", "created_at")).alias("_cur"),
        F.count_distinct(F.when(F.col("status") == FAILED, F.col("seq"))).alias("_failed_rows"),
        F.bool_or(F.col("status") == DONE).alias("_done"),
    )
    known = per_element.select(
        "element_id",
        F.col("_cur.seq").alias("max_seq"),
        F.col("_cur.queue_name").alias("queue_name"),
        F.col("_cur.reference").alias("reference"),
        F.col("_cur.data").alias("data"),
        F.col("_cur.created_at").alias("created_at"),
        "_failed_rows",
        "_done",
    )
    failed = (
        unique_receipts(receipts)
        .where(F.col("outcome") != "ACCEPTED")
        .groupBy("element_id", "attempt")
        .agg(F.max_by("error_text", F.struct("received_at", "receipt_id")).alias("error_text"))
    )
    w = Window.partitionBy("element_id").orderBy("attempt")
    failed = failed.withColumn("_k", F.row_number().over(w))
    new_failed = failed.join(known, "element_id").where(F.col("_k") > F.col("_failed_rows"))
    failed_rows = status_rows(
        new_failed, FAILED, F.col("max_seq") + F.col("_k") - F.col("_failed_rows"), utc_timestamp(run_ts), F.col("error_text")
    )
    added = new_failed.groupBy("element_id").agg(F.count(F.lit(1)).alias("_added"))
    accepted = decisions.where(F.col("decision") == "done").select("element_id")
    delivered = known.join(accepted.withColumn("_accepted", F.lit(True)), "element_id", "left").join(added, "element_id", "left")
    to_done = delivered.where((F.col("_accepted") & ~F.col("_done")) | (F.col("_added").isNotNull() & (F.col("_done") | F.col("_accepted"))))
    done_rows = status_rows(to_done, DONE, F.col("max_seq") + F.coalesce(F.col("_added"), F.lit(0)) + 1, utc_timestamp(run_ts))
    return failed_rows.unionByName(done_rows)
