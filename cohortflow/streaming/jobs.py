"""Structured Streaming jobs over the input tables read as file streams.

Every job uses ``foreachBatch`` with writes that are idempotent per batch
id: a batch's output goes to a folder named after the batch, so a batch
replayed after a stop rewrites its own folder with the same rows instead
of adding copies (the only files these jobs ever replace), and
the checkpoint (with the state store, where there is one) makes a restart
continue where the last committed batch ended.

None of them drops late rows: the sinks keep per-batch partial results and
the final tables are aggregates over them, so a row counts whatever batch it
arrives in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohortflow import schemas
from cohortflow.operators.ledger import LEDGER_COLUMNS, current_pick, unpick
from cohortflow.operators.receipts import RECEIPT_COLUMNS
from cohortflow.operators.sizing import only_keys
from cohortflow.session import empty_table, path_exists

STATE_KEYS = ["queue_name", "element_id"]
_RECEIPTS_BY_BATCH = T.StructType(schemas.SEND_RECEIPTS.fields + [T.StructField("batch", T.LongType())])


def _run(query: StreamingQuery, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()


def start(stream: DataFrame, batch_fn, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``foreachBatch(batch_fn)`` and a checkpoint."""
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --------------------------------------------------------------------------
# Current ledger state


def ledger_state_stream(spark: SparkSession, ledger_stream: DataFrame, work_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Maintain the current row of every (queue, element) from a ledger
    stream; returns the current-state table after all available input is in.

    The per-element maximum lives in the stream's state store (a stateful
    aggregation in update mode), so a micro-batch costs what it changes: it
    emits only the elements whose current row changed, and those rows are
    upserted into the state table as that batch's change set. A late or
    repeated row that does not beat the stored maximum changes nothing."""
    best = ledger_stream.groupBy(*STATE_KEYS).agg(F.max(current_pick()).alias("_best"))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch.select(*STATE_KEYS, "_best").write.mode("overwrite").parquet(f"{work_dir}/state_changes/batch={batch_id:012d}")

    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(batch_fn)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
    )
    _run(writer.start(), timeout_s)
    return read_state(spark, work_dir)


def _numbered(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the complete ``prefix<n>`` folders under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len(prefix):]))
    return sorted(out)


def _state_best(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Best row per element over the latest snapshot and the change sets
    written after it."""
    snapshots = _numbered(spark, f"{work_dir}/state_snapshots", "upto=")
    upto = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{work_dir}/state_snapshots/upto={upto:012d}"))
    later = [b for b in _numbered(spark, f"{work_dir}/state_changes", "batch=") if b > upto]
    parts += [spark.read.parquet(f"{work_dir}/state_changes/batch={b:012d}") for b in later]
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*STATE_KEYS).agg(F.max("_best").alias("_best"))


def read_state(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current-state table: per element, the best row over the latest
    snapshot and later change sets (each change can only raise it)."""
    cols = [*STATE_KEYS, *[c for c in LEDGER_COLUMNS if c not in STATE_KEYS]]
    best = _state_best(spark, work_dir)
    if best is None:
        return empty_table(spark, schemas.LEDGER).select(*cols)
    return best.select(*unpick("_best")).select(*cols)


def compact_state(spark: SparkSession, work_dir: str) -> None:
    """Fold the change sets written so far into a new snapshot, so reads
    combine one snapshot with only the change sets that come after it.
    Earlier snapshots and change sets are left in place."""
    batches = _numbered(spark, f"{work_dir}/state_changes", "batch=")
    if not batches or batches[-1] in _numbered(spark, f"{work_dir}/state_snapshots", "upto="):
        return
    best = _state_best(spark, work_dir)
    # A folder without _SUCCESS here is this function's own unfinished
    # attempt, which the rewrite replaces.
    best.write.mode("overwrite").parquet(f"{work_dir}/state_snapshots/upto={batches[-1]:012d}")


# --------------------------------------------------------------------------
# Receipts kept once


def receipt_stream_dedup(spark: SparkSession, receipt_stream: DataFrame, work_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Append each receipt id once to a receipts table, however late or
    often it arrives; returns the table."""
    table = f"{work_dir}/receipts"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        target = f"{table}/batch={batch_id:012d}"
        if path_exists(spark, f"{target}/_SUCCESS"):
            return
        fresh = batch.dropDuplicates(["receipt_id"])
        if path_exists(spark, table):
            earlier = spark.read.schema(_RECEIPTS_BY_BATCH).parquet(table).where(F.col("batch") < batch_id).select("receipt_id")
            earlier = only_keys(earlier, fresh, ["receipt_id"])
            fresh = fresh.join(earlier, "receipt_id", "left_anti")
        fresh.select(*RECEIPT_COLUMNS).write.mode("overwrite").parquet(target)

    _run(start(receipt_stream, batch_fn, f"{work_dir}/checkpoint"), timeout_s)
    if not path_exists(spark, table):
        return empty_table(spark, schemas.SEND_RECEIPTS)
    return spark.read.schema(_RECEIPTS_BY_BATCH).parquet(table).select(*RECEIPT_COLUMNS)


# --------------------------------------------------------------------------
# Windowed counts that never drop late rows


def _partials(spark: SparkSession, stream: DataFrame, work_dir: str, to_partial, timeout_s) -> DataFrame | None:
    table = f"{work_dir}/partials"

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        to_partial(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id:012d}")

    _run(start(stream, batch_fn, f"{work_dir}/checkpoint"), timeout_s)
    return spark.read.parquet(table) if path_exists(spark, table) else None


def streaming_arrival_counts(
    spark: SparkSession, move_stream: DataFrame, work_dir: str, target_muni: str = "0751", timeout_s: float | None = None
) -> DataFrame:
    """Moves into the target city per one-day window of ``recorded_at``:
    rows and distinct persons. Each batch stores its (day, person, rows)
    partials; the result sums rows and counts distinct persons over them."""

    def to_partial(batch: DataFrame) -> DataFrame:
        rows = batch.where(F.col("muni_code") == target_muni)
        return rows.groupBy(F.window("recorded_at", "1 day").start.alias("window_start"), "person_id").agg(
            F.count(F.lit(1)).alias("moves")
        )

    parts = _partials(spark, move_stream, work_dir, to_partial, timeout_s)
    if parts is None:
        return empty_table(spark, "window_start timestamp, moves bigint, persons bigint")
    return parts.groupBy("window_start").agg(F.sum("moves").cast("long").alias("moves"), F.countDistinct("person_id").alias("persons"))


def streaming_done_per_hour(spark: SparkSession, ledger_stream: DataFrame, work_dir: str, timeout_s: float | None = None) -> DataFrame:
    """Distinct elements reaching DONE per queue and one-hour window of
    ``updated_at``; repeated and late rows count once."""

    def to_partial(batch: DataFrame) -> DataFrame:
        done = batch.where(F.col("status") == "DONE")
        return done.select("queue_name", F.window("updated_at", "1 hour").start.alias("window_start"), "element_id").distinct()

    parts = _partials(spark, ledger_stream, work_dir, to_partial, timeout_s)
    if parts is None:
        return empty_table(spark, "queue_name string, window_start timestamp, done bigint")
    return parts.groupBy("queue_name", "window_start").agg(F.countDistinct("element_id").alias("done"))
