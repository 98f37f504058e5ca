"""Remove lines that an earlier document already holds.

The keys of all lines seen so far are kept as sorted runs of
``(line_key, owner)``, where ``owner`` is the smallest document id of the
batch that first brought the line. A new batch reduces its lines to one row
per key, merge-anti-joins the runs, and what is left becomes a run of its
own. When a level holds ``fanout`` runs they are merged into one run of the
next level, so a batch meets few runs however many came before it.

Only hashes and ids are shuffled while lines are compared; texts are joined
once, at the end, with the positions of the lines they lose.

Defined results: a null or empty text is one empty line; a line whose key is
shorter than ``min_chars`` is never dropped; repeats inside the owning
document stay; rows that share a document id are one document, so they keep
each other's lines; a row without an id keeps all lines; an empty table gives
an empty table. All columns of the input are returned, but for those called
``n_lines`` or ``n_dropped``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.session import new_run_dir

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Levelled sorted runs of line keys in the session's shared folder."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.path = new_run_dir(spark, "line_runs")
        self.levels: list[list[str]] = [[]]
        self.written = 0

    def _read(self, names: list[str]) -> DataFrame:
        schema = "line_key binary, owner bigint"
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{n}" for n in names])

    def _write(self, run: DataFrame, level: int) -> None:
        name = f"run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("line_key").write.parquet(f"{self.path}/{name}")
        self.levels[level].append(name)

    def owners(self) -> DataFrame:
        """Every key seen so far, once, with the document that keeps it."""
        return self._read([name for level in self.levels for name in level])

    def add(self, lines: DataFrame) -> None:
        """Add the keys of ``lines`` that no earlier batch held."""
        new = lines.groupBy("line_key").agg(F.min("doc_id").alias("owner"))
        if self.written:
            new = new.join(self.owners().select("line_key").hint("merge"), "line_key", "left_anti")
        self._write(new, 0)
        for level, names in enumerate(self.levels):
            if len(names) < self.fanout:
                break
            if level + 1 == len(self.levels):
                self.levels.append([])
            self._write(self._read(names).repartition("line_key"), level + 1)
            self.levels[level] = []


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line long enough to count: whose it is, where, and its key."""
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"),
    )
    bare = F.btrim("line", F.lit(BLANKS))
    rows = rows.select("doc_id", "text_hash", "line_no", bare.alias("line")).where(F.char_length("line") >= min_chars)
    ascii_only = F.octet_length("line") == F.char_length("line")
    folded = F.when(ascii_only, F.lower("line")).otherwise(F.translate("line", UPPER, LOWER))
    return rows.select("doc_id", "text_hash", "line_no", F.unhex(F.left(F.sha2(folded, 256), F.lit(32))).alias("line_key"))


def _batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Ranges of document ids with about as many lines each, smallest first."""
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("doc_id", F.array(*[F.lit(s) for s in shares]), F.lit(1000))).first()[0]
    if not cuts:
        return [lines]
    cuts = sorted(set(cuts))
    edges = [None, *cuts, None]
    out = []
    for low, high in zip(edges, edges[1:], strict=False):
        part = lines
        if low is not None:
            part = part.where(F.col("doc_id") > low)
        if high is not None:
            part = part.where(F.col("doc_id") <= high)
        out.append(part)
    return out


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 6, fanout: int = 3) -> DataFrame:
    """``docs`` with ``text`` cut down to the lines it keeps, plus ``n_lines``
    (before) and ``n_dropped``. ``docs`` needs ``doc_id`` (whole numbers) and
    ``text``; of documents that share a line, the smallest id keeps it."""
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'lines')}/lines"
    _lines(docs, min_chars).write.parquet(path)
    lines = spark.read.schema("doc_id bigint, text_hash bigint, line_no int, line_key binary").parquet(path)
    runs = LineRuns(spark, fanout)
    for batch in _batches(lines, batches):
        runs.add(batch)

    dropped = (
        lines.join(runs.owners(), "line_key")
        .where("doc_id <> owner")
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("line_no").alias("_dropped"))
    )
    # Spark tells names apart without regard to case, so the columns of the input wait under numbers
    given = [f"column_{i}" for i in range(len(docs.columns))]
    doc_id, text = (given[docs.columns.index(name)] for name in ("doc_id", "text"))
    renamed = docs.toDF(*given)
    split = renamed.select(*[c for c in given if c != text], F.xxhash64(text).alias("_text_hash"), F.split(F.coalesce(text, F.lit("")), "\n", -1).alias("_lines"))
    found = split.join(dropped, (F.col(doc_id).cast("bigint") == F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_dropped", F.array().cast("array<int>")))
    shorter = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    shorter = F.when(F.col("_dropped").isNull(), F.array_join("_lines", "\n")).otherwise(shorter)
    counts = {"n_lines": F.array_size("_lines").cast("bigint"), "n_dropped": F.coalesce(F.array_size("_dropped"), F.lit(0)).cast("bigint")}
    rest = [(shorter if c == text else F.col(c)).alias(name) for c, name in zip(given, docs.columns, strict=True) if name.lower() not in counts]
    return found.select(*rest, *[column.alias(name) for name, column in counts.items()])


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many lines it had and lost, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
