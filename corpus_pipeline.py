"""From raw documents to packed training sequences, stage by stage.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and
returns a DataFrame, which is stored and read again as the next one's
``docs``, so a lost executor repeats at most one stage. All but the last
return the columns of ``documents``, whatever else these are called.

Null and empty texts are judged like others: the classifier scores them, they
repeat no line, are near copies of nothing and hold no benchmark text. Equal
rows of one document stay or go together. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.decontamination import find_benchmark_text
from cohortflow.llm.line_dedup import drop_repeated_lines
from cohortflow.llm.near_dedup import near_duplicates
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.quality import fit_quality, score_quality
from cohortflow.session import stored


def _judged(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows and columns of ``docs`` that ``work`` leaves. Meanwhile the
    other columns wait under numbers, so none has a name that ``work`` adds."""
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    left = work(docs.toDF(*names))
    return left.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns, strict=True)])


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_quality(docs, labels)
    return _judged(docs, lambda rows: score_quality(rows, model).where("predicted = 1"))


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document holds; ``n_chars`` follows."""
    cut = _judged(docs, drop_repeated_lines)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest document id of each near-duplicate group."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _judged(docs, lambda rows: find_benchmark_text(rows, benchmark).where(F.size("hits") == 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Subword ids of all documents, placed into sequences of 1,024."""
    return pack_documents(docs, with_ids=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_lines_seen_before),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, tables_dir), "pipeline")
    return STAGES[-1][1](spark, docs, tables_dir)
