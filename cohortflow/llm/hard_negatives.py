"""Hard negatives: for an anchor and each of its best matches of the same
label, the rows of other labels that score nearly as high.

Scores are inner products of whole-number vectors. Several candidates are
packed into one wide integer: their components are raised to be at least zero
and put into fields far enough apart that sums of products never touch. One
multiplication by an anchor's component then serves all of them, and the sum
over the components holds every candidate's score, exact, in its field. The
wide integers are held as doubles, which are exact up to 2**53, so a block of
anchors meets a block of packed candidates in one matrix product. Components
too large for that are multiplied as Python's integers, which have no limit.

Anchors and candidates meet in blocks of bounded size. A first pass finds the
positives, a second one, which knows their scores, the negatives. Each block
keeps only its best few for every anchor.

Defined results: rows whose id, label or vector is null, or whose vector is
empty or holds null or non-finite components, take no part; vectors of another
length than the anchor's are not compared with it. An anchor is never its own
match; ties go to the smaller id. Repeated rows count as often as they occur;
a repeated anchor gives the results of one. With too few matches there are
fewer rows, without any there are none. Labels are whole numbers. Other columns
are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.exact_search import _usable
from cohortflow.llm.links import whole_groups
from cohortflow.session import stored

#: Bits of a whole number that a double holds exactly.
EXACT_BITS = 53
#: Scores worked out at once.
TILE = 1 << 20


class PackedRows:
    """Candidates' vectors, packed for products with many anchors."""

    def __init__(self, values: np.ndarray, largest: int):
        """``largest`` bounds the components of candidates and anchors."""
        self.n, self.dims = values.shape
        self.raise_by = largest
        self.width = (self.dims * (2 * largest) ** 2).bit_length()
        self.fields = max(1, EXACT_BITS // self.width)
        self.kind = np.float64 if self.width <= EXACT_BITS else object
        raised = np.zeros((-(-self.n // self.fields) * self.fields, self.dims), np.int64)
        raised[: self.n] = values + largest
        self.sums = values.sum(axis=1)
        fields = raised.reshape(self.fields, -1, self.dims)
        self.packed = sum(field.astype(object if self.kind is object else np.int64) << (self.width * k) for k, field in enumerate(fields)).astype(self.kind)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of each anchor with each candidate."""
        products = (anchors + self.raise_by).astype(self.kind) @ self.packed.T
        products = products if self.kind is object else products.astype(np.int64)
        mask = (1 << self.width) - 1
        raised = np.concatenate([products >> (self.width * k) & mask for k in range(self.fields)], axis=1)[:, : self.n]
        # (a + r)(c + r) summed, without r * a, r * c and r * r
        return (raised - self.raise_by * (anchors.sum(axis=1)[:, None] + self.sums + self.dims * self.raise_by)).astype(np.int64)


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row, ties to
    the smaller column."""
    low = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, low)
    least = np.partition(scores, -k, axis=1)[:, -k, None] if scores.shape[1] > k else low
    row, column = np.nonzero(allowed & (scores >= least))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], column[keep]


Choice = Callable[[np.ndarray, dict, dict], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def _meet(rows: DataFrame, anchors: DataFrame, choose: Choice, block_rows: int, block_anchors: int) -> DataFrame:
    """(anchor_id, bound, vec_id, score) of the matches that ``choose`` takes
    from the scores of each block of ``anchors`` with each block of ``rows``."""
    n_rows = max(1, math.ceil(rows.count() / block_rows))
    n_anchors = max(1, math.ceil(anchors.count() / block_anchors))
    own = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(n)), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    columns = ["vec_id", "label", "vector", "bounds"]
    sides = [
        anchors.select(F.lit(True).alias("asks"), *columns, own(n_anchors).alias("a"), each(n_rows).alias("r")),
        rows.select(F.lit(False).alias("asks"), *columns[:3], F.lit(None).cast("array<bigint>").alias("bounds"), own(n_rows).alias("r"), each(n_anchors).alias("a")),
    ]
    met = sides[0].unionByName(sides[1]).select(F.xxhash64(F.size("vector"), "a", "r").alias("block"), "asks", *columns)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            table = table.combine_chunks()
            blocks = table.column("block").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], blocks[1:] != blocks[:-1], [True]])).tolist()
            for low, high in zip(edges, edges[1:], strict=False):
                yield from _match_block(table.slice(low, high - low).combine_chunks(), choose)

    schema = "anchor_id bigint, bound bigint, vec_id bigint, score bigint"
    return met.repartition("block").sortWithinPartitions("block").mapInArrow(match, schema)


def _match_block(part: pa.Table, choose: Choice) -> Iterator[pa.RecordBatch]:
    asks = part.column("asks").to_numpy(zero_copy_only=False).astype(bool)
    if asks.all() or not asks.any():
        return
    ids, labels = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
    values = part.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
    packed = PackedRows(values[order], int(np.abs(values).max()) or 1)
    rows = {"id": ids[order], "label": labels[order]}
    asked = np.flatnonzero(asks)
    bounds = part.column("bounds").combine_chunks().take(pa.array(asked)).to_pylist()
    step = max(1, TILE // len(order))
    for low in range(0, len(asked), step):
        own = asked[low : low + step]
        anchors = {"id": ids[own], "label": labels[own], "bounds": bounds[low : low + step]}
        scores = packed.scores(values[own])
        for bound, row, column in choose(scores, anchors, rows):
            columns = [anchors["id"][row], bound, rows["id"][column], scores[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "bound", "vec_id", "score"])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` over all blocks for each anchor and bound."""
    order = Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    block_rows: int = 16384,
    block_anchors: int = 16384,
) -> DataFrame:
    """For each row of ``anchors`` and each of its ``positives`` best matches
    of the same label among ``vectors`` (both vec_id, embedding, label), the
    ``negatives`` best rows of other labels that score at most as high as the
    positive and at least ``least_percent`` of it: anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score."""
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
        known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & _usable(F.col("embedding"))
        return rows.where(known).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), whole.alias("vector"))

    vectors, anchors = usable(vectors), usable(anchors).dropDuplicates(["vec_id"])

    def same_label(scores, anchors, rows):
        allowed = (anchors["label"][:, None] == rows["label"]) & (anchors["id"][:, None] != rows["id"])
        row, column = best(scores, allowed, positives)
        yield np.zeros(len(row), np.int64), row, column

    no_bounds = anchors.withColumn("bounds", F.lit(None).cast("array<bigint>"))
    found = _ranked(_meet(vectors, no_bounds, same_label, block_rows, block_anchors), positives)
    found = stored(spark, found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    def just_below(scores, anchors, rows):
        other = anchors["label"][:, None] != rows["label"]
        for nth in range(max(map(len, anchors["bounds"]))):
            some = np.array([nth < len(b) for b in anchors["bounds"]])
            bound = np.array([b[nth] if nth < len(b) else 0 for b in anchors["bounds"]], np.int64)
            allowed = other & some[:, None] & (scores <= bound[:, None]) & (100 * scores >= least_percent * bound[:, None])
            row, column = best(scores, allowed, negatives)
            yield bound[row], row, column

    bounds = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("bounds"))  # few per anchor
    below = _ranked(_meet(vectors, anchors.join(bounds, "vec_id"), just_below, block_rows, block_anchors), negatives)
    below = below.select("anchor_id", F.col("bound").alias("positive_score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(below, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
