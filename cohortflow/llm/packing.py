"""Pack tokenised documents into few fixed-size sequences.

A document's subword ids, closed by an end id, form one piece; only longer
documents are cut, from the back, into full pieces, so the first one may be
shorter. Which pieces share a sequence depends on their lengths alone. The
driver therefore sees only how many pieces there are of each length (at most
``capacity`` numbers) and plans by minimum bin slack: it takes the longest
piece left, finds by a bitset subset-sum over the lengths at hand the fullest
sequence around it, uses that combination as often as the counts allow, and
goes on with what is left. Pieces then find their place by their rank among
those of their length, which is counted per stored block and summed up.

Defined results: a null or empty text is the end id alone; repeated rows are
packed each; an empty table gives no pieces. Columns of the input other than
``doc_id`` and ``text`` are not carried into the pieces.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.subwords import SubwordEncoder, vocabulary_file
from cohortflow.llm.textarrays import chunks, short_batches, tidy
from cohortflow.session import new_run_dir


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The lengths, each at most as often as counted, whose sum comes closest
    to ``room`` from below. Bit ``s`` of a set says that sum ``s`` can be
    reached; longer lengths come first, so sequences hold few pieces."""
    reached, steps, whole = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & whole
            left -= times
            times *= 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, []
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, pieces of the length
    in each such sequence, offset of the first of them), by rank."""
    left = {n: c for n, c in counts.items() if c}
    used: dict[int, int] = defaultdict(int)
    slots: dict[int, list] = defaultdict(list)
    sequence = 0
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = [longest, *fullest(rest, capacity - longest)]
        each = {n: chosen.count(n) for n in dict.fromkeys(chosen)}
        times = min(left[n] // k for n, k in each.items())
        offset = 0
        for n, k in each.items():
            slots[n].append((used[n], sequence, k, offset))
            offset += n * k
            used[n] += k * times
            left[n] -= k * times
            if not left[n]:
                del left[n]
        sequence += times
    return {n: np.array(rows, np.int64) for n, rows in slots.items()}


def _pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = SubwordEncoder.of(vocabulary), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in chunks(batches):
            ids, first = encoder.encode(batch.column(1))
            first = first + np.arange(len(first))
            with_end = np.full(len(ids) + batch.num_rows, end_id, np.uint32)
            ends = np.zeros(len(with_end), bool)
            ends[first[1:] - 1] = True
            with_end[~ends] = ids
            sizes = np.diff(first)
            number = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            short = sizes - (number - 1) * capacity
            start = np.where(piece == 0, 0, short[row] + (piece - 1) * capacity)
            length = np.where(piece == 0, short[row], capacity)
            order = np.argsort(length, kind="stable")
            grouped = length[order]
            rank = np.empty(len(row), np.int64)
            rank[order] = np.arange(len(row)) - np.searchsorted(grouped, grouped) + seen[grouped]
            seen += np.bincount(length, minlength=capacity + 1)
            begin = first[row] + start
            view = memoryview(with_end.astype("<u4")).cast("B")
            checks = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            columns = {
                "doc_id": batch.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(length), "ids_crc32": pa.array(checks, pa.int64()),
                "_block": pa.array(np.full(len(row), block), pa.int32()), "_rank": pa.array(rank),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(np.append(begin, len(with_end)).astype(np.int32), with_end.astype(np.int32))
            yield pa.RecordBatch.from_pydict(columns)
        encoder.forget()

    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, _block int, _rank bigint"
    return short_batches(docs).select("doc_id", "text").mapInArrow(tidy(cut), schema + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` there, and
    with ``with_ids`` the ``ids``."""
    spark = docs.sparkSession
    path = f"{new_run_dir(spark, 'packing')}/pieces"
    planned = _pieces(docs, vocabulary or vocabulary_file(), capacity, end_id, with_ids)
    planned.write.parquet(path)
    pieces = spark.read.schema(planned.schema).parquet(path)
    blocks = pieces.groupBy("length", "_block").agg(F.count("*").alias("_pieces"))
    counts = {r[0]: r[1] for r in blocks.groupBy("length").agg(F.sum("_pieces")).collect()}  # a row per length
    slots = plan_sequences(counts, capacity)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy() + batch.column("_before").to_numpy()
            sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
            for n in np.unique(length).tolist():
                own, rows = np.flatnonzero(length == n), slots[n]
                rows_of = rows[np.searchsorted(rows[:, 0], rank[own], side="right") - 1]
                nth = rank[own] - rows_of[:, 0]
                sequence[own] = rows_of[:, 1] + nth // rows_of[:, 2]
                offset[own] = rows_of[:, 3] + nth % rows_of[:, 2] * n
            kept = batch.select([c for c in batch.schema.names if c not in ("_rank", "_before")])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence), pa.array(offset)], [*kept.schema.names, "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("length", "_block", F.coalesce(F.sum("_pieces").over(earlier), F.lit(0)).alias("_before"))
    joined = pieces.join(before, ["length", "_block"])
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    joined = joined.select(*names, "_rank", "_before")
    fields = ", ".join(f"{n} {joined.schema[n].dataType.simpleString()}" for n in names)
    return joined.mapInArrow(tidy(place), f"{fields}, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
