"""Ask the whole corpus about hashes without a row per hash.

A task that has worked through a chunk of text packs its distinct keys into
one row per bucket, beside the places where each key occurs. Only the keys
meet those of other chunks; the answers are then joined back to the places.
A key that fills the corpus thus travels once per chunk, and no task receives
its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.links import whole_groups
from cohortflow.llm.textarrays import mix, tidy

PACKED = "chunk bigint, bucket int, entries binary, places binary"
BUCKET_BYTES = 16 << 20
#: Counts are added up about this many entries at a time.
ADDED_ENTRIES = 1 << 18


def bucket_count(docs: DataFrame) -> int:
    """Buckets so that each takes the keys of about ``BUCKET_BYTES`` of text."""
    return max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUCKET_BYTES))


def chunk_numbers() -> Iterator[int]:
    """Numbers that no other task of the stage gives out."""
    first = TaskContext.get().partitionId() << 32
    return iter(range(first, first + (1 << 32)))


def planes(records: np.ndarray) -> bytes:
    """Records as all their first bytes, then all their second ones, and so
    on: small numbers then compress to little."""
    return np.ascontiguousarray(np.ascontiguousarray(records).view(np.uint8).reshape(len(records), -1).T).tobytes()


def from_planes(raw: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(kind.itemsize, -1).T).reshape(-1).view(kind)


def pack(chunk: int, buckets: int, spread: np.ndarray, entries: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PACKED``. ``spread`` deals the entries to buckets; ``places``
    has a field ``entry`` with the index of the entry that occurs there."""
    bucket = (mix(spread, 99) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    used, first = np.unique(bucket[order], return_index=True)
    entries = entries[order]
    place_rank = rank[places["entry"]]
    by_entry = np.argsort(place_rank, kind="stable")
    places, place_rank = places[by_entry], place_rank[by_entry]
    cuts = np.searchsorted(place_rank, first)
    places["entry"] = place_rank - np.repeat(first, np.diff(np.append(cuts, len(places))))
    parts = [planes(entries[a:b]) for a, b in zip(first, [*first[1:], len(entries)], strict=True)] if len(first) else []
    found = [planes(places[a:b]) for a, b in zip(cuts, [*cuts[1:], len(places)], strict=True)] if len(first) else []
    columns = [pa.array(np.full(len(used), chunk, np.int64)), pa.array(used), pa.array(parts, pa.binary()), pa.array(found, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "bucket", "entries", "places"])


def squeezed(records: np.ndarray) -> bytes:
    """Planes behind their length, compressed: for records that are stored
    several times."""
    raw = planes(records) if len(records) else b""
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def from_squeezed(raw: bytes, kind: np.dtype) -> np.ndarray:
    length = int.from_bytes(raw[:8], "little")
    return from_planes(pa.decompress(raw[8:], length, "zstd", asbytes=True), kind) if length else np.zeros(0, kind)


def _added(entries: np.ndarray) -> np.ndarray:
    """One entry for each key, in order, with its total count."""
    key, count = entries.dtype.names
    keys, back = np.unique(entries[key], return_inverse=True)
    totals = np.empty(len(keys), [(key, entries.dtype[key]), (count, "<i8")])
    totals[key], totals[count] = keys, np.bincount(back, entries[count], len(keys))
    return totals


def answers_by_key(rows: Sequence[Callable[[], np.ndarray]], answer: Callable[[np.ndarray], np.ndarray], once: str) -> Iterator[np.ndarray]:
    """The answers to the entries of each row, which are a key and a count.
    ``answer`` gets one entry for each key, in order, with its total count, and
    only the first row with a key is told its field ``once``. Rows are read
    twice, one after the other: memory holds each key once, however many rows
    have it."""
    held: list[np.ndarray] = []
    waiting = known = 0
    for row in rows:
        held.append(row())
        waiting += len(held[-1])
        if waiting > max(ADDED_ENTRIES, 2 * known):
            held = [_added(np.concatenate(held))]
            waiting = known = len(held[0])
    totals = _added(np.concatenate(held))
    keys, found = totals[totals.dtype.names[0]].copy(), answer(totals)
    del held, totals
    for row in rows:
        entries = row()
        at = np.searchsorted(keys, entries[entries.dtype.names[0]])
        yield found[at]
        found[once][at] = False


def answers_to(keys: DataFrame, kind: np.dtype, answer: Callable[[np.ndarray], np.ndarray], squeeze: bool = False, once: str | None = None) -> DataFrame:
    """(chunk, bucket, answers) for each row of (chunk, bucket, entries).
    ``answer`` gets all entries of a bucket and returns one fixed-size answer
    for each; with ``once``, see ``answers_by_key``. With ``squeeze``, entries
    and answers are ``squeezed``."""
    read, write = (from_squeezed, squeezed) if squeeze else (from_planes, planes)

    def all_at_once(rows: Sequence[Callable[[], np.ndarray]]) -> Iterator[np.ndarray]:
        entries = [row() for row in rows]
        answers = answer(np.concatenate(entries))
        ends = np.cumsum([len(e) for e in entries])
        return (answers[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            table = table.combine_chunks()
            bucket = table.column("bucket").to_numpy()
            edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]])).tolist()
            for low, high in zip(edges, edges[1:], strict=False):
                part = table.slice(low, high - low)
                rows = [partial(read, raw, kind) for raw in part.column("entries").to_pylist()]
                out = [write(a) for a in (answers_by_key(rows, answer, once) if once else all_at_once(rows))]
                yield pa.RecordBatch.from_arrays([part.column("chunk").combine_chunks(), part.column("bucket").combine_chunks(), pa.array(out, pa.binary())], ["chunk", "bucket", "answers"])

    return keys.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(tidy(answered), "chunk bigint, bucket int, answers binary")


def ask(packed: DataFrame, kind: np.dtype, answer: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """For each packed row, one row with its ``places`` and then one with its
    ``answers`` (see ``answers_to``), those of a chunk all together. ``packed``
    is read twice and should be a stored table."""
    answers = answers_to(packed.select("chunk", "bucket", "entries"), kind, answer)
    both = packed.select("chunk", "bucket", "places").unionByName(answers, allowMissingColumns=True)
    return both.repartition("chunk").sortWithinPartitions("chunk", "bucket", F.col("places").isNull())
