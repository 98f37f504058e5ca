"""Find every window of a text that also starts earlier in the corpus.

A text is a row of units (words or bytes); a window is ``size`` units in a
row. Comparing a hash of every window would move many times the corpus, so
windows are first gathered under anchors: places that the content of a window
alone picks out, hence the same place in every copy of it. Neighbouring
windows share an anchor.

1. Each anchor asks the corpus two things: is the whole stretch of text its
   windows cover also found earlier (then all of them are repeats), and is
   the part that they have in common found anywhere with another stretch
   around it (if not, none is).
2. Only where a copied passage begins, ends or was edited does neither
   settle it. The windows there are hashed one by one and ask for themselves.

What is returned are runs of repeated windows per document. Stretches are the
same if 80 bits of hashes agree, windows if 64 do.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.exchange import PACKED, ask, bucket_count, chunk_numbers, from_planes, pack
from cohortflow.llm.links import whole_groups
from cohortflow.llm.textarrays import chunks, mix, short_batches, stretch_hashes
from cohortflow.session import stored, stored_meanwhile

_NO_ANCHOR = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLACE_BITS = np.uint64(31)
_ANCHOR = np.dtype([("name", "<u4"), ("stretch", "<u8"), ("doc", "<i8"), ("start", "<i4")])
_WINDOW = np.dtype([("stretch", "<u8"), ("doc", "<i8"), ("start", "<i4")])
_PLACE = np.dtype([("entry", "<u4"), ("doc", "<i8"), ("start", "<i4"), ("count", "<i4")])
_ANSWER = np.dtype([("doc", "<i8"), ("start", "<i4"), ("open", "?")])


class Units(NamedTuple):
    """``first[d]:first[d + 1]`` are the units of text ``d``; ``value`` is a
    hash of each unit, and ``name`` of what begins there and could be an
    anchor (the largest number where nothing does)."""

    first: np.ndarray
    value: np.ndarray
    name: np.ndarray


class Windows(NamedTuple):
    """``size`` units each; the anchor of a window is one of its units
    ``margin`` to ``margin + width - 1``."""

    size: int
    margin: int
    width: int

    @property
    def tail(self) -> int:
        """Units from an anchor on that all its windows hold, as they hold
        the ``margin`` units before it."""
        return self.size - self.margin - self.width + 1


def _anchored(units: Units, windows: Windows) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text, first window, windows,
    and the anchor's place."""
    n = len(units.value)
    starts = n - windows.size + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    # the smallest hash in reach, the first of equal ones: hash above, place below
    low = np.where(units.name == _NO_ANCHOR, _NO_ANCHOR, mix(units.name, 6))
    low = (low >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
    reach = 1
    while reach * 2 <= windows.width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if reach < windows.width:
        low = np.minimum(low[: len(low) - (windows.width - reach)], low[windows.width - reach :])
    anchor = (low[windows.margin : windows.margin + starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    counts = np.maximum(np.diff(units.first) - windows.size + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(units.first[:-1], counts)
    anchor = anchor[start]
    if not len(start):
        return row, start, start, start
    begin = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    return row[begin], start[begin], np.diff(np.append(begin, len(start))), anchor[begin]


def _groups(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal stretches together, earliest first, and
    where a new one begins. Stretches of other names are never equal."""
    fields = [entries[f] for f in ("start", "doc", "stretch", "name") if f in entries.dtype.names]
    order = np.lexsort(fields)
    new = np.ones(len(order), bool)
    new[1:] = False
    for values in fields[2:]:
        new[1:] |= values[order][1:] != values[order][:-1]
    return order, new


def _earliest(entries: np.ndarray) -> np.ndarray:
    """Per entry, the first document and start that has its stretch, and
    whether its name also comes with another stretch."""
    order, new = _groups(entries)
    group = np.cumsum(new) - 1
    answers = np.zeros(len(entries), _ANSWER)
    for field in ("doc", "start"):
        answers[field][order] = entries[field][order][new][group]
    if "name" in entries.dtype.names:
        name = entries["name"][order]
        named = np.cumsum(np.concatenate([[True], name[1:] != name[:-1]])) - 1
        answers["open"][order] = (np.bincount(named, new) > 1)[named]
    return answers


def _distinct(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry per stretch, the earliest, and for each entry its index."""
    order, new = _groups(entries)
    index = np.empty(len(order), np.int64)
    index[order] = np.cumsum(new) - 1
    return entries[order][new], index


def _packed(chunk: int, buckets: int, entries: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    distinct, index = _distinct(entries)
    places = np.empty(len(entries), _PLACE)
    for field, value in (("entry", index), ("doc", doc), ("start", start), ("count", count)):
        places[field] = value
    return pack(chunk, buckets, distinct["name" if "name" in distinct.dtype.names else "stretch"].astype(np.uint64), distinct, places)


def _runs(answered: DataFrame, within: bool) -> DataFrame:
    """Per document, packed (start, count) of its runs of repeated windows,
    and of those still open. A text is never parted between chunks, so these
    are two rows for it at most, however many buckets its keys went to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "chunk"):
            parts = []
            for places, answers in zip(*(table.column(c).drop_null().to_pylist() for c in ("places", "answers")), strict=True):
                places = from_planes(places, _PLACE)
                first = from_planes(answers, _ANSWER)[places["entry"]]
                seen = first["doc"] < places["doc"]
                if within:
                    seen |= (first["doc"] == places["doc"]) & (first["start"] < places["start"])
                state = np.where(seen, 1, np.where(first["open"], 2, 0))
                parts.append((places[state > 0], state[state > 0]))
            places, state = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((places["start"], state, places["doc"]))
            places, state = places[order], state[order]
            if not len(places):
                continue
            begin = np.flatnonzero(np.concatenate([[True], (places["doc"][1:] != places["doc"][:-1]) | (state[1:] != state[:-1])]))
            pairs = np.column_stack([places["start"], places["count"]]).astype("<i4")
            runs = [pairs[a:b].tobytes() for a, b in zip(begin, [*begin[1:], len(pairs)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(places["doc"][begin]), pa.array(state[begin] == 2), pa.array(runs, pa.binary())], ["doc", "open", "runs"])

    return answered.mapInArrow(read, "doc bigint, open boolean, runs binary")


def repeated_windows(docs: DataFrame, units_of: Callable[[pa.Array], Units], windows: Windows, within: bool) -> DataFrame:
    """(doc, runs): for documents with repeats, a list of packed 32-bit
    (first window, windows) pairs. A window is a repeat if it also starts in a
    document with a smaller id or, with ``within``, earlier in its own."""
    buckets = bucket_count(short_batches(docs))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc"), "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in zip(chunk_numbers(), chunks(batches), strict=False):
            units = units_of(batch.column(1))
            row, start, count, place = _anchored(units, windows)
            if not len(row):
                continue
            entries = np.empty(len(row), _ANCHOR)
            entries["name"] = stretch_hashes(units.value, place - windows.margin, place + windows.tail) >> np.uint64(32)
            stretch = stretch_hashes(units.value, start, start + count - 1 + windows.size)
            entries["stretch"] = mix(mix(stretch ^ (place - start).astype(np.uint64), 7) + count.astype(np.uint64)) >> np.uint64(16)
            entries["doc"] = doc = batch.column(0).to_numpy()[row]
            entries["start"] = local = start - units.first[row]
            yield _packed(chunk, buckets, entries, doc, local, count)

    spark = docs.sparkSession
    with stored_meanwhile(spark, texts.mapInArrow(anchors, PACKED), "packed") as packed:
        found = _runs(ask(packed, _ANCHOR, _earliest), within)
        found = stored(spark, found.groupBy("doc", "open").agg(F.collect_list("runs").alias("runs")), "runs")

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, batch in zip(chunk_numbers(), chunks(batches), strict=False):
            units = units_of(batch.column(1))
            docs_of = batch.column(0).to_numpy()
            starts, rows = [], []
            for r, runs in enumerate(batch.column(2).to_pylist()):
                runs = np.frombuffer(b"".join(runs), "<i4").reshape(-1, 2).astype(np.int64)
                starts.append(np.repeat(runs[:, 0] + runs[:, 1] - np.cumsum(runs[:, 1]), runs[:, 1]) + np.arange(runs[:, 1].sum()))
                rows.append(np.full(len(starts[-1]), r))
            local, row = np.concatenate(starts), np.concatenate(rows)
            start = local + units.first[row]
            entries = np.empty(len(start), _WINDOW)
            entries["stretch"] = stretch_hashes(units.value, start, start + windows.size)
            entries["doc"] = doc = docs_of[row]
            entries["start"] = local
            yield _packed(chunk, buckets, entries, doc, local, np.ones(len(local)))

    unsettled = texts.join(found.where("open").select("doc", "runs"), "doc").select("doc", "text", "runs")
    with stored_meanwhile(spark, unsettled.mapInArrow(single, PACKED), "packed") as packed:
        more = _runs(ask(packed, _WINDOW, _earliest), within).select("doc", F.array("runs").alias("runs"))
        settled = found.where(~F.col("open")).select("doc", "runs").union(more)
        return stored(spark, settled.groupBy("doc").agg(F.flatten(F.collect_list("runs")).alias("runs")), "runs")


def covered(runs: list[bytes] | None, size: int, n: int) -> np.ndarray:
    """Which of ``n`` units lie in a repeated window."""
    if not runs:
        return np.zeros(n, bool)
    pairs = np.frombuffer(b"".join(runs), "<i4").reshape(-1, 2).astype(np.int64)
    change = np.bincount(pairs[:, 0], minlength=n + 1) - np.bincount(pairs[:, 0] + pairs[:, 1] - 1 + size, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
