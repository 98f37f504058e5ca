"""Whole Arrow columns of text as numpy arrays: words and their hashes.

A text column is one long byte buffer with offsets. Words are found and
hashed over that buffer in a few vectorised passes, so no Python code runs
per word. Separators are ASCII characters only, which never occur inside a
multi-byte UTF-8 character; the byte view therefore finds the same words as
a pattern on the text would.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Texts are worked on in pieces of about this many bytes (one text is never cut).
CHUNK_BYTES = 1 << 20
#: Documents that Spark hands to Python at a time.
BATCH_ROWS = 500

_RANDOM = np.random.default_rng(20240501)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RANDOM.integers(1, 1 << 63)) * 8 + 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_TABLES: dict[str, np.ndarray] = {"power": _powers(_BASE, 1), "inverse": _powers(_INVERSE, 1)}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_TABLES["power"]) < n:
        size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        _TABLES.update(power=_powers(_BASE, size), inverse=_powers(_INVERSE, size))
    return _TABLES["power"][:n], _TABLES["inverse"]


class ByteClass(NamedTuple):
    """Which bytes belong to words, and the value each one adds to a hash."""

    in_word: np.ndarray
    value: np.ndarray
    lower: np.ndarray


def byte_class(separators: bytes, lower: bool) -> ByteClass:
    """Words are runs of bytes outside ``separators``; with ``lower``, A-Z
    count as a-z."""
    in_word = np.ones(256, dtype=bool)
    in_word[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    in_word = in_word[fold]
    return ByteClass(in_word, np.where(in_word, _BYTE_VALUES[fold], np.uint64(0)), fold)


WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
SPACED = byte_class(WHITE_SPACE, lower=False)
SPACED_LOWER = byte_class(WHITE_SPACE, lower=True)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def short_batches(docs: DataFrame) -> DataFrame:
    """``docs`` again. Arrow batches are bounded by rows only, and a row may
    be a very long text, so the session's limit is lowered where it is higher."""
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(docs.sparkSession.conf.get(limit)) <= BATCH_ROWS:
        docs.sparkSession.conf.set(limit, str(BATCH_ROWS))
    return docs


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work``, after which a task gives its memory back. Spark keeps Python
    workers for later tasks, and what an idle one holds is missing elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _TABLES.update(power=_powers(_BASE, 1), inverse=_powers(_INVERSE, 1))
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
            trim(0)

    return run


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (n + 1 offsets,
    from 0). A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column``, at
    least one row each."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


class Words(NamedTuple):
    """``first[d]:first[d + 1]`` are the words of text ``d``; ``start`` and
    ``end`` are byte positions in the buffer."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, kind: ByteClass = SPACED) -> Words:
    inside = kind.in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[:-1][offsets[:-1] < len(data)]
    begins[borders] = inside[borders]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    return Words(np.searchsorted(start, offsets), start, np.flatnonzero(ends) + 1)


#: Different words of about 1,000 bytes and more can share any polynomial modulo 2**64.
POLYNOMIAL_BYTES = 256


def hash_words(data: np.ndarray, words: Words, kind: ByteClass = SPACED) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial in its bytes, then mixed, or
    for very long words a part of a cryptographic one."""
    if not len(words.start):
        return np.zeros(0, np.uint64)
    power, inverse = _tables(len(data))
    sums = np.add.reduceat(kind.value[data] * power, words.start)
    hashes = mix(sums * inverse[words.start])
    for long in np.flatnonzero(words.end - words.start > POLYNOMIAL_BYTES).tolist():
        word = kind.lower[data[words.start[long] : words.end[long]]].tobytes()
        hashes[long] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return hashes


def stretch_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``values[start:end]``; equal rows of values
    have equal hashes wherever they stand."""
    power, inverse = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start], 5)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay inside one text, and
    the index of each one's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(first[1:], np.diff(first))
    start = np.flatnonzero(np.arange(n) + size <= ends[:n])
    return stretch_hashes(hashes, start, start + size), start
