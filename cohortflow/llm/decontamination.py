"""Find benchmark questions and answers inside documents.

Item texts are normalised (A-Z lower-cased, words of letters and digits) and
cut into windows of ``size`` consecutive words; a shorter item is one window.
One Aho-Corasick automaton holds all windows and scans each normalised text
once. Every normalised word remembers where it came from, so hits are given
as character spans of the original text.

An automaton takes the items of at most ``automaton_bytes`` of text; a larger
benchmark is dealt over several automata, each run over the texts in turn.

Defined results: null and wordless texts and items have no words and match
nothing; repeated items count once by their id; an item without an id marks
words but is not listed; repeated documents are each scanned. All input
columns are returned; columns named like the results are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.textarrays import Words, byte_class, chunks, find_words, short_batches, text_buffer, tidy

_SEPARATORS = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122 or 65 <= b <= 90))
PLAIN_WORDS = byte_class(_SEPARATORS, lower=True)
RESULTS = ("n_words", "hits", "items")


def normalised(data: np.ndarray, words: Words) -> tuple[str, np.ndarray]:
    """All words in a row, each after one space, one character a byte; and
    the place of each word's space."""
    lengths = words.end - words.start
    place = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int(lengths.sum()) + len(lengths) + 1, 32, np.uint8)
    inside = np.flatnonzero(PLAIN_WORDS.in_word[data])
    out[np.arange(len(inside)) + np.repeat(np.arange(1, len(lengths) + 1), lengths)] = PLAIN_WORDS.lower[data[inside]]
    return out.tobytes().decode("latin-1"), place


def item_windows(texts: list[str | None], size: int) -> list[tuple[str, int, int]]:
    """(window with a space around each word, words in it, item) of each item."""
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    words = find_words(data, offsets, PLAIN_WORDS)
    text, place = normalised(data, words)
    place = np.append(place, len(text) - 1)
    out = []
    for item, (a, b) in enumerate(zip(words.first, words.first[1:], strict=False)):
        for first in range(a, max(b - size, a) + 1 if b > a else a):
            last = min(first + size, b)
            out.append((text[place[first] : place[last] + 1], int(last - first), item))
    return out


def _automaton(windows: list[tuple[str, int, int]]) -> ahocorasick.Automaton:
    held: dict[str, tuple[int, list[int]]] = {}
    for text, n, item in windows:
        held.setdefault(text, (n, []))[1].append(item)
    found = ahocorasick.Automaton()
    for text, (n, items) in held.items():
        found.add_word(text, (len(text), n, sorted(set(items))))
    found.make_automaton()
    return found


def _scan(batch: pa.RecordBatch, at: int, automaton: ahocorasick.Automaton, ids: list[str | None]) -> tuple[np.ndarray, list, list]:
    """Per text: words, hit runs (first and last word, characters), items."""
    data, offsets = text_buffer(batch.column(at))
    words = find_words(data, offsets, PLAIN_WORDS)
    text, place = normalised(data, words)
    ends, lengths, sizes, which = [], [], [], []
    for end, (length, n, items) in automaton.iter(text):
        ends.append(end)
        lengths.append(length)
        sizes.append(n)
        which.append(items)
    first = np.searchsorted(place, np.array(ends, np.int64) - np.array(lengths, np.int64) + 1)
    last = first + np.array(sizes, np.int64)
    row = np.searchsorted(words.first, first, side="right") - 1
    within = last <= words.first[1:][row] if len(row) else np.zeros(0, bool)
    hits: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    items: list[set] = [set() for _ in range(batch.num_rows)]
    for r, k in zip(row[within], np.flatnonzero(within), strict=True):
        items[r].update(ids[i] for i in which[k] if ids[i] is not None)
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, first[within], 1)
    np.add.at(change, last[within], -1)
    covered = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    covered_row = np.searchsorted(words.first, np.arange(len(words.start)), side="right") - 1 if covered.any() else None
    if covered_row is not None:
        border = np.concatenate([[True], covered_row[1:] != covered_row[:-1], [True]])
        begins = np.flatnonzero(covered[1:-1] & (~covered[:-2] | border[:-1]))
        stops = np.flatnonzero(covered[1:-1] & (~covered[2:] | border[1:]))
        for a, b in zip(begins, stops, strict=True):
            r, origin = covered_row[a], offsets[covered_row[a]]
            before = data[origin : words.start[a]]
            inside = data[words.start[a] : words.end[b]]
            start = int(np.count_nonzero((before & 0xC0) != 0x80))
            end = start + int(np.count_nonzero((inside & 0xC0) != 0x80))
            hits[r].append({"first_word": int(a - words.first[r]), "last_word": int(b - words.first[r]), "start": start, "end": end})
    return np.diff(words.first), hits, [sorted(s) for s in items]


def _joined(old: list[dict], new: list[dict]) -> list[dict]:
    """Runs of hit words from two scans as one list without overlaps."""
    out: list[dict] = []
    for run in sorted(old + new, key=lambda r: (r["first_word"], r["last_word"])):
        if out and run["first_word"] <= out[-1]["last_word"]:
            if run["last_word"] > out[-1]["last_word"]:
                out[-1] |= {"last_word": run["last_word"], "end": run["end"]}
        else:
            out.append(dict(run))
    return out


_HIT = T.StructType([T.StructField(n, T.LongType()) for n in ("first_word", "last_word", "start", "end")])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10, automaton_bytes: int = 1 << 18) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (runs of covered words: first and
    last word, start and end character) and ``items`` (ids, as strings, of
    the items with a window in the text)."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, math.ceil(2 * total / automaton_bytes)) if total > automaton_bytes else 1
    docs = short_batches(docs).drop(*RESULTS)
    at, width = docs.columns.index("text"), len(docs.columns)
    added = [T.StructField("n_words", T.LongType()), T.StructField("hits", T.ArrayType(_HIT)), T.StructField("items", T.ArrayType(T.StringType()))]
    schema = T.StructType([*docs.schema.fields, *added])
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()  # bounded by automaton_bytes
        known = docs.sparkSession.sparkContext.broadcast(([r[0] for r in part], item_windows([r[1] for r in part], size)))

        def scanned(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            ids, windows = known.value
            automaton = _automaton(windows)
            types = [pa.int64(), pa.list_(pa.struct([(n, pa.int64()) for n in _HIT.names])), pa.list_(pa.string())]
            for batch in chunks(batches):
                if windows:
                    n_words, hits, found = _scan(batch, at, automaton, ids)
                else:
                    n_words = np.diff(find_words(*text_buffer(batch.column(at)), PLAIN_WORDS).first)
                    hits, found = [[]] * batch.num_rows, [[]] * batch.num_rows
                if batch.num_columns > width:  # an earlier automaton's hits
                    hits = [_joined(a, b) for a, b in zip(batch.column(width + 1).to_pylist(), hits, strict=True)]
                    found = [sorted({*a, *b}) for a, b in zip(batch.column(width + 2).to_pylist(), found, strict=True)]
                columns = [pa.array(v, t) for v, t in zip((n_words, hits, found), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:width], *columns], schema.names)

        docs = docs.mapInArrow(tidy(scanned), schema)
    return docs


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark text, and which
    items they come from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["last_word"] - h["first_word"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )
