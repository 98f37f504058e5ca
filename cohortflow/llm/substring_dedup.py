"""Remove passages of words that a document with a smaller id already has.

The words of each text are recompressed: in every round, words or symbols
that stand beside an equal one are named as part of a run, and neighbours
whose names fall on different sides of a coin are named as a pair and become
one symbol. A name is a hash of what it stands for, so equal passages get the
same symbols in their interior everywhere, without any exchange. Symbols of
the last round are the anchors under which repeated passages find each other;
see ``repeats`` for how they are verified.

A round can change a symbol only through its direct neighbours. After r
rounds a passage therefore shares all symbols that lie 2**r - 1 words or more
inside it, and r is chosen so that every window holds at least one.

Defined results: words are runs of anything but ASCII white space, unchanged;
null, empty and short texts lose nothing; rows that share a document id do
not repeat each other; a row without an id loses nothing. All input columns
are returned; columns named like the results are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.repeats import Units, Windows, covered, repeated_windows
from cohortflow.llm.textarrays import chunks, find_words, hash_words, mix, text_buffer


def recompressed(names: np.ndarray, first: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Names and places of the symbols after ``rounds`` rounds over rows of
    names that never mix (``first``: where each row begins)."""
    place = np.arange(len(names))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    in_run = np.zeros(len(names), bool)  # runs keep their names from then on
    for r in range(rounds):
        beside = row[1:] == row[:-1]
        equal = beside & (names[1:] == names[:-1])
        coin = (mix(names, 30 + r) & np.uint64(1)).astype(bool)
        pair = np.append(beside & ~coin[:-1] & coin[1:] & ~in_run[:-1] & ~in_run[1:], False)
        second = np.append(False, pair[:-1]) if len(pair) else pair
        run = (np.append(equal, False) | np.append(False, equal))[: len(names)] & ~pair & ~second & ~in_run
        merged = names.copy()
        merged[run] = mix(names[run], 40)
        left = np.flatnonzero(pair)
        merged[left] = mix(names[left] * np.uint64(3) + mix(names[left + 1], 41), 42)
        kept = ~second
        names, place, row, in_run = merged[kept], place[kept], row[kept], (in_run | run)[kept]
    return names, place


def rounds_for(size: int) -> int:
    """The most rounds after which every window still has a shared symbol."""
    r = 0
    while 2 ** (r + 3) - 3 <= size:
        r += 1
    return r


def word_units(rounds: int) -> Callable[[pa.Array], Units]:
    def units(texts: pa.Array) -> Units:
        data, offsets = text_buffer(texts)
        words = find_words(data, offsets)
        hashes = hash_words(data, words)
        names = np.full(len(hashes), np.uint64(0xFFFFFFFFFFFFFFFF))
        symbols, place = recompressed(hashes, words.first, rounds)
        names[place] = symbols
        return Units(words.first, hashes, names)

    return units


def drop_repeated_passages(docs: DataFrame, size: int = 50) -> DataFrame:
    """``docs`` with ``text`` cut down to the words kept, joined by single
    spaces, plus ``n_words`` (before) and ``n_removed``. A word goes if it
    lies in ``size`` consecutive words that also start in a document with a
    smaller id."""
    rounds = rounds_for(size)
    longest, margin = 2**rounds, 2**rounds - 1
    windows = Windows(size, margin, size - 2 * margin - longest + 1)
    runs = repeated_windows(docs, word_units(rounds), windows, within=False)
    docs = docs.drop("n_words", "n_removed")
    names = [*docs.columns, "n_words", "n_removed"]
    at = names.index("text")
    joined = docs.join(runs, docs["doc_id"].cast("bigint") == runs["doc"], "left").select(*[docs[c] for c in docs.columns], runs["runs"].alias("_runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_buffer(batch.column(at))
            words = find_words(data, offsets)
            n_words = np.diff(words.first)
            gone = np.concatenate([covered(r, size, n) for r, n in zip(batch.column(batch.num_columns - 1).to_pylist(), n_words.tolist(), strict=True)])
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            kept = np.flatnonzero(~gone)
            # each kept word with a space after it, then each text without its last one
            lengths = words.end[kept] - words.start[kept] + 1
            ends = np.cumsum(lengths)
            out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
            source = np.arange(len(out)) + np.repeat(words.start[kept] - ends + lengths, lengths)
            inside = np.ones(len(out), bool)
            inside[ends - 1] = False
            out[inside] = data[source[inside]]
            border = np.concatenate([[0], ends])[np.searchsorted(kept, words.first)].tolist()
            whole = out.tobytes()
            texts = [whole[a : max(a, b - 1)].decode() for a, b in zip(border, border[1:], strict=False)]
            columns = [*batch.columns[:-1], pa.array(n_words), pa.array(removed)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(cut, schema)


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words it had and lost, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
