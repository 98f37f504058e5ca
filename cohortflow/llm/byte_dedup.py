"""Remove every byte string that already stands earlier in the corpus.

Texts are compared as UTF-8 bytes, so a repeat is found wherever it begins,
inside a word or a character. A byte goes if it lies in ``size`` consecutive
bytes that also start in a document with a smaller id or earlier in its own
text. The anchors under which repeats find each other (see ``repeats``) are
the ``SEED`` bytes of smallest hash in each window.

Defined results: null, empty and short texts lose nothing; rows that share a
document id are compared by the place in their text; a row without an id
loses nothing. All input columns are returned; columns named like the results
are replaced. What is kept may begin or end inside a character and is
therefore binary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.repeats import Units, Windows, covered, repeated_windows
from cohortflow.llm.textarrays import byte_class, chunks, stretch_hashes, text_buffer

SEED = 40
_VALUES = byte_class(b"", lower=False).value


def byte_units(texts: pa.Array) -> Units:
    """Every byte, named by the ``SEED`` bytes that begin with it."""
    data, offsets = text_buffer(texts)
    values = _VALUES[data]
    start = np.arange(len(values))
    return Units(offsets, values, stretch_hashes(values, start, np.minimum(start + SEED, len(values))))


def drop_repeated_bytes(docs: DataFrame, size: int = 100) -> DataFrame:
    """``docs`` plus ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed)
    and ``kept`` (the other bytes)."""
    added = [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())]
    runs = repeated_windows(docs, byte_units, Windows(size, 0, size - SEED + 1), within=True)
    docs = docs.drop(*[f.name for f in added])
    names = [*docs.columns, *[f.name for f in added]]
    at = names.index("text")
    joined = docs.join(runs, docs["doc_id"].cast("bigint") == runs["doc"], "left").select(*[docs[c] for c in docs.columns], runs["runs"].alias("_runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_buffer(batch.column(at))
            removed, spans, kept = [], [], []
            for runs, a, b in zip(batch.column(batch.num_columns - 1).to_pylist(), offsets, offsets[1:], strict=False):
                if runs:
                    gone = covered(runs, size, int(b - a))
                    removed.append(int(gone.sum()))
                    spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                    kept.append(data[a:b][~gone].tobytes())
                else:
                    removed.append(0)
                    spans.append(0)
                    kept.append(data[a:b].tobytes())
            columns = [pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names)

    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, *added]))


def byte_string_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes it had and lost, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
