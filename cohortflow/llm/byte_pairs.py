"""Byte-level BPE: texts to ids and back, in linear time.

A text is split by the vocabulary's pattern and each match is encoded on its
own. Merging bytes by rank always ends in the one row of tokens in which every
two neighbours *fit*: merged together, their bytes end as the same two tokens.
So one walk over a match is enough. An automaton over all tokens names those
that end at each byte, the longest first; the one that fits the last token of
the stretch before it ends the encoding up to there. Reading back from the end
gives the ids. Which neighbours fit is worked out once per pair and remembered,
and so are whole matches, because most words recur.

Bytes are held as Latin-1 text, one character each, since the automaton works
on text.

Defined results: a null or empty text has no ids; strings of special tokens
are ordinary text; repeated rows are encoded each; only ``doc_id`` and
``text`` are read, so other columns cannot clash. A very long text is split
between two words, where the pattern always splits, and worked on in parts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.subwords import SPLIT, vocabulary_file
from cohortflow.llm.textarrays import chunks, short_batches

#: Matches, and pairs of tokens, that a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Longest part of a text that is split at once, in characters, up to the next space between words.
PART = 1 << 18

# The pattern means the Unicode property; the shorthand of this library also takes four control characters.
_SPLIT = regex.compile(SPLIT.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
_BETWEEN_WORDS = regex.compile(r"(?<=\p{L}) (?=\p{L})")


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens, one a line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class _Remembered(dict):
    """Answers of ``work``, each found once until there are too many. Those
    for very long matches are not kept."""

    def __init__(self, work):
        self.work = work

    def __missing__(self, key):
        found = self.work(key)
        if len(key) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class BytePairs:
    """Encoder and decoder for one file of ranks."""

    _loaded: dict[str, BytePairs] = {}

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.text = [token.decode("latin-1") for token in self.tokens]
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.fitting = _Remembered(self._fit)
        self.matches = _Remembered(self._encode)

    @classmethod
    def of(cls, path: str) -> BytePairs:
        """The worker's own encoder for this file, loaded once."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(read_ranks(path))
        return cls._loaded[path]

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds the tokens that end at each byte, with their lengths."""
        found = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            found.add_word(token, (rank, len(token)))
        found.make_automaton()
        return found

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether merging the bytes of two tokens never crosses their border."""
        left, right = self.text[pair[0]], self.text[pair[1]]
        parts, border = [*left, *right], len(left)
        while True:
            rank, at = min((self.ranks.get(a + b, len(self.tokens)), i) for i, (a, b) in enumerate(pairwise(parts)))
            if rank == len(self.tokens):
                return True
            if at == border - 1:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border

    def _encode(self, match: str) -> tuple[int, ...]:
        """The ids of one match of the pattern."""
        data = match.encode().decode("latin-1")
        if data in self.ranks:
            return (self.ranks[data],)
        last = [-1] * (len(data) + 1)  # the token that ends the encoding up to each byte
        for end, (token, length) in self.endings.iter(data):
            end += 1
            if last[end] < 0 and (end == length or self.fitting[last[end - length], token]):
                last[end] = token
        ids, at = [], len(data)
        while at:
            ids.append(last[at])
            at -= len(self.text[last[at]])
        return tuple(reversed(ids))

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        found = (map(self.matches.__getitem__, _SPLIT.findall(part)) for part in _parts(text))
        return np.fromiter(chain.from_iterable(chain.from_iterable(found)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _parts(text: str) -> Iterator[str]:
    """A text in parts that no match of the pattern crosses."""
    at = 0
    while len(text) - at > PART and (gap := _BETWEEN_WORDS.search(text, at + PART)):
        yield text[at : gap.start()]
        at = gap.start()
    yield text[at:] if at else text


def _id_type(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def encode_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids) for each row of ``docs``. ``ranks`` is the path of a file
    of ranks that every executor can open."""
    path = ranks or vocabulary_file("byte_bpe_50k.tiktoken")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairs.of(path)
        for batch in chunks(batches):
            ids = [encoder.encode(text or "") for text in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    return short_batches(docs).select("doc_id", "text").mapInArrow(encode, f"doc_id {_id_type(docs)}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) for each row of (doc_id, ids): the bytes that
    the ids stand for. Null ids give no bytes."""
    path = ranks or vocabulary_file("byte_bpe_50k.tiktoken")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairs.of(path)
        for batch in batches:
            decoded = pa.array([encoder.decode(ids.as_py() or ()) for ids in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return short_batches(encoded).select("doc_id", "ids").mapInArrow(decode, f"doc_id {_id_type(encoded)}, ids array<int>, decoded binary")


def byte_pair_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids, as their number and digest, and the digest of
    the bytes decoded from them."""
    coded = decode_ids(encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet")))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
