"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in that part's codebook.

The codebooks are learned with Lloyd's rounds over members that stay where
they are. The parts of all vectors are dealt out by (position, entry, salt),
so each task owns the members of a few entries. In a round the owners add up
their resident members, the sums give the new entries, and the owners look for
the nearest entry of each member. Only the members whose entry changed travel
in the next shuffle; the others are not moved, which Spark knows because both
sides of the union share one partitioner. DataFrames cannot leave rows in
place, so this is RDD code over blocks of numpy rows.

Whole batches of vectors share a salt, and there are enough salts that an entry
which attracts every vector still has many owners. Members hold no ids: once
the codebooks, a few thousand numbers, are final, one pass over the vectors
gives codes and errors. Rounds are cached, never cut from their lineage, so
lost members are worked out again from the stored vectors.

Everything is done in whole numbers: a component x counts as floor(scale * x),
which must stay below 2**27 in size.

Defined results: rows whose id or vector is null, or whose vector is empty,
holds null or non-finite components or has another length than that of the
smallest id, get no code. Ties go to the entry with the lower number. Repeated
rows count as often as they occur. With fewer vectors than entries, each is an
entry; an empty table gives no codes. Columns that are not named are not read;
those to keep must not be called ``code`` or ``error``. A length that the parts
do not divide makes some parts one longer.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm.exact_search import _usable
from cohortflow.session import stored

#: Members that a task owns, about, and at most of one (position, entry, salt).
MEMBERS = 50_000

Key = tuple[int, int, int]
Codebooks = list[np.ndarray]  # per position: a row per entry


def _owner(key: Key) -> int:
    """Neighbouring salts, entries and positions go to different tasks."""
    position, entry, salt = key
    return position * 1_000_003 + entry * 8_191 + salt


def _cuts(length: int, parts: int) -> list[slice]:
    """Where a vector is cut into parts."""
    edges = [length * p // parts for p in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:], strict=False)]


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``members`` the nearest entry, and its squared distance."""
    best = np.full(len(members), np.iinfo(np.int64).max)
    chosen = np.zeros(len(members), np.int64)
    for number, entry in enumerate(entries):
        distance = np.square(members - entry).sum(axis=1)
        closer = distance < best
        best[closer], chosen[closer] = distance[closer], number
    return chosen, best


def _dealt(position: int, salt: int, members: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[Key, np.ndarray]]:
    """Blocks of members by the entry they chose."""
    order = np.argsort(chosen, kind="stable")
    used, first = np.unique(chosen[order], return_index=True)
    for entry, rows in zip(used.tolist(), np.split(order, first[1:]), strict=True):
        yield (position, entry, salt), members[rows]


def _joined(blocks: Iterable[tuple[Key, np.ndarray]]) -> Iterator[tuple[Key, np.ndarray]]:
    """The blocks again, those of one key put together."""
    held: dict[Key, list[np.ndarray]] = {}
    for key, block in blocks:
        held.setdefault(key, []).append(block)
    while held:
        key, own = held.popitem()
        yield key, np.concatenate(own)


def _members(vectors: DataFrame, codebooks: Codebooks, tasks: int, salts: int) -> RDD:
    """The parts of all vectors in blocks, at the owners of their first choice."""
    width = sum(book.shape[1] for book in codebooks)
    cuts = _cuts(width, len(codebooks))

    def first_choice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            salt = (TaskContext.get().partitionId() + 7919 * number) % salts
            rows = batch.column(0).flatten().to_numpy().reshape(-1, width)
            out = []
            for position, (cut, book) in enumerate(zip(cuts, codebooks, strict=True)):
                out += _dealt(position, salt, rows[:, cut], nearest(rows[:, cut], book)[0])
            keys = pa.array([list(key) for key, _ in out], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([keys, pa.array([block.astype("<i4").tobytes() for _, block in out], pa.binary())], ["key", "block"])

    def unpacked(row) -> tuple[Key, np.ndarray]:
        cut = cuts[row.key[0]]
        return tuple(row.key), np.frombuffer(row.block, "<i4").reshape(-1, cut.stop - cut.start)

    packed = vectors.select("vector").mapInArrow(first_choice, "key array<bigint>, block binary")
    return packed.rdd.map(unpacked).partitionBy(tasks, _owner).mapPartitions(_joined, preservesPartitioning=True)


def _moved(members: RDD, codebooks: Codebooks, tasks: int) -> RDD:
    """The members with their owners: those that choose another entry go to
    the tasks of that entry, the rest remain where they are."""

    def choose(blocks: Iterable[tuple[Key, np.ndarray]], leave: bool) -> Iterator[tuple[Key, np.ndarray]]:
        for (position, entry, salt), block in blocks:
            chosen, _ = nearest(block.astype(np.int64), codebooks[position])
            own = chosen == entry
            if leave and not own.all():
                yield from _dealt(position, salt, block[~own], chosen[~own])
            elif not leave and own.any():
                yield (position, entry, salt), block[own]

    stay = members.mapPartitions(lambda blocks: choose(blocks, False), preservesPartitioning=True)
    leave = members.mapPartitions(lambda blocks: choose(blocks, True)).partitionBy(tasks, _owner)
    return stay.union(leave).mapPartitions(_joined, preservesPartitioning=True)


def _whole(vectors: DataFrame, scale: int, *others: str) -> DataFrame:
    """The usable rows of (vec_id, embedding) with ``vector`` in whole numbers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select("vec_id", *others, whole.alias("vector"))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Codebooks:
    """``parts`` codebooks of up to 256 ``entries`` for ``vectors`` (vec_id,
    embedding), beginning with the vectors of the smallest ids. In each round
    every part chooses its nearest entry, and each chosen entry becomes the
    mean of its parts, rounded down."""
    kept = _whole(vectors, scale)
    width = kept.agg(F.min_by(F.size("vector"), "vec_id")).first()[0] or 1
    kept = kept.where(F.size("vector") == width)
    start = np.array([r.vector for r in kept.orderBy("vec_id", "vector").limit(entries).collect()], np.int64).reshape(-1, width)
    codebooks = [start[:, cut] for cut in _cuts(width, parts)]
    if not len(start):
        return codebooks
    n = kept.count()
    tasks, salts = math.ceil(n * parts / MEMBERS), math.ceil(n / MEMBERS)
    members, before = _members(kept, codebooks, tasks, salts), None
    for number in range(rounds):
        if number:
            before, members = members, _moved(members, codebooks, tasks)
        members = members.persist(StorageLevel.MEMORY_AND_DISK)
        sums = members.map(lambda kb: (kb[0][:2], (kb[1].sum(axis=0, dtype=np.int64), len(kb[1]))))
        sums = sums.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])).collect()  # a row per entry
        codebooks = [book.copy() for book in codebooks]
        for (position, entry), (total, count) in sums:
            codebooks[position][entry] = total // count
        if before:
            before.unpersist()
    members.unpersist()
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, *keep: str, scale: int = 4096) -> DataFrame:
    """(vec_id, the columns to ``keep``, code, error) per vector: ``code`` has
    two hex digits for each part, ``error`` is the squared distance to the
    entries."""
    width = sum(book.shape[1] for book in codebooks)
    cuts = _cuts(width, len(codebooks))
    kept = _whole(vectors, scale, *keep).where(F.size("vector") == width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(batch.num_columns - 1).flatten().to_numpy().reshape(-1, width)
            found = [nearest(rows[:, cut], book) for cut, book in zip(cuts, codebooks, strict=True)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(error)], ["vec_id", *keep, "code", "error"]
            )

    fields = [f"`{name}` {kept.schema[name].dataType.simpleString()}" for name in ("vec_id", *keep)]
    return kept.mapInArrow(encode, ", ".join([*fields, "code string", "error bigint"]))


def digest(codebooks: Codebooks) -> str:
    """SHA-256 of all components by part, entry and place in the part."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, with its own error and that of all
    embeddings of its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    codebooks = learn_codebooks(vectors)
    rows = stored(spark, encode_vectors(vectors, codebooks, "label"), "vector_codes")
    errors = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256")
    )
