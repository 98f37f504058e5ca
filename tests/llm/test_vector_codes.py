"""Codes and codebooks against plain rounds, on vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortflow.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, salt int"


def _vectors(n: int, width: int) -> list[tuple]:
    pick = random.Random(n)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for i in range(n):
        near = centres[0] if i % 3 == 0 else pick.choice(centres)  # a third of all rows are one vector
        rows.append((i * 3 + 1, [x + (0 if i % 3 == 0 else pick.gauss(0, 0.3)) for x in near], pick.choice([None, 1, 2])))
    return rows


def _plain(rows, parts, entries, rounds, scale=4096):
    """The same rounds over one list of vectors."""
    good = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    good.sort(key=lambda r: r[0])
    whole = np.array([[math.floor(float(np.float32(x)) * scale) for x in r[1]] for r in good])
    codes, books = [], []
    for part in np.split(whole, parts, axis=1):
        book = part[:entries].copy()
        for turn in range(rounds + 1):
            distance = np.square(part[:, None] - book).sum(axis=2)
            chosen = distance.argmin(axis=1)
            if turn < rounds:
                for e in set(chosen.tolist()):
                    book[e] = part[chosen == e].sum(axis=0) // (chosen == e).sum()
        codes.append((chosen, distance.min(axis=1)))
        books.append(book)
    text = ["".join(f"{c[i]:02x}" for c, _ in codes) for i in range(len(good))]
    return {r[0]: (text[i], sum(int(d[i]) for _, d in codes)) for i, r in enumerate(good)}, books


@pytest.mark.parametrize("members", [vector_codes.MEMBERS, 150])
def test_codes_equal_plain_rounds(spark, monkeypatch, members):
    monkeypatch.setattr(vector_codes, "MEMBERS", members)
    rows = _vectors(700, 12)
    odd = [(2, None, 1), (5, [], 1), (8, [1.0, None] * 6, 1), (11, [math.nan] * 12, 1), (14, [math.inf] * 12, None)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows + odd], SCHEMA).repartition(5)
    books = vector_codes.learn_codebooks(frame, parts=4, entries=7, rounds=5)
    want, plain_books = _plain(rows, 4, 7, 5)
    assert all(np.array_equal(a, b) for a, b in zip(books, plain_books, strict=True))
    got = {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(frame, books, "label").collect()}
    assert got == want


def test_few_repeated_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (4, [5.0, 5.0, 5.0], 1), (9, [1.0], 1), (None, [1.0, 1.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)
    books = vector_codes.learn_codebooks(frame, parts=2)
    assert [book.shape for book in books] == [(3, 1), (3, 2)]
    got = sorted(tuple(r) for r in vector_codes.encode_vectors(frame, books).collect())
    assert got == [(1, "0000", 0), (1, "0000", 0), (4, "0202", 0)]
    none = frame.limit(0)
    assert vector_codes.encode_vectors(none, vector_codes.learn_codebooks(none)).collect() == []


def test_only_members_that_change_entry_travel(spark):
    """The other side of the union keeps its place, so nothing is dealt anew."""
    start = [np.array([[0], [10]]), np.array([[0], [10]])]
    blocks = [((p, e, 0), np.array([[10 * e], [10 * e + 1]], np.int32)) for p in (0, 1) for e in (0, 1)]
    members = spark.sparkContext.parallelize(blocks).partitionBy(6, vector_codes._owner)
    moved = vector_codes._moved(members, [start[0], np.array([[0], [1]])], 6)
    assert moved.partitioner == members.partitioner and moved.getNumPartitions() == 6
    got = {key: sorted(block.ravel().tolist()) for key, block in moved.collect()}
    assert got == {(0, 0, 0): [0, 1], (0, 1, 0): [10, 11], (1, 0, 0): [0], (1, 1, 0): [1, 10, 11]}


def test_registered_embeddings(spark, data_root):
    tables = f"{data_root}/odd"
    source = [tuple(r) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, books = _plain(source, 8, 16, 6)
    labels = {r[0]: r[2] for r in source}
    total: dict = {}
    for i, (_, error) in want.items():
        total[labels[i]] = total.get(labels[i], 0) + error
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes.embedding_codes(spark, tables).collect()}
    assert got == {i: (code, error, total[labels[i]], vector_codes.digest(books)) for i, (code, error) in want.items()}
