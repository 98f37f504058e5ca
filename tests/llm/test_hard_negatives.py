"""Hard negatives against every score worked out, on vectors made up for the
tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cohortflow.llm.hard_negatives import PackedRows, best, mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, block int"


def _plain(rows, anchors, k, least=80, scale=256):
    usable = lambda r: None not in r and r[1] and all(x is not None and math.isfinite(x) for x in r[1])
    whole = {r[0]: ([math.floor(x * scale) for x in r[1]], r[2]) for r in rows if usable(r)}
    out = []
    for a in anchors:
        if a not in whole:
            continue
        own, label = whole[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v, strict=True)), i, of) for i, (v, of) in whole.items() if i != a and len(v) == len(own))
        for minus, positive, _ in [s for s in scored if s[2] == label][:k]:
            near = [(i, -s) for s, i, of in scored if of != label and least * -minus <= 100 * -s <= 100 * -minus]
            out += [(a, positive, rank, i, -minus, s) for rank, (i, s) in enumerate(near[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 40, "block_anchors": 7}])
def test_hard_negatives_equal_all_scores(spark, blocks):
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, [x + pick.gauss(0, 0.4) for x in pick.choice(centres)], pick.randrange(3)) for i in range(300)]
    rows += [(i, centres[0], i % 2) for i in range(300, 420)]  # ties
    rows += [(500, None, 1), (501, [], 1), (502, [math.nan] * 6, 1), (503, [1.0, None] * 3, 1), (504, centres[0], None), (505, [1.0, 1.0], 1), (506, [0.0] * 6, 2)]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(4)
    asked = [*range(0, 300, 13), 300, 301, *range(500, 507)]
    got = mine_hard_negatives(frame, frame.where(frame.vec_id.isin(asked)), 3, 3, **blocks)
    assert sorted(tuple(r) for r in got.collect()) == _plain(rows, asked, 3)
    none = frame.limit(0)
    assert mine_hard_negatives(none, frame).collect() == mine_hard_negatives(frame, none).collect() == []


@pytest.mark.parametrize(("largest", "fields"), [(3, 5), (256, 2), (40_000, 1), (1 << 28, 1)])
def test_packed_products_are_exact(largest, fields):
    """From many candidates in a number to components beyond a double."""
    numbers = np.random.default_rng(1)
    values, anchors = numbers.integers(-largest, largest + 1, (11, 8)), numbers.integers(-largest, largest + 1, (5, 8))
    values[0], anchors[0] = -largest, largest
    packed = PackedRows(values, largest)
    assert packed.fields == fields
    assert packed.scores(anchors).tolist() == [[sum(int(x) * int(y) for x, y in zip(a, v, strict=True)) for v in values] for a in anchors]


def test_best_keeps_ties_in_order():
    row, column = best(np.array([[5, 7, 7, 7, 1], [1, 2, 3, 4, 5]]), np.array([[True] * 5, [True, True, False, False, False]]), 3)
    assert list(zip(row.tolist(), column.tolist(), strict=True)) == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 0)]
