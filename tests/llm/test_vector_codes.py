"""Vector codes against plain rounds of assigning and averaging."""

from __future__ import annotations

import math

import numpy as np

from supplylens.llm.vector_codes import compress_vectors, nearest_entries, spread_pivots, _distances


def plain_codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> tuple[list[tuple], np.ndarray]:
    numbers = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = numbers[:entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        away = ((numbers[:, :, None] - books[None]) ** 2).sum(-1)
        which = away.argmin(2)
        if last:
            return [(r[0], "".join(f"{c:02x}" for c in w), int(a)) for r, w, a in zip(rows, which, away.min(2).sum(1))], books
        for p in range(parts):
            for e in set(which[:, p].tolist()):
                own = numbers[which[:, p] == e, p]
                books[p, e] = own.sum(0) // len(own)


def test_codes_equal_plain_rounds(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(0, 1, (6, 12))
    rows = [(i, (centres[i % 6] + chance.normal(0, 0.1, 12)).tolist(), i % 3) for i in range(900)]
    rows[40:44] = [(i, rows[3][1], None) for i in range(40, 44)]
    odd = [(950, None, 1), (951, [None] * 12, 1), (952, [float("nan")] * 12, 1), (953, [float("inf")] * 12, 1), (954, [1.0], 1), (955, [], 1), (None, rows[0][1], 1), (956, [1e9] * 12, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, vector array<double>, label int, code string").repartition(5)
    found = compress_vectors(table, parts=3, entries=8, rounds=4)
    expected, books = plain_codes(rows, 3, 8, 4)
    assert sorted((r.vec_id, r.code, r.error) for r in found.codes.collect()) == expected
    assert (found.codebooks == books).all()


def test_pivots_prune_and_lose_nothing():
    chance = np.random.default_rng(6)
    centres = chance.integers(-50_000, 50_000, (16, 8))
    parts = centres[chance.integers(0, 16, 2000)] + chance.integers(-500, 500, (2000, 8))
    pivots = spread_pivots(centres)
    which, away, tried = nearest_entries(parts, _distances(parts, pivots), centres, pivots)
    exact = ((parts[:, None] - centres[None]) ** 2).sum(-1)
    assert (which == exact.argmin(1)).all() and (away == exact.min(1)).all()
    assert tried < 3 * len(parts)


def test_few_repeated_and_no_vectors(spark):
    kind = "vec_id long, vector array<float>, label string"
    rows = [(1, [0.5, -0.25, 1.0], None)] * 3 + [(2, [0.5, 0.25, 1.0], "a")]
    found = compress_vectors(spark.createDataFrame(rows, kind), parts=2)
    assert sorted(tuple(r) for r in found.codes.collect()) == [(1, None, "0000", 0)] * 3 + [(2, "a", "0300", 0)]
    assert found.codebooks.shape == (2, 4, 2)
    nothing = compress_vectors(spark.createDataFrame([], kind))
    assert nothing.codes.count() == 0 and nothing.codebooks.size == 0
