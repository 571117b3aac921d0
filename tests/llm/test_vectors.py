"""Near-duplicate vectors and hard negatives against plain comparisons of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import hard_negatives as mining
from linkloom.llm import near_vectors as hashing
from linkloom.llm.hard_negatives import exact_scores, hard_negatives, moduli, residues
from linkloom.llm.near_vectors import near_vectors, same_step, shape_of_tables

NAN, INF = float("nan"), float("inf")
SHAPE = "vec_id long, embedding array<float>, label int, block int, root string"


def made_up_vectors(seed: int, groups: list[tuple[int, float]], size: int = 24) -> list[list[float]]:
    """Groups of vectors (how many, how far from their middle), as single-precision values."""
    random = np.random.default_rng(seed)
    rows = []
    for many, noise in groups:
        middle = random.standard_normal(size)
        rows += list(middle + noise * random.standard_normal((many, size)))
    return np.array(rows, np.float32).tolist()


def frame(spark, rows, labels=None):
    """Vectors with columns whose names clash with those the operators use."""
    labels = labels or [0] * len(rows)
    return spark.createDataFrame(
        [(i, v, k, 1, "x") for i, (v, k) in enumerate(zip(rows, labels, strict=True))], SHAPE
    )


def links(rows: list, similarity: float) -> dict[int, tuple[int, int]]:
    def unit(v):
        if not v or None in v or not np.isfinite(v).all() or not np.any(v):
            return None
        return np.array(v, float) / np.linalg.norm(np.array(v, float))

    units = [unit(v) for v in rows]
    near = {i: [j for j, b in enumerate(units) if j != i and a is not None and b is not None
                and len(a) == len(b) and a @ b >= similarity] for i, a in enumerate(units)}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            for j in set(near[todo.pop()]) - seen:
                seen.add(j)
                todo.append(j)
        out[i] = (len(near[i]), min(seen))
    return out


@pytest.mark.parametrize("block", [2048, 8])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hashing, "BLOCK", block)
    monkeypatch.setattr(hashing, "MATES", 16)
    rows = made_up_vectors(1, [(60, 0.1), (30, 0.3), (20, 0.4), *[(1, 0.0)] * 60])
    rows += [rows[0]] * 9 + [[2 * x for x in rows[3]]] + [[-x for x in rows[3]]]
    rows += [None, [], [0.0] * 24, [1.0] * 23 + [None], [NAN] * 24, [INF] + [0.0] * 23]
    rows += [[1.0, 0.0], [1.0, 0.1], [1e30, 0.0]]
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in near_vectors(frame(spark, rows), recall=0.99999).collect()}
    assert got == links(rows, 0.9)


def test_near_vectors_of_odd_tables(spark):
    assert near_vectors(frame(spark, [])).count() == 0
    assert near_vectors(frame(spark, [None, None])).count() == 2
    rows = [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (5, [2.0, -1.0]), (None, [1.0, 2.0])]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(r["component_id"] or 0 for r in got.collect()) == [0, 5, 5, 5]


def test_more_vectors_need_longer_hashes():
    assert 0.87 < same_step(np.sqrt(0.2)) < 0.89 < 1 and same_step(np.sqrt(2)) < 0.64
    small, large = shape_of_tables(1000, 0.9, 0.99), shape_of_tables(10**9, 0.9, 0.99)
    assert small[0] < large[0] and small[1] < large[1]


@pytest.mark.parametrize("size,longest", [(1, 2**24), (64, 400), (64, 2**24), (2500, 2**20)])
def test_scores_are_exact(size, longest):
    random = np.random.default_rng(size)
    part = int(longest / np.sqrt(size)) or 1
    a, b = random.integers(-part, part + 1, (2, 9, size))
    a[0], b[0], b[1] = part, part, -part
    primes = moduli(size, float(longest) ** 2)
    got = exact_scores([residues(a, p) for p in primes], [residues(b, p) for p in primes], primes)
    assert got.tolist() == [[sum(x * y for x, y in zip(p, q, strict=True)) for q in b.tolist()]
                            for p in a.tolist()]


def negatives(rows: list, labels: list, every: int, keep: int) -> set[tuple]:
    fit = {i: np.floor(np.array(v, float) * 256).astype(int) for i, (v, k)
           in enumerate(zip(rows, labels, strict=True))
           if v and k is not None and None not in v and np.isfinite(v).all()}
    found = set()
    for i in fit:
        if i % every:
            continue
        order = sorted((-int(v @ fit[i]), j) for j, v in fit.items() if len(v) == len(fit[i]))
        same = [(-s, j) for s, j in order if labels[j] == labels[i] and j != i][:keep]
        for top, p in same:
            fits = [(-s, j) for s, j in order
                    if labels[j] != labels[i] and 80 * top <= -100 * s <= 100 * top]
            found |= {(i, p, k + 1, j, top, s) for k, (s, j) in enumerate(fits[:keep])}
    return found


@pytest.mark.parametrize("block,stripe,tile", [(16_384, 1 << 18, (512, 2048)), (7, 20, (3, 70))])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block, stripe, tile):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "STRIPE", stripe)
    monkeypatch.setattr(mining, "TILE", tile)
    rows = made_up_vectors(2, [(120, 0.5), (80, 0.8), (40, 2.0)])
    rows += [rows[5]] * 40 + [[-x for x in rows[5]]] * 3  # ties, and scores below zero
    rows += [None, [], [NAN] * 24, [INF] * 24, [None] * 24, [1.0, 2.0], [1.0, 2.5], [1.5, 2.0]]
    labels = [(7 * i) % 3 for i in range(len(rows))]
    labels[4] = labels[10] = None
    got = hard_negatives(frame(spark, rows, labels), F.col("vec_id") % 5 == 0, 3, 3).collect()
    want = negatives(rows, labels, 5, 3)
    assert len(want) > 200 and len(got) == len(want) and set(map(tuple, got)) == want


def test_hard_negatives_of_odd_tables(spark):
    assert hard_negatives(frame(spark, []), F.col("vec_id") == 0).count() == 0
    rows = [(0, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1), (1, [9.0], 2), (2, [1.0], 2), (2, [1.0], 2),
            (3, [1e30], 2), (None, [1.0], 2)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = hard_negatives(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 65536, 65536)]
