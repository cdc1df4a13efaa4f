"""Clusters and hard negatives against brute force, on vectors made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from rowtide.llm import clustering, negatives, tables
from rowtide.session import materialize

SCHEMA = "name long, numbers array<double>, label int, id string, vector int, cluster int"


def table(spark, rows):
    tables.ship_package(spark)
    return materialize(spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA), "test-vectors")


def made_up(count, seed, size=6):
    """Vectors in a few clouds, some of them equal, beside rows that take no part."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        near = rng.randrange(5)
        numbers = [rng.gauss(near if d == near else 0, 0.4) for d in range(size)]
        rows.append((i, rows[-1][1] if i % 9 == 4 else numbers, near % 3))
    odd = [None, [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] * size]
    return rows, [(count + k, v, 1) for k, v in enumerate(odd)]


def lloyd(ids, vectors, clusters, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"3:{ids[i]}".encode()).hexdigest())[:clusters]
    centroids = [vectors[i] for i in first]
    for turn in range(rounds + 1):
        apart = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for v in vectors]
        nearest = [d.index(min(d)) for d in apart]
        if turn < rounds:
            for k in set(nearest):
                own = [v for v, n in zip(vectors, nearest) if n == k]
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    return nearest, [min(d) for d in apart], centroids


@pytest.mark.parametrize("count", [3, 200])
def test_clusters_equal_plain_rounds(spark, count):
    rows, odd = made_up(count, count)
    got = clustering.cluster(table(spark, rows + odd), "name", "numbers", dimensions=6, rounds=4, scale=50).collect()
    vectors = [[int(np.floor(50 * x)) for x in r[1]] for r in rows]
    nearest, apart, centroids = lloyd([r[0] for r in rows], vectors, 8, 4)
    inside = {k: sum(d for d, n in zip(apart, nearest) if n == k) for k in set(nearest)}
    want = [(i, k, d, inside[k], sum(apart), centroids[k]) for i, (k, d) in enumerate(zip(nearest, apart))]
    assert sorted(tuple(r) for r in got) == want


def test_clusters_of_nothing_and_of_repeated_rows(spark):
    assert clustering.cluster(table(spark, []), "name", "numbers", dimensions=6).collect() == []
    rows = [(None, [1.0] * 6, 1), (5, [1.0] * 6, 1), (5, [1.0] * 6, 1)]
    got = clustering.cluster(table(spark, rows), "name", "numbers", dimensions=6).collect()
    assert [(r["cluster"], r["distance"], r["inertia"]) for r in got] == [(0, 0, 0)] * 3


def test_short_distances_never_exceed_true_ones():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-9, 9, (500, 12)), rng.integers(-9, 9, (7, 12))
    axes = np.linalg.qr(rng.normal(size=(12, 3)))[0]
    number, distance = clustering.nearest_centroids(vectors, clustering.rotated(vectors, axes), centroids, axes)
    true = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (number == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()


@pytest.mark.parametrize("largest", [1, 65_536, 10**12])
def test_products_of_remainders_are_exact(largest):
    rng = np.random.default_rng(2)
    size = int((largest / 20) ** 0.5)
    left, right = (rng.integers(-size - 1, size + 1, (n, 20)) for n in (15, 9))
    primes = negatives.moduli(20, 20 * (size + 1) ** 2)
    got = negatives.exact_scores(negatives.residues(left, primes), negatives.residues(right, primes), primes)
    assert (got == left @ right.T).all()


def mined(rows, asked, k=5, n=3):
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    label = {i: g for i, _, g in rows}
    out = set()
    for anchor in asked:
        score = {i: sum(a * b for a, b in zip(v, vectors[anchor])) for i, v in vectors.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[anchor] and i != anchor][:k]:
            hard = [i for i in order if label[i] != label[anchor] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(anchor, p, r + 1, i, score[p], score[i]) for r, i in enumerate(hard[:n])}
    return out


@pytest.mark.parametrize("page_rows", [40, 20_000])
def test_hard_negatives(spark, monkeypatch, page_rows):
    monkeypatch.setattr(negatives, "PAGE_ROWS", page_rows)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", page_rows // 4)
    rows, odd = made_up(300, 8)
    unusable = [r for r in odd if not r[1] or len(r[1]) == 6] + [(900, [1.0] * 6, None), (None, [1.0] * 6, 1)]
    whole = table(spark, rows + unusable + rows[:7])
    got = negatives.hard_negatives(whole, whole.where("name % 10 = 0"), "name", "numbers").collect()
    want = mined(rows, range(0, 300, 10))
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_of_little(spark):
    for rows in ([], [(0, [1.0, 2.0], 1)], [(0, [1.0, 2.0], 1), (1, [1.0, 2.0], 1)], [(0, [0.0, 0.0], 1), (1, [0.0, 0.0], 2)]):
        whole = table(spark, rows)
        assert negatives.hard_negatives(whole, whole, "name", "numbers").collect() == []
