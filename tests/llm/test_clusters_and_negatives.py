"""Clusters and hard negatives against plain versions over all pairs."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from waypoint.llm import hard_negatives as mining
from waypoint.llm.centroid_clusters import Simplex, cluster_vectors, possible
from waypoint.llm.hard_negatives import Fields, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, slot int"


@pytest.fixture(scope="module")
def rows():
    """Invented vectors in loose groups, with copies, ties and rows that take no part."""
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(7, 12))
    vectors = [(centres[i % 7] + rng.normal(size=12) * 0.6).astype(np.float32).tolist() for i in range(240)]
    vectors += [vectors[3]] * 9 + [[0.0] * 12] * 2
    vectors += [None, [float("nan")] * 12, [1.0, None] + [0.0] * 10, [float("inf")] * 12, [], [1.0], [1e30] * 12]
    return [(i * 5 - 100, v, None if i % 31 == 5 else i % 4, "x", 0) for i, v in enumerate(vectors)]


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) and abs(x) < 1000 for x in v)


def test_clusters(spark, rows):
    known = {i: [int(np.floor(64 * x)) for x in v] for i, v, *_ in rows if usable(v) and len(v) == 12}
    centroids = [known[i] for i in sorted(known, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:9]]
    for turn in range(4):
        away = {i: min((sum((x - y) ** 2 for x, y in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in known.items()}
        if turn < 3:
            for n in range(9):
                own = [known[i] for i in known if away[i][1] == n]
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)] or centroids[n]
    inertia = [sum(d for d, c in away.values() if c == n) for n in range(9)]
    expected = {(i, c, d, inertia[c], sum(inertia), tuple(centroids[c])) for i, (d, c) in away.items()}
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), k=9, width=12).collect()
    assert {(*r[:5], tuple(r.centroid)) for r in got} == expected
    assert len(got) == len(expected)


def test_bounds_prune(rows):
    """Bounds never lose the nearest centroid, and they leave few others."""
    vectors = np.array([np.floor(np.array(v) * 64) for _, v, *_ in rows if usable(v) and len(v) == 12])
    simplex = Simplex(vectors[:9])
    left = possible(simplex.apexes(vectors), simplex.apexes(vectors[:9] + 3))
    exact = ((vectors[:, None] - (vectors[:9] + 3)) ** 2).sum(2)
    assert left[np.arange(len(vectors)), exact.argmin(1)].all()
    assert left.mean() < 0.5


def test_few_vectors_to_cluster(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0], 0, "", 0)] * 3 + [(None, [0.0, 1.0], 0, "", 0)], SCHEMA)
    got = cluster_vectors(frame, k=3, width=2).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance, r.inertia) for r in got) == [(0, 0, 0, 0), *[(1, 1, 0, 0)] * 3]
    assert cluster_vectors(frame.where("vec_id = 2"), k=3, width=2).collect() == []


@pytest.mark.parametrize("peak", [3, 120, 5000, 1 << 24])
def test_packed_products(peak):
    rng = np.random.default_rng(peak)
    a, b = rng.integers(-peak, peak + 1, (5, 16)), rng.integers(-peak, peak + 1, (23, 16))
    a[0], b[0], b[1] = peak, peak, -peak
    assert (Fields(16, peak).scores(a.astype(np.int32), b.astype(np.int32)) == a @ b.T).all()


@pytest.mark.parametrize("chunk", [16 << 20, 600])
def test_hard_negatives(spark, rows, monkeypatch, chunk):
    monkeypatch.setattr(mining, "CHUNK_BYTES", chunk)
    known = {i: (label, np.floor(np.pad(np.array(v, float), (0, 12 - len(v))) * 256).astype(int))
             for i, v, label, *_ in rows if usable(v) and label is not None}
    expected = set()
    for a in (i for i in known if i % 20 == 0):
        label, own = known[a]
        ranked = sorted((-int(own @ v), i, other) for i, (other, v) in known.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:3]
            expected |= {(a, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fit)}
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected) > 50


def test_nothing_to_mine(spark):
    frame = spark.createDataFrame([(0, [1.0], None, "", 0), (20, None, 1, "", 0), (40, [1.0], 1, "", 0)], SCHEMA)
    assert hard_negatives(frame, F.col("vec_id") % 20 == 0).collect() == []
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_more_chunks_than_anchors(spark, monkeypatch):
    """Chunks that no anchor falls into are left out."""
    monkeypatch.setattr(mining, "CHUNK_BYTES", 1)
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.0]), (3, 2, [0.75, 0.5])]
    got = hard_negatives(spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>"), F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 256 * 256, 256 * 192)]
