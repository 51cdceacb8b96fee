"""Vector operators against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from waypoint.llm import embedding_dedup, vector_search
from waypoint.llm.embedding_dedup import near_duplicate_vectors
from waypoint.llm.vector_search import top_inner_products


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: random ones, copies, chains of shifted copies and odd rows."""
    rng = np.random.default_rng(5)
    vectors = []
    for _ in range(60):
        v = rng.normal(size=12)
        vectors.append(v * rng.uniform(0.5, 2))
        for _ in range(int(rng.integers(0, 5))):
            v = v + rng.normal(size=12) * 0.25
            vectors.append(v)
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    vectors += [vectors[0]] * 7 + [None, [0.0] * 12, [float("nan")] * 12, [1.0, None] + [0.0] * 10, [float("inf")] * 12, [], [1.0]]
    return [(int(i) * 5, v, 1, 0) for i, v in zip(rng.permutation(len(vectors)), vectors, strict=True)]


def usable(v):
    return v is not None and all(x is not None and np.isfinite(x) for x in v)


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component_id int, rank int")


@pytest.mark.parametrize("block", [4096, 40])
def test_near_duplicates(spark, rows, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    known = {i: np.pad(np.array(v, float), (0, 12 - len(v))) for i, v, *_ in rows if usable(v) and any(v)}
    links = {i: set() for i, *_ in rows}
    for a, x in known.items():
        for b, y in known.items():
            if a != b and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.95:
                links[a].add(b)
    expected = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := links[todo.pop()] - seen)
            seen |= new
        expected[i] = (len(links[i]), min(seen), min(seen) == i)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(frame(spark, rows)).collect()}
    assert got == expected


def test_near_duplicates_copy_no_vector_per_pair_of_blocks(spark, monkeypatch, capsys):
    """What the join of blocks reads is stored once; only its small result is shuffled."""
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    plans, checkpoint = [], DataFrame.checkpoint

    def noted(self, *args, **kwargs):
        self.explain()
        plans.append(capsys.readouterr().out)
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", noted)
    vectors = np.random.default_rng(1).normal(size=(2000, 12)).astype(np.float32).tolist()
    assert near_duplicate_vectors(frame(spark, [(i, v, 1, 0) for i, v in enumerate(vectors)])).count() == 2000
    joined = next(p for p in plans if "partners" in p)
    assert "CartesianProduct" in joined
    assert "Exchange" not in joined[joined.index("CartesianProduct"):]


def test_near_duplicates_hold_few_pairs_of_blocks_in_a_task(spark, monkeypatch):
    """More vectors make more tasks, not larger ones."""
    joined = embedding_dedup._joined

    def checked(cosine):
        run = joined(cosine)

        def few(batches):
            for batch in batches:
                assert batch.num_rows <= 16
                yield from run(iter([batch]))

        return few

    monkeypatch.setattr(embedding_dedup, "BLOCK", 10)
    monkeypatch.setattr(embedding_dedup, "_joined", checked)
    vectors = np.random.default_rng(8).normal(size=(480, 12)).tolist()
    found = near_duplicate_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert found.count() == 480


@pytest.mark.parametrize("blocks", [(8192, 1 << 25), (30, 7 * 12 * 8)])
def test_top_inner_products(spark, rows, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "CANDIDATES", blocks[0])
    monkeypatch.setattr(vector_search, "CHUNK_BYTES", blocks[1])
    known = {i: np.floor(np.pad(np.array(v, float), (0, 12 - len(v))) * 256).astype(int) for i, v, *_ in rows if usable(v)}
    expected = set()
    for q in (i for i in known if i % 10 == 0):
        best = sorted((-int(known[q] @ known[i]), i) for i in known if i != q)[:5]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    got = top_inner_products(frame(spark, rows), F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected
    assert len(got) == len(expected)


def test_no_vectors(spark):
    assert near_duplicate_vectors(frame(spark, [])).collect() == []
    assert top_inner_products(frame(spark, []), F.col("vec_id") % 10 == 0).collect() == []
    assert near_duplicate_vectors(frame(spark, [(1, None, 1, 1)])).collect() == [(1, 0, 1, True)]
