"""Removal of repeated passages against a plain count of all substrings."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from waypoint.llm import repeated_passages
from waypoint.llm.repeated_passages import COVERS, repeat_digests, without_repeats

SCHEMA = "doc_id long, text string, n_removed string, kept string"


def plain(texts, length):
    """Remaining bytes, bytes removed and runs removed of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i: i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i: i + length]] > 1:
                gone[i: i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((kept, len(d) - len(kept), len([r for r in bytes(gone).split(b"\0") if r])))
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented texts of random letters that share passages, overlap themselves or are copies."""
    rng = np.random.default_rng(3)

    def letters(n):
        return "".join(rng.choice(list("abcdé \n"), n))

    shared = [letters(n) for n in (39, 40, 41, 60, 150, 700)]
    out = [letters(int(rng.integers(0, 300))) for _ in range(60)]
    for _ in range(120):
        parts = [letters(int(rng.integers(0, 90))) for _ in range(4)]
        out.append("".join(p + shared[int(rng.integers(len(shared)))] * int(rng.integers(0, 2)) for p in parts))
    out += [None, "", "a", "ab" * 90, "x" * 40, "y" * 41, "z" * 39, letters(500), *[out[70]] * 5, *[out[1]] * 3]
    return out


@pytest.mark.parametrize(("length", "slice_bytes", "bucket"), [(40, 1 << 22, 1 << 22), (40, 700, 300), (93, 1 << 22, 2000), (400, 5000, 1 << 22)])
def test_removal(spark, texts, monkeypatch, length, slice_bytes, bucket):
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(repeated_passages, "BUCKET", bucket)
    frame = spark.createDataFrame([(i, t, "old", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    expected = plain(texts, length)
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in without_repeats(frame, length).collect()}
    assert got == dict(enumerate(expected))
    if slice_bytes == 700:
        digests = {r.doc_id: tuple(r)[1:] for r in repeat_digests(frame, length).collect()}
        assert digests == {i: (len((t or "").encode()), n, runs, sha256(kept).hexdigest())
                           for i, (t, (kept, n, runs)) in enumerate(zip(texts, expected, strict=True))}


def test_no_texts(spark):
    frame = spark.createDataFrame([], SCHEMA)
    assert without_repeats(frame).collect() == []
    assert repeat_digests(frame).collect() == []


def test_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_memory_of_a_full_slice_and_bucket():
    """Two tasks of an executor must fit beside its heap; the text is made up of random letters."""
    data = np.random.default_rng(5).integers(97, 123, repeated_passages.SLICE_BYTES, dtype=np.uint8).tobytes()
    texts = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([data])], ["text_key", "text"])

    def everywhere(batch, offsets):
        return np.arange

    def peak(step):
        tracemalloc.start()
        try:
            return step(), tracemalloc.get_traced_memory()[1] / 1e6
        finally:
            tracemalloc.stop()

    dealt, slice_mb = peak(lambda: pa.Table.from_batches(repeated_passages._dealt(400, 1, np.uint64, everywhere)(iter([texts]))))
    found, bucket_mb = peak(lambda: repeated_passages._ties(np.uint64, 1)(dealt))
    assert found.num_rows == 0
    assert slice_mb < 300, slice_mb
    assert bucket_mb < 220, bucket_mb
