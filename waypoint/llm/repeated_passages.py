"""Removes passages that occur more than once anywhere in a collection of texts.

A byte goes if some string of ``length`` bytes that covers it also starts
elsewhere, in another text or in the same one. That is a question about
neighbours in the suffix array of all texts, read to a depth of ``length``. The
array is built in blocks, so no task holds more than one bucket of suffixes.

1. *Cover sample.* Positions are sampled by a difference cover: a set of
   residues such that any two positions are both in the sample after the same
   step of less than one period. Two equal strings of ``length`` bytes therefore
   hold two equal sampled strings, shorter by less than a period. Ranking the
   sampled strings, about a twelfth of all positions, shows which have an equal.
2. *Suffix buckets.* Only suffixes in front of such a sampled string can tie to
   the full depth. They are dealt out to buckets, and each bucket is sorted on
   its own; suffixes that tie there occur more than once.

Strings are ordered by 64-bit fingerprints. Two different ones share a
fingerprint with a probability of about 2**-60. Before the shuffle, a task keeps
at most two suffixes of each string that its texts repeat, so a passage in a
third of all texts does not fill one bucket. Equal texts are treated as one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.llm.packed import pack, packed_size, release, unpack
from waypoint.llm.stored import stored
from waypoint.llm.words import mix

# Difference covers by period.
COVERS = {
    7: (1, 2, 4),
    31: (1, 5, 11, 24, 25, 27),
    133: (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109),
}
# Bytes of text dealt out at a time and suffixes in a bucket. Larger ones compress better; memory is kept
# low by working through them in steps.
SLICE_BYTES, BUCKET = 1 << 22, 1 << 22
STEP_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(13).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# From a batch and the offsets of its texts to a function that selects starts in a range of its bytes.
Chooser = Callable[[pa.RecordBatch, np.ndarray], Callable[[int, int], np.ndarray]]


def text_key() -> Column:
    """Names a text; equal texts share a key."""
    return F.xxhash64("text")


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def _pack_places(places: np.ndarray) -> bytes:
    return pack(np.diff(places, prepend=0).astype(np.uint32))


def _unpack_places(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint32), dtype=np.int64)


def _size(packed: pa.Scalar) -> int:
    return packed_size(packed.as_py())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The integers of all rows of a column of packed ones."""
    out, n = np.empty(sum(map(_size, column)), kind), 0
    for packed in column:
        values = unpack(packed.as_py(), kind)
        out[n: n + len(values)] = values
        n += len(values)
    return out


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _alike(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Ascending indexes of ``hashes`` in sixteen parts, equal ones in the same part."""
    part = hashes.view(np.uint8)[hashes.itemsize - 1:: hashes.itemsize] >> 4
    for i in range(16):
        yield np.flatnonzero(part == i)


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a column of texts without nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    return offsets - offsets[0], np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]


def _first_of_each(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, first = np.unique(batch.column(0).to_numpy(), return_index=True)
    return batch if len(first) == len(batch) else batch.take(pa.array(np.sort(first)))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            yield _first_of_each(batch)


def _sampled(period: int) -> Chooser:
    """Starts whose place in their text is in the difference cover."""
    residues = np.isin(np.arange(period), COVERS[period])

    def choose(batch: pa.RecordBatch, offsets: np.ndarray) -> Callable[[int, int], np.ndarray]:
        def within(a: int, b: int) -> np.ndarray:
            text = np.searchsorted(offsets, a, "right") - 1
            ends = np.clip(offsets[text + 1:], a, b)
            last = int(np.searchsorted(ends, b)) + 1
            sizes = np.diff(ends[:last], prepend=a)
            return a + np.flatnonzero(residues[(np.arange(a, b) - np.repeat(offsets[text: text + len(sizes)], sizes)) % period])

        return within

    return choose


def _before_samples(period: int) -> Chooser:
    """Starts less than one period in front of a sampled string that has an equal."""
    def choose(batch: pa.RecordBatch, offsets: np.ndarray) -> Callable[[int, int], np.ndarray]:
        # A long text is asked for many times in a row.
        samples = lru_cache(maxsize=1)(lambda text: _unpack_places(batch.column(2)[text].as_py()))

        def within(a: int, b: int) -> np.ndarray:
            change = np.zeros(b - a + 1, np.int16)
            for text in range(int(np.searchsorted(offsets, a, "right")) - 1, int(np.searchsorted(offsets, b))):
                start, places = int(offsets[text]), samples(text)
                first, last = np.searchsorted(places, (a - start, b - start + period - 1))
                places = places[first:last] + start
                np.add.at(change, np.maximum(places - period + 1, max(a, start)) - a, 1)
                np.add.at(change, np.minimum(places + 1, b) - a, -1)
            return a + np.flatnonzero(np.cumsum(change[:-1], dtype=np.int16) > 0)

        return within

    return choose


def _fingerprints(data: np.ndarray, offsets: np.ndarray, a: int, b: int, length: int,
                  within: Callable[[int, int], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, texts and places in them of the chosen suffixes that start in ``data[a:b]`` and have ``length`` bytes."""
    base, inverse = (_powers(x % (1 << 64), STEP_BYTES + length) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    keys, texts, places, n = np.empty(b - a, np.uint64), np.empty(b - a, np.uint32), np.empty(b - a, np.uint32), 0
    for c in range(a, b, STEP_BYTES):
        at = within(c, min(c + STEP_BYTES, b))
        text = np.searchsorted(offsets, at, "right") - 1
        fits = at + length <= offsets[text + 1]
        at, text = at[fits], text[fits]
        if not len(at):
            continue
        raw = data[c: at[-1] + length]
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE[raw] * base[: len(raw)], out=total[1:])
        new = slice(n, n := n + len(at))
        keys[new] = mix((total[at - c + length] - total[at - c]) * inverse[at - c])
        texts[new], places[new] = text, at - offsets[text]
    return keys[:n], texts[:n], places[:n]


def _dealt(length: int, buckets: int, kind: type, choose: Chooser):
    """Fingerprint the chosen suffixes to a depth of ``length`` and deal them out to buckets.

    The first two suffixes of a string that a slice repeats take its key
    along. Any others are known to be repeated and go to the bucket of their
    text without a key.
    """
    shift = np.uint64(64 - 8 * np.dtype(kind).itemsize)

    def deal(owners: np.ndarray, keys: np.ndarray, texts: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        third = np.zeros(len(keys), bool)
        for part in _alike(keys):
            part = part[np.argsort(keys[part], kind="stable")]
            third[part[2:]] = keys[part[2:]] == keys[part[:-2]]
        # Twice the bucket, and one more for suffixes without a key.
        side = (keys % np.uint64(buckets)).astype(np.min_scalar_type(2 * buckets)) * 2
        side[third] = owners[texts[third]].view(np.uint64) % np.uint64(buckets) * np.uint64(2) + np.uint64(1)
        order = np.argsort(side, kind="stable")
        cuts = np.searchsorted(side[order], np.arange(2 * buckets + 1, dtype=side.dtype))
        some = np.flatnonzero(np.diff(cuts[::2]))
        parts = [order[cuts[2 * i]: cuts[2 * i + 2]] for i in some]
        return pa.RecordBatch.from_arrays(
            [pa.array(some.astype(np.int64)),
             pa.array([pack((keys[order[cuts[2 * i]: cuts[2 * i + 1]]] >> shift).astype(kind, copy=False)) for i in some], pa.binary()),
             pa.array([pack(owners[texts[p]]) for p in parts], pa.binary()),
             pa.array([pack(places[p]) for p in parts], pa.binary())],
            ["bucket", "keys", "owners", "places"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            batch = _first_of_each(batch)
            offsets, data = _texts(batch.column(1))
            within = choose(batch, offsets)
            for a in range(0, len(data), SLICE_BYTES):
                yield deal(batch.column(0).to_numpy(), *_fingerprints(data, offsets, a, min(a + SLICE_BYTES, len(data)), length, within))
                release()

    return run


def _ties(kind: type, shares: int):
    """Sort one bucket; returns the suffixes that tie with another one, a row for each share of the texts."""
    def run(bucket: pa.Table) -> pa.Table:
        keys, owners, places = (_joined(bucket.column(c), t) for c, t in (("keys", kind), ("owners", np.int64), ("places", np.uint32)))
        # In each row, suffixes with a key come first; any others are known to be repeated.
        sizes = np.array([[_size(k), _size(o)] for k, o in zip(bucket.column("keys"), bucket.column("owners"), strict=True)])
        known = np.repeat(np.tile([False, True], len(sizes)), np.diff(sizes, prepend=0).ravel())
        keyed = np.flatnonzero(~known).astype(np.uint32)
        for part in _alike(keys):
            part = part[np.argsort(keys[part])]
            first, at = _runs(keys[part]), keyed[part]
            if len(first):
                # Equal texts in different tasks send the same suffix: it ties only with another one.
                suffix = mix(owners[at].view(np.uint64) + places[at].astype(np.uint64) * np.uint64(_BASE))
                tied = np.minimum.reduceat(suffix, first) != np.maximum.reduceat(suffix, first)
                known[at[np.repeat(tied, np.diff(np.append(first, len(at))))]] = True
        del keys, keyed
        owners, places = owners[known], places[known]
        share = (owners % shares).astype(np.min_scalar_type(shares))
        order = np.argsort(share, kind="stable")
        cuts = _runs(share[order])
        parts = [order[a:b] for a, b in zip(cuts, np.append(cuts, len(order))[1:], strict=True)]
        found = pa.table({"share": pa.array(share[order[cuts]].astype(np.int64)), "owners": pa.array([pack(owners[p]) for p in parts], pa.binary()),
                          "places": pa.array([pack(places[p]) for p in parts], pa.binary())})
        del owners, places, share, order, parts
        release()
        return found

    return run


def _by_text(share: pa.Table) -> pa.Table:
    """Ascending places of each text from what the buckets found for one share of the texts."""
    owners, places = _joined(share.column("owners"), np.int64), _joined(share.column("places"), np.uint32)
    keys, packed = [], []
    for part in _alike(owners):
        part = part[np.lexsort((places[part], owners[part]))]
        cuts = _runs(owners[part])
        keys.append(owners[part[cuts]])
        packed += [_pack_places(p) for p in np.split(places[part].astype(np.int64), cuts[1:]) if len(p)]
    del owners, places
    release()
    return pa.table({"text_key": pa.array(np.concatenate(keys)), "places": pa.array(packed, pa.binary())})


def _repeated(texts: DataFrame, length: int, suffixes: int, kind: type, choose: Chooser) -> DataFrame:
    """``text_key, places``: for each text, the chosen suffixes that tie with another to a depth of ``length``."""
    buckets = -(-suffixes // BUCKET) or 1
    dealt = texts.mapInArrow(_dealt(length, buckets, kind, choose), "bucket long, keys binary, owners binary, places binary")
    tied = dealt.groupBy("bucket").applyInArrow(_ties(kind, buckets), "share long, owners binary, places binary")
    return tied.groupBy("share").applyInArrow(_by_text, "text_key long, places binary")


def _cut(length: int):
    """Remove what the starts in ``places`` cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, packed in zip(batch.column(1), batch.column(2), strict=True):
                text, starts = text.as_py(), _unpack_places(packed.as_py())
                new = np.flatnonzero(np.diff(starts) > length) + 1
                begin = starts[np.append(0, new)]
                end = starts[np.append(new - 1, -1)] + length
                kept.append(b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(begin))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["text_key", "n_removed", "n_spans", "kept"])

    return run


def repeated_texts(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of each distinct text in ``docs(text)`` that shares a string of ``length`` bytes (at least 21).

    Returns ``text_key, n_removed, n_spans, kept``: the bytes removed, the
    number of maximal runs they form and the remaining bytes, concatenated.
    Texts that keep every byte, such as null and short ones, have no row.
    """
    period = max(p for p in COVERS if 3 * p <= length)
    texts = docs.select(text_key().alias("text_key"), F.col("text").cast("string").cast("binary").alias("text")).where(
        F.octet_length("text") >= length)
    sizes = stored(texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("n")))
    total = sizes.agg(F.sum(F.col("copies") * F.col("n"))).first()[0] or 0
    short = length - period + 1
    samples = _repeated(texts, short, total * len(COVERS[period]) // period, np.uint32, _sampled(period))
    # Equal texts meet in the join once for each task, not once for each copy.
    alike = texts.mapInArrow(_distinct, texts.schema).join(samples, "text_key").dropDuplicates(["text_key"])
    alike = stored(alike.select("text_key", "text", "places"))
    bytes_left = alike.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = _repeated(alike, length, bytes_left, np.uint64, _before_samples(period))
    copied = sizes.where("copies > 1").select(
        "text_key", F.col("n").cast("long").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    cut = alike.select("text_key", "text").join(found, "text_key").join(copied, "text_key", "left_anti")
    return stored(cut.select("text_key", "text", "places").mapInArrow(
        _cut(length), "text_key long, n_removed long, n_spans long, kept binary").union(copied))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``n_removed``, ``n_spans`` and ``kept``, the UTF-8 bytes left of ``text``.

    A null text counts as empty. Rows with equal texts of ``length`` bytes or
    more repeat each other, whatever their other columns, and lose every
    byte. Columns of the same names are replaced.
    """
    found = repeated_texts(docs, length).withColumnRenamed("text_key", "_text_key")
    columns = [c for c in docs.columns if c not in ("n_removed", "n_spans", "kept")]
    rows = docs.select(*columns).withColumn("_own_key", text_key())
    return rows.join(found, F.col("_own_key") == F.col("_text_key"), "left").select(
        *columns, F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept", F.col("text").cast("string").cast("binary"), F.lit(b"")).alias("kept"))


def repeat_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    The same removal as ``without_repeats``, but texts are hashed where they
    are read, so the last join moves no text.
    """
    found = repeated_texts(docs, length).select("text_key", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256"))
    text = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit(b""))
    rows = docs.select("doc_id", text_key().alias("text_key"), F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    return rows.join(found, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))
