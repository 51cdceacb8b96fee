"""Near-duplicate documents: MinHash candidates, Bayesian pruning, exact checks.

Documents are sets of word shingles. Two documents are linked if the sets'
Jaccard similarity reaches a threshold. The steps:

1. One pass hashes every text to a set fingerprint, the MinHash values and a
   key for each band of values. Documents with equal sets form one class, and
   only its smallest document goes on, so thousands of copies cost one row.
2. Documents that share a band key are candidates. In each bucket every
   document is first compared only with the one that has the most company over
   all its bands, which is the original rather than one of its edited copies.
   Near copies thus need one comparison for each document, not for each pair.
3. Documents that share a bucket but are still in different groups are compared
   with each other on more MinHash values, in blocks and without writing out
   the pairs, so that documents that merely share a passage cost little.
4. MinHash values are compared batch by batch. A pair is dropped as soon as the posterior probability of reaching the threshold falls below
   ``MISS``; the survivors are checked on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.llm.linking import linked_groups
from waypoint.llm.words import hashed_words, mix
from waypoint.session import checkpoint_dir

# 25 bands of 5 values: a pair at similarity 0.8 shares no band once in 20,000.
BANDS, ROWS = 25, 5
# Values, of one byte each, for documents still apart after the first comparisons.
FINE = 1024
# Documents of one bucket compared in one place; larger buckets are split.
BLOCK = 2048
# A candidate is dropped when its chance of reaching the threshold is below this.
MISS = 1e-5
# Number of hash buckets by which texts are picked for the exact check. It
# bounds the broadcast filter; more documents only make the filter coarser.
FILTER_BUCKETS = 1 << 20

_rng = np.random.default_rng(11)
_SCALE = _rng.integers(0, 1 << 31, FINE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, FINE, dtype=np.uint32)
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first, last, shingles, starts)``: the sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    for first, last, words, starts in hashed_words(texts):
        counts = np.diff(starts)
        size = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        doc = np.repeat(np.arange(len(counts)), size)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(size) - size, size) + starts[doc]
        code = np.zeros(len(doc), np.uint64)
        for i in range(width):
            inside = at + i < starts[doc + 1]
            code[inside] += words[at[inside] + i] * _PLACE[i % len(_PLACE)] + np.uint64(i + 1)
        code = mix(code)
        order = np.lexsort((code, doc))
        code, doc = code[order], doc[order]
        new = np.ones(len(code), bool)
        new[1:] = (code[1:] != code[:-1]) | (doc[1:] != doc[:-1])
        code, doc = code[new], doc[new]
        yield first, last, code, np.searchsorted(doc, np.arange(len(counts) + 1))


def _minhash(codes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values of each of the non-empty sets that begin at ``at`` in ``codes``."""
    low = codes.astype(np.uint32)
    values = np.empty((len(at), n), np.uint32)
    for k in range(n):
        values[:, k] = np.minimum.reduceat(low * _SCALE[k] + _SHIFT[k], at)
    return values


def _signatures(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                        ("minhash", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, codes, starts in shingle_sets(batch.column(1), width):
                size = np.diff(starts)
                full = np.flatnonzero(size)
                ids = batch.column(0).slice(first, last - first)
                if not len(full):
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(size), *(pa.nulls(len(ids), schema.field(i).type) for i in (2, 3, 4))], schema=schema)
                    continue
                at = starts[full]
                values = _minhash(codes, at, BANDS * ROWS)
                sums = np.stack([np.add.reduceat(codes, at), np.add.reduceat(mix(codes), at)], 1)
                bands = np.zeros((len(full), BANDS), np.uint64)
                for r in range(ROWS):
                    bands = mix(bands + values[:, r::ROWS] * _PLACE[r] + np.uint64(r + 1))
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                set_id, minhash, keys = ([None] * len(size) for _ in range(3))
                short = values.astype(np.uint16)
                for i, d in enumerate(full):
                    set_id[d], minhash[d], keys[d] = sums[i].tobytes(), short[i].tobytes(), bands[i]
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(size), pa.array(set_id, pa.binary()), pa.array(minhash, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64()))], schema=schema)

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, codes, starts in shingle_sets(batch.column(1), width):
                sets = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(codes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), sets], ["doc_id", "shingles"])

    return run


def _fine_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last byte of ``FINE`` MinHash values of ``(doc_id, component, shingles)`` rows, whose sets are not empty."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            starts = np.cumsum(np.append(0, part.column(2).value_lengths().to_numpy()))[:-1]
            values = _minhash(part.column(2).flatten().to_numpy().view(np.uint64), starts, FINE).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([v.tobytes() for v in values], pa.binary())], ["doc_id", "component", "fine"])


def least_matches(percent: int, miss: float, batch: int, most: int) -> list[tuple[int, int]]:
    """After comparing ``n`` values, the fewest matches that keep a pair: ``[(n, matches), ...]``.

    With a uniform prior the similarity's posterior after ``m`` matches of
    ``n`` is Beta(m + 1, n - m + 1), whose mass above the threshold ``t``
    equals the chance of at most ``m`` successes in ``n + 1`` draws of ``t``.
    """
    t, steps = percent / 100, []
    for n in range(batch, most + 1, batch):
        mass, m = (1 - t) ** (n + 1), 0
        while mass < miss:
            m += 1
            mass += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def _survives(percent: int, miss: float):
    steps = least_matches(percent, miss, 25, BANDS * ROWS)

    @F.pandas_udf("boolean")
    def survives(a: pd.Series, b: pd.Series) -> pd.Series:
        if not len(a):
            return pd.Series([], dtype=bool)
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b))
        alive, matches, done = np.arange(len(left)), np.zeros(len(left), int), 0
        for n, least in steps:
            matches[alive] += (left[alive, done:n] == right[alive, done:n]).sum(1)
            alive, done = alive[matches[alive] >= least], n
        keep = np.zeros(len(left), bool)
        keep[alive] = True
        return pd.Series(keep)

    return survives


def _still_apart(percent: int, miss: float):
    """Pairs of documents in different groups of a bucket that may reach the threshold.

    A pair that shares several buckets is compared only in the first of them.
    """
    steps = least_matches(percent, miss, 128, FINE)

    def run(f: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (band, *_), own in f.groupby(["band", "i", "j"]):
            ids, group, block = own.doc_id.to_numpy(), own.component.to_numpy(), own.block.to_numpy()
            values = np.frombuffer(b"".join(own.fine), np.uint8).reshape(len(own), -1)
            bands = np.stack(own.bands.to_numpy())
            earlier = bands[:, : np.flatnonzero(bands[0] == band)[0]]
            names, sizes = np.unique(group, return_counts=True)
            within = own.i.iloc[0] == own.j.iloc[0]
            for x in np.flatnonzero(group != names[sizes.argmax()]):
                alive = np.flatnonzero((group != group[x]) & (within | (block != block[x])))
                alive = alive[~(earlier[alive] == earlier[x]).any(1)]
                matches, done = np.zeros(len(alive), int), 0
                for n, least in steps:
                    matches += (values[alive, done:n] == values[x, done:n]).sum(1)
                    alive, matches, done = alive[matches >= least], matches[matches >= least], n
                found += [(min(ids[x], ids[y]), max(ids[x], ids[y])) for y in alive]
        return pd.DataFrame(dict(zip("ab", np.array(sorted(set(found)), np.int64).reshape(-1, 2).T, strict=True)))

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Reads ``doc_id`` (unique) and ``text`` of ``docs``; other columns do not
    matter. Returns ``doc_id, n_shingles, component_id, kept``: the size of
    the document's set, the smallest ``doc_id`` reachable through links, and
    whether that is the document itself. A null, empty or blank text has an
    empty set and links with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_id binary, minhash binary, bands array<long>").checkpoint()
    classes = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
    one_each = signed.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    keys = one_each.select("doc_id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = keys.join(shared, "band").checkpoint()
    suspects = members.groupBy("doc_id").agg(F.sum("n").alias("company")).checkpoint()
    hub = F.max(F.struct("company", -F.col("doc_id")))
    leaders = members.join(suspects, "doc_id").groupBy("band").agg((-hub["col2"]).alias("leader"))
    members = members.drop("n").join(leaders, "band").checkpoint()
    suspects = suspects.select("doc_id")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BUCKETS)).cast("int")
    picked = suspects.select(bucket.alias("_bucket")).distinct()
    sets = (
        texts.withColumn("_bucket", bucket).join(F.broadcast(picked), "_bucket", "left_semi").select("doc_id", "text")
        .join(suspects, "doc_id", "left_semi")
        .mapInArrow(_sets(width), "doc_id long, shingles array<long>")
        .checkpoint()
    )
    minhash = one_each.select("doc_id", "minhash").join(suspects, "doc_id", "left_semi").checkpoint()

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of ``pairs(a, b)`` that reach the threshold."""
        def attach(df: DataFrame, side: str, values: DataFrame, name: str) -> DataFrame:
            return df.join(values.select(F.col("doc_id").alias(side), F.col(name).alias(f"{name}_{side}")), side)

        pairs = attach(attach(pairs, "a", minhash, "minhash"), "b", minhash, "minhash")
        pairs = pairs.where(_survives(percent, miss)("minhash_a", "minhash_b")).select("a", "b")
        both = attach(attach(pairs, "a", sets, "shingles"), "b", sets, "shingles")
        common = F.size(F.array_intersect("shingles_a", "shingles_b"))
        union = F.size("shingles_a") + F.size("shingles_b") - common
        return both.where(100 * common >= percent * union).select("a", "b").checkpoint()

    first = confirmed(members.where("doc_id <> leader").select(F.least("leader", "doc_id").alias("a"), F.greatest("leader", "doc_id").alias("b")).distinct())
    grouped = members.join(linked_groups(first).withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = grouped.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    ).where("low < high").drop("low", "high")
    apart = grouped.join(mixed, "band").checkpoint()
    fine = apart.select("doc_id", "component").distinct().join(sets, "doc_id").mapInArrow(
        _fine_values, "doc_id long, component long, fine binary").join(signed.select("doc_id", "bands"), "doc_id")
    # Every block of a bucket meets every other one and itself in a place of its own.
    own, other = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"), F.col("other")
    places = -(-(apart.agg(F.sum("blocks")).first()[0] or 0) // BLOCK) or 1
    dealt = (
        apart.join(fine.drop("component"), "doc_id")
        .select("band", "doc_id", "component", "fine", "bands", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("band", "doc_id", "component", "fine", "bands", "block", F.least("block", other).alias("i"), F.greatest("block", other).alias("j"))
    )
    pairs = dealt.groupBy(F.pmod(F.xxhash64("band", "i", "j"), F.lit(places))).applyInPandas(_still_apart(percent, miss), "a long, b long")
    second = confirmed(pairs.distinct())

    groups = linked_groups(first.union(second))
    roots = classes.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "set_id", F.coalesce("component", "class_id").alias("component_id"))
    found = signed.select("doc_id", "n_shingles", "set_id").join(roots, "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
