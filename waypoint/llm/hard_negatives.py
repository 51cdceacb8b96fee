"""Mines hard negatives by exact scores, several candidates to a multiplication.

Components are integers. A bias makes them non-negative, and those of several
candidates are packed into separated fields of one wide integer (Kronecker
substitution). One multiplication by an anchor's component then serves all of
them, and after the last component each field holds one candidate's full sum,
from which the bias is taken off again. Integers of up to 53 bits are held in
doubles, for which matrix products are fastest; wider ones are Python's.

Anchors are broadcast in chunks of bounded size. Every task compares its own
candidates with the whole chunk and returns only the best for each anchor, so
candidates are never shuffled and no group of equal labels meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waypoint.llm.stored import stored
from waypoint.llm.vectors import matrix
from waypoint.session import checkpoint_dir

# Bytes of anchors in a chunk; anchors and candidates compared at a time; the largest integer component.
CHUNK_BYTES, ANCHORS, CANDIDATES, LARGEST = 16 << 20, 256, 4096, 1 << 24
NOBODY = np.iinfo(np.int64).max
FOUND = "anchor_id long, slot int, positive_id long, positive_score long, vec_id long, score long"
PAIRS = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Fields:
    """Layout of the wide integers for vectors of ``width`` components between ``-peak`` and ``peak``."""

    def __init__(self, width: int, peak: int) -> None:
        self.width, self.bias = width, int(peak)
        self.bits = max(int(width * (2 * self.bias) ** 2).bit_length(), 1)
        self.kind = float if self.bits <= 53 else object
        self.count = 53 // self.bits if self.kind is float else 4

    def scores(self, anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Exact inner products of all ``anchors`` with all ``candidates``, both integer matrices."""
        rows = -(-len(candidates) // self.count)
        lifted = np.full((rows * self.count, self.width), self.bias, self.kind)
        lifted[: len(candidates)] += candidates.astype(self.kind)
        wide = sum(part * self.kind_of(1 << self.bits * f) for f, part in enumerate(np.split(lifted, self.count)))
        raised = anchors.astype(self.kind) + self.bias
        product = raised @ wide.T
        out = np.empty((len(anchors), rows * self.count), self.kind)
        for f in range(self.count):
            above = np.floor(product * 2.0**-self.bits) if self.kind is float else product >> self.bits
            out[:, f * rows: (f + 1) * rows] = product - above * self.kind_of(1 << self.bits)
            product = above
        out -= self.bias * lifted.sum(1)
        out += (self.width * self.bias**2 - self.bias * raised.sum(1))[:, None]
        return out[:, : len(candidates)].astype(float if self.kind is float else np.int64)

    def kind_of(self, value: int) -> float | int:
        return float(value) if self.kind is float else value


def _integers(scale: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = matrix(batch.column(1), width)
            values = np.floor(values * scale)
            peak = np.abs(values).max(1, initial=0)
            rows, values, peak = (x[peak <= LARGEST] for x in (rows, values, peak))
            at = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(2).take(at), batch.column(3).take(at), pa.array(peak.astype(np.int64)),
                 pa.array([v.tobytes() for v in values.astype(np.int32)], pa.binary())], ["vec_id", "label", "is_anchor", "peak", "vector"])

    return run


def _vectors(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.int32).reshape(len(packed), -1)


def _kept(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, best: np.ndarray, names: np.ndarray, most: np.ndarray) -> None:
    """Merge candidates into the best of each anchor, in place.

    ``best`` and ``names`` hold scores and ids, best first. Free places hold
    the lowest score allowed and the id ``NOBODY``; ``most`` is the highest.
    """
    k = best.shape[1]
    row, at = np.nonzero((scores >= best[:, -1:]) & (scores <= most[:, None]) & allowed)
    found, name = scores[row, at], ids[at]
    better = (found > best[row, -1]) | (name < names[row, -1])
    row, found, name = row[better], found[better].astype(np.int64), name[better]
    if not len(row):
        return
    touched = np.unique(row)
    row = np.append(row, np.repeat(touched, k))
    found, name = np.append(found, best[touched]), np.append(name, names[touched])
    order = np.lexsort((name, -found, row))
    start = np.searchsorted(row[order], touched)
    first = order[start[:, None] + np.arange(k)]
    best[touched], names[touched] = found[first], name[first]


def _best(fields: Fields, anchors: pd.DataFrame, slots: pd.DataFrame, same: bool, k: int):
    """The ``k`` best candidates of each slot among a task's rows.

    ``slots`` names an anchor by its row and the lowest and highest score; its
    rows are ordered by ``slot``, then by anchor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, labels, own = _vectors(list(anchors.vector)), anchors.label.to_numpy(), anchors.vec_id.to_numpy()
        row, least, most = (slots[c].to_numpy() for c in ("row", "least", "most"))
        best, names = np.repeat(least[:, None], k, 1), np.full((len(slots), k), NOBODY)
        parts = []
        for _, places in slots.groupby("slot").indices.items():
            cuts = np.searchsorted(row[places], np.arange(0, len(anchors) + ANCHORS, ANCHORS))
            parts.append([places[a:b] for a, b in zip(cuts, cuts[1:], strict=False)])
        size = 64
        for batch in batches:
            ids, kinds = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            vectors = _vectors(batch.column("vector").to_pylist()) if len(batch) else None
            at = 0
            while at < len(batch):
                # The first blocks are small: they set the scores that later rows must beat.
                block = slice(at, at + size)
                at, size = at + size, min(2 * size, CANDIDATES)
                for strip, first in enumerate(range(0, len(anchors), ANCHORS)):
                    scores = fields.scores(queries[first: first + ANCHORS], vectors[block])
                    allowed = (labels[first: first + ANCHORS, None] == kinds[block]) == same
                    if same:
                        allowed &= own[first: first + ANCHORS, None] != ids[block]
                    for part in parts:
                        places = part[strip]
                        if len(places):
                            some, kept = row[places] - first, (best[places], names[places])
                            _kept(scores[some], ids[block], allowed[some], *kept, most[places])
                            best[places], names[places] = kept
        slot, rank = np.nonzero(names != NOBODY)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[row[slot]]), *(pa.array(slots[c].to_numpy()[slot]) for c in ("slot", "positive_id", "positive_score")),
             pa.array(names[slot, rank]), pa.array(best[slot, rank])], [c.split()[0] for c in FOUND.split(", ")])

    return run


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, scale: int = 256,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score clearly less.

    Reads ``vec_id``, ``label`` (a whole number) and ``embedding``; a component
    ``x`` counts as ``floor(scale * x)`` and a score is an integer inner
    product. Higher scores come first, then smaller ids. An anchor's positives
    are its first ``positives`` other rows with the same label. Its negatives
    have another label and ``low`` to ``high`` per cent of the positive's score.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, at most ``negatives`` rows for a positive. Rows take no part
    if the id, label or vector is null, a component is null or non-finite, or one
    exceeds 2**24 once scaled. Shorter vectors count as padded with zeros. Rows
    that repeat an id are separate candidates, but never an anchor's own
    positives; of anchors with one id the first by label and vector counts.
    """
    spark = vectors.sparkSession
    own = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna(subset=["vec_id", "label"])
    width = max(own.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    rows = stored(own.mapInArrow(_integers(scale, width), "vec_id long, label long, is_anchor boolean, peak long, vector binary"))
    count, peak = rows.agg(F.count_if("is_anchor"), F.coalesce(F.max("peak"), F.lit(0))).first()
    fields = Fields(width, peak)
    chunks = -(-count * 4 * width // CHUNK_BYTES)
    folder = f"{checkpoint_dir(spark)}/negatives-{uuid4().hex}"
    written = []
    for chunk in range(chunks):
        anchors = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk)).select(
            "vec_id", "label", "vector").toPandas().sort_values(["vec_id", "label", "vector"]).drop_duplicates("vec_id", ignore_index=True)
        if anchors.empty:
            continue
        written.append(f"{folder}/{chunk}")
        every = pd.DataFrame({"row": np.arange(len(anchors)), "slot": np.int32(0), "positive_id": 0, "positive_score": 0,
                              "least": -(1 << 62), "most": 1 << 62})
        near = _ranked(rows.mapInArrow(_best(fields, anchors, every, True, positives), FOUND), positives).select(
            "anchor_id", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).toPandas()
        near["row"] = np.searchsorted(anchors.vec_id, near.anchor_id)
        near["least"], near["most"] = -(-near.positive_score * low // 100), near.positive_score * high // 100
        near = near.sort_values(["slot", "row"], ignore_index=True)
        _ranked(rows.mapInArrow(_best(fields, anchors, near, False, negatives), FOUND), negatives).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(written[-1])
    return spark.read.schema(PAIRS).parquet(*written) if written else spark.createDataFrame([], PAIRS)
