"""Embedding near-duplicates: an exact metric range join of blocks of vectors.

Vectors are ordered by their nearest pivot and packed into blocks. Angles are a
metric, so two blocks can hold partners within the range ``r`` only if their
ranges of angles to every pivot come within ``r`` of each other; all other pairs
of blocks are skipped. A task reads the blocks it compares from the session's
shared folder: nothing is copied once per pair of blocks, so the stored data
grow with the vectors, not with their square, and a task holds a few blocks at a
time, however many vectors there are. A pair of blocks returns one row for each
linked vector with its number of partners and the smallest id it is connected
to within the two blocks, never the pairs themselves.

The triangle inequality prunes well where vectors cluster. In data spread
evenly over many dimensions the join compares all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.llm.linking import linked_groups
from waypoint.llm.vectors import matrix
from waypoint.session import checkpoint_dir

# Vectors in a block: with 64 components a block takes 4 MB and a strip of products 16 MB.
BLOCK = 8192
# Blocks that a task reads from each side, and the fewest parts the blocks are split into. All pairs of a task
# may reach its Python worker at once: four pairs take 34 MB.
TASK_BLOCKS, MIN_PARTS = 2, 6
# Pivots grow with the number of vectors up to this many, which bounds what tasks hold.
MAX_PIVOTS = 256
# Products in single precision are trusted to this much; closer ones are redone in double.
MARGIN = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distinct(width: int):
    """Vector bytes for grouping equal vectors; null for those that take no part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = matrix(batch.column(1), width)
            some = np.abs(values).max(1, initial=0) > 0
            rows, values = rows[some], values[some] + 0.0
            packed = pa.array([v.tobytes() for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), packed], ["vec_id", "vector"])

    return run


def _vectors(packed: list[bytes]) -> np.ndarray:
    """Packed vectors as unit vectors in double precision."""
    return _unit(np.frombuffer(b"".join(packed), float).reshape(len(packed), -1))


def _placed(pivots: np.ndarray):
    """Each vector with its nearest pivot as ``cell``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield f.assign(cell=(_vectors(f.vector) @ pivots.T).argmax(1))

    return run


def _block(f: pd.DataFrame, pivots: np.ndarray) -> pd.DataFrame:
    f = f.sort_values("class_id")
    vectors = _vectors(f.vector)
    angles = np.arccos(np.clip(vectors @ pivots.T, -1, 1))
    return pd.DataFrame({"block": [f.class_id.iloc[0]], "ids": [f.class_id.to_numpy(np.int64).tobytes()],
                         "copies": [f.copies.to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                         "least": [angles.min(0)], "most": [angles.max(0)]})


def _blocks(pivots: np.ndarray):
    """Successive vectors packed into one row for each ``BLOCK``, with the range of their angles to every pivot."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, n = [], 0
        for f in frames:
            while len(f):
                part, f = f.iloc[:BLOCK - n], f.iloc[BLOCK - n:]
                kept.append(part)
                n += len(part)
                if n == BLOCK:
                    yield _block(pd.concat(kept), pivots)
                    kept, n = [], 0
        if n:
            yield _block(pd.concat(kept), pivots)

    return run


def _unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Merge the groups of ``x[i]`` and ``y[i]``; every entry of ``root`` names its group's first position."""
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _linked(cosine: float, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, split: int) -> pd.DataFrame:
    """Links between the first ``split`` vectors and the others, or among all if there are no others."""
    right = split if split < len(ids) else 0
    partners, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    short = vectors.astype(np.float32)
    others = np.ascontiguousarray(short[right:].T)
    for at in range(0, split, 512):
        close = np.flatnonzero(short[at: min(at + 512, split)] @ others >= cosine - MARGIN)
        for part in range(0, len(close), 100_000):
            x, y = np.divmod(close[part: part + 100_000], others.shape[1])
            x, y = x + at, y + right
            linked = (np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine) & (x != y)
            x, y = x[linked], y[linked]
            np.add.at(partners, x, copies[y])
            if right:
                np.add.at(partners, y, copies[x])
            root = _unite(root, x, y)
    # Positions follow the ids only within each block.
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, root, ids)
    some = partners > 0
    return pd.DataFrame({"class_id": ids[some], "partners": partners[some], "lowest": lowest[root[some]]})


def _joined(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                sides = ("", "2") if row["block"] != row["block2"] else ("",)
                ids, copies = (np.concatenate([np.frombuffer(row[c + side].as_buffer(), np.int64) for side in sides]) for c in ("ids", "copies"))
                vectors = np.concatenate([np.frombuffer(row["vectors" + side].as_buffer(), float) for side in sides]).reshape(len(ids), -1)
                yield pa.RecordBatch.from_pandas(
                    _linked(cosine, ids, copies, vectors, len(row["ids"].as_buffer()) // 8), preserve_index=False)

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine`` (positive), computed in double precision.

    Reads ``vec_id`` (unique) and ``embedding``. Returns ``vec_id, n_links,
    component_id, kept``: the number of other vectors linked directly, the
    smallest ``vec_id`` reachable through links and whether that is the vector
    itself. Null and zero vectors and those with a null or non-finite
    component link with nothing; shorter vectors count as padded with zeros.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    width = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    packed = vectors.mapInArrow(_distinct(max(width, 1)), "vec_id long, vector binary")
    classes = packed.groupBy("vector").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")).checkpoint()

    n = classes.count()
    wanted = min(MAX_PIVOTS, -(-n // BLOCK) + 1)
    chosen = classes.orderBy(F.xxhash64("vector"), "class_id").limit(wanted).select("vector").collect()
    if not chosen:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    pivots = _unit(np.stack([np.frombuffer(r.vector, float) for r in chosen]))
    placed = classes.withColumn("spread", F.xxhash64("class_id")).mapInPandas(
        _placed(pivots), "vector binary, class_id long, copies long, spread long, cell int")
    parts = max(MIN_PARTS, -(-n // (BLOCK * TASK_BLOCKS)))
    blocks = placed.repartitionByRange(parts, "cell", "spread").sortWithinPartitions("cell", "spread").mapInPandas(
        _blocks(pivots), "block long, ids binary, copies binary, vectors binary, least array<double>, most array<double>").checkpoint()

    reach = float(np.arccos(cosine)) + 1e-6
    other = blocks.toDF(*[f"{c}2" for c in blocks.columns])
    # Each pair once; which of the two blocks comes first alternates, so that tasks have equal shares.
    once = (F.col("block") == F.col("block2")) | (
        (F.col("block") < F.col("block2")) == (F.pmod(F.xxhash64(F.least("block", "block2"), F.greatest("block", "block2")), F.lit(2)) == 0))
    near = F.forall(F.arrays_zip("least", "most", "least2", "most2"),
                    lambda a: (a["least"] <= a["most2"] + reach) & (a["least2"] <= a["most"] + reach))
    # Every task reads its blocks from the checkpoint: no shuffle, and no side that must fit into memory.
    pairs = blocks.join(other.hint("shuffle_replicate_nl"), once & near).select(
        "block", "ids", "copies", "vectors", "block2", "ids2", "copies2", "vectors2")
    found = pairs.mapInArrow(_joined(cosine), "class_id long, partners long, lowest long").groupBy("class_id", "lowest").agg(
        F.sum("partners").alias("partners")).checkpoint()
    partners = found.groupBy("class_id").agg(F.sum("partners").alias("partners"))
    groups = linked_groups(found.select(F.col("class_id").alias("a"), F.col("lowest").alias("b")))
    per_class = (
        classes.join(partners, "class_id", "left")
        .join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("vector", (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "class_id").alias("component_id"))
    )
    linked = packed.join(per_class, "vector").select("vec_id", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))
