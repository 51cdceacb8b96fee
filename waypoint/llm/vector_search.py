"""Exact top-k inner-product search with vertical branch and bound.

Vectors are quantised to integers. Queries are sent to the candidates in
chunks of bounded size; every task keeps the ``k`` best of its own candidates
for each query, and only those are shuffled. Candidates lie column by column
in blocks. Scores are accumulated a few dimensions at a time; by the
Cauchy-Schwarz inequality the dimensions still to come add at most the
product of the two remaining masses. Candidates whose upper bound is below
the ``k``-th best lower bound, or below the ``k``-th best score of earlier
blocks, are dropped and the survivors compacted.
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

# Rows of a candidate block.
CANDIDATES = 8192
# Bytes of query vectors sent to all tasks at once.
CHUNK_BYTES = 1 << 25
FOUND = "query_id long, rank int, vec_id long, score long"
# Dimensions added before the bounds are looked at again.
STEP = 16


def _quantised(width: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = matrix(batch.column(1), width)
            values = np.floor(values * scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(2).take(pa.array(rows)),
                 pa.array([v.tobytes() for v in values], pa.binary())], ["vec_id", "is_query", "vector"])

    return run


def best_of(query: np.ndarray, columns: np.ndarray, rest: list[np.ndarray], k: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of all candidates from ``least`` up that can be among the ``k`` best, ties included.

    ``columns`` is dimension by candidate; ``rest[j]`` holds the candidates'
    norms over the dimensions from ``j * STEP`` on.
    """
    alive = np.arange(columns.shape[1])
    score = np.zeros(len(alive))
    left = np.sqrt(np.cumsum((query**2)[::-1])[::-1])
    for j, at in enumerate(range(0, len(query), STEP)):
        block = columns[at: at + STEP]
        score += query[at: at + STEP] @ (block if len(alive) == columns.shape[1] else block[:, alive])
        slack = rest[j + 1][alive] * left[at + STEP] * (1 + 1e-9) if at + STEP < len(query) else 0.0
        floor = np.partition(score - slack, len(alive) - k)[len(alive) - k] if len(alive) > k else least
        keep = score + slack >= max(floor, least)
        alive, score = alive[keep], score[keep]
    return alive, score


def _vectors(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), float).reshape(len(packed), -1)


def _searched(queries: pd.DataFrame, k: int):
    """The ``k`` best of a task's candidates for each of ``queries(vec_id, vector)``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, own = _vectors(list(queries.vector)), queries.vec_id.to_numpy()
        best, names = np.full((len(own), k), -np.inf), np.zeros((len(own), k), np.int64)
        for batch in batches:
            for first in range(0, len(batch), CANDIDATES):
                block = batch.slice(first, CANDIDATES)
                ids = block.column("vec_id").to_numpy()
                columns = np.ascontiguousarray(_vectors(block.column("vector").to_pylist()).T)
                rest = [np.sqrt((columns[at:] ** 2).sum(0)) for at in range(0, len(columns), STEP)]
                for i, query in enumerate(asked):
                    # One more than asked for, as the query itself may be among them.
                    at, score = best_of(query, columns, rest, k + 1, best[i, -1])
                    other = ids[at] != own[i]
                    score, name = np.append(best[i], score[other]), np.append(names[i], ids[at[other]])
                    order = np.lexsort((name, -score))[:k]
                    best[i], names[i] = score[order], name[order]
        row, at = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[row]), pa.array(names[row, at]), pa.array(best[row, at].astype(np.int64))], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` other vectors with the highest integer inner product for each query row.

    Reads ``vec_id`` (unique) and ``embedding``; each component ``x`` counts
    as ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score``, ties
    going to the smaller ``vec_id`` and all others if there are fewer than
    ``k``. Vectors that are null or hold a null or non-finite component take
    no part; shorter ones count as padded with zeros. Scores are exact while
    they stay below 2**53. Rows that repeat an id are separate candidates, but
    not for a query with that id; of queries with one id a single one counts.
    """
    spark = vectors.sparkSession
    asked = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    width = max(asked.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    rows = stored(asked.mapInArrow(_quantised(width, scale), "vec_id long, is_query boolean, vector binary"))
    chunks = -(-rows.where("is_query").count() * 8 * width // CHUNK_BYTES)
    folder = f"{checkpoint_dir(spark)}/nearest-{uuid4().hex}"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    written = []
    for chunk in range(chunks):
        queries = rows.where(F.col("is_query") & (F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk)).select(
            "vec_id", "vector").toPandas().sort_values(["vec_id", "vector"]).drop_duplicates("vec_id")
        if queries.empty:
            continue
        found = rows.select("vec_id", "vector").mapInArrow(_searched(queries, k), "query_id long, vec_id long, score long")
        found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.parquet(f"{folder}/{chunk}")
        written.append(f"{folder}/{chunk}")
    return spark.read.schema(FOUND).parquet(*written) if written else spark.createDataFrame([], FOUND)
