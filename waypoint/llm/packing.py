"""Packing tokenised documents into sequences with a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence and dealt into groups of
about ``GROUP`` pieces, each packed on its own. A group is solved by several
islands. An island keeps a few packings; the first comes from best fit over
falling lengths. A child takes whole well-filled sequences from one parent,
drops the other parent's sequences that hold the same pieces and puts the
pieces displaced by this back by best fit. After each round every island sends
its best packing to the next island. Spark deals out the islands of all groups
and moves the migrants in one shuffle per round. At last the least filled sequences
of a few groups at a time are packed together, level by level, until one is left.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypoint.llm.tokens import shared_encoder
from waypoint.session import checkpoint_dir

# Pieces packed together.
GROUP = 4096
# Groups whose least filled sequences are packed together: even of one-token pieces, few enough for one task.
FAN_IN = 4
ISLANDS, ROUNDS, CHILDREN, POPULATION = 2, 2, 6, 3
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer_json: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_json)
        for batch in batches:
            for first, last, ids, starts in encoder.encode(batch.column(1), end):
                size = np.diff(starts)
                count = -(-size // capacity)
                doc = np.repeat(np.arange(len(size)), count)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * capacity
                length = np.minimum(size[doc] - start, capacity)
                raw, begin = memoryview(ids.astype("<u4").view(np.uint8)), (starts[doc] + start) * 4
                codes = [crc32(raw[a: a + n]) for a, n in zip(begin.tolist(), (length * 4).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(doc)), pa.array(piece, pa.int32()),
                     pa.array(start), pa.array(length), pa.array(codes, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end: int = 0) -> DataFrame:
    """Cut each document's token ids, followed by the id ``end``, into pieces of at most ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``; a null text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pieces(tokenizer_json, capacity, end), PIECE)


def best_fit(sizes: list[int], capacity: int, items: list[int], bins: list[list[int]]) -> list[list[int]]:
    """``bins`` with ``items`` added, longest first, each to the fullest bin with room for it."""
    bins = [list(b) for b in bins]
    room = sorted((capacity - sum(sizes[i] for i in b), at) for at, b in enumerate(bins))
    for i in sorted(items, key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        insort(room, (free - sizes[i], b))
    return bins


def _merit(sizes: list[int], bins: list[list[int]]) -> tuple[int, int]:
    """Fewer sequences are better; of equally many, unevenly filled ones are."""
    return -len(bins), sum(sum(sizes[i] for i in b) ** 2 for b in bins)


def crossover(sizes: list[int], capacity: int, one: list[list[int]], other: list[list[int]], rng: np.random.Generator) -> list[list[int]]:
    """A child of two packings: well-filled sequences of ``other`` injected into ``one``."""
    fill = np.array([sum(sizes[i] for i in b) for b in other])
    full = np.flatnonzero((fill >= np.quantile(fill, 0.5)) & (rng.random(len(fill)) < 0.5))
    injected = [other[b] for b in full]
    there = {i for b in injected for i in b}
    kept = [b for b in one if there.isdisjoint(b)]
    placed = there.union(*kept)
    return best_fit(sizes, capacity, [i for b in one for i in b if i not in placed], injected + kept)


def _coded(bins: list[list[int]], n: int) -> bytes:
    """A packing as the bin number of each piece."""
    out = np.zeros(n, np.int32)
    for at, b in enumerate(bins):
        out[b] = at
    return out.tobytes()


def _decoded(packing: bytes) -> list[list[int]]:
    number = np.frombuffer(packing, np.int32)
    order = np.argsort(number, kind="stable")
    return [b.tolist() for b in np.split(order, np.flatnonzero(np.diff(number[order])) + 1)] if len(number) else []


STATE = "group int, island int, sizes binary, packings array<binary>"


def _sorted(pieces: pd.DataFrame) -> pd.DataFrame:
    return pieces.sort_values(["length", "doc_id", "piece", "copy"], ascending=[False, True, True, True], kind="stable")


def _settled(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        sizes = _sorted(pieces).length.to_numpy(np.int32)
        first = _coded(best_fit(sizes.tolist(), capacity, list(range(len(sizes))), []), len(sizes))
        return pd.DataFrame({"group": pieces["group"].iloc[0], "island": range(ISLANDS), "sizes": sizes.tobytes(),
                             "packings": [[first]] * ISLANDS})

    return run


def _evolved(capacity: int, number: int):
    """One round on one island; returns its population and the best packing for the next island."""
    def run(key: tuple, state: pd.DataFrame) -> pd.DataFrame:
        sizes = np.frombuffer(state.sizes.iloc[0], np.int32).tolist()
        rng = np.random.default_rng([*map(int, key), number])
        people = [_decoded(p) for p in dict.fromkeys(p for ps in state.packings for p in ps)]
        fewest = -(-sum(sizes) // capacity)
        while len(people) < POPULATION:
            order = rng.permutation(len(sizes)).tolist()
            half = len(order) // 2
            people.append(best_fit(sizes, capacity, order[half:], best_fit(sizes, capacity, order[:half], [])))
        people.sort(key=lambda p: _merit(sizes, p), reverse=True)
        for _ in range(CHILDREN):
            if len(people[0]) == fewest:
                break
            one, other = rng.choice(len(people), 2, replace=False)
            people.append(crossover(sizes, capacity, people[one], people[other], rng))
            people.sort(key=lambda p: _merit(sizes, p), reverse=True)
            people = people[:POPULATION]
        coded = [_coded(p, len(sizes)) for p in people]
        return pd.DataFrame({"group": key[0], "island": [key[1], (key[1] + 1) % ISLANDS], "sizes": state.sizes.iloc[0],
                             "packings": [coded, coded[:1]]})

    return run


PLACED = f"{PIECE}, sequence_id long, offset long, group int, open boolean"


def _laid_out(pieces: pd.DataFrame, group: int) -> pd.DataFrame:
    """``pieces`` with their offsets, those of the least filled sequence marked as ``open``."""
    sequences = pieces.groupby("sequence_id").length
    pieces["offset"] = sequences.cumsum() - pieces.length
    pieces["group"], pieces["open"] = group, pieces.sequence_id == sequences.sum().idxmin()
    return pieces[["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "group", "open"]]


def _placed(key: tuple, pieces: pd.DataFrame, states: pd.DataFrame) -> pd.DataFrame:
    pieces = _sorted(pieces)
    best = min(sorted(p for ps in states.packings for p in ps), key=lambda p: np.frombuffer(p, np.int32).max())
    number = np.frombuffer(best, np.int32)
    pieces["sequence_id"] = (int(key[0]) << 32) + number.astype(np.int64)
    return _laid_out(pieces, int(key[0]))


def _merged(capacity: int):
    """Packs the pieces of several sequences again, into as many or fewer of them."""
    def run(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece", "sequence_id", "offset"], ascending=[False, True, True, True, True])
        ids = np.unique(pieces.sequence_id)
        bins = best_fit(pieces.length.tolist(), capacity, list(range(len(pieces))), [])
        if len(bins) <= len(ids):
            pieces["sequence_id"] = ids[np.frombuffer(_coded(bins, len(pieces)), np.int32)]
        return _laid_out(pieces, int(key[0]))

    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place ``pieces`` (see ``token_pieces``) into as few sequences of ``capacity`` tokens as can be found.

    Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow each
    other without gaps from offset 0. Repeated rows are placed one by one.
    """
    checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("copy", F.monotonically_increasing_id()).checkpoint()
    groups = -(-pieces.count() // GROUP) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "copy"), F.lit(groups)).cast("int"))
    states = dealt.select("group", "doc_id", "piece", "copy", "length").groupBy("group").applyInPandas(_settled(capacity), STATE)
    for number in range(ROUNDS):
        states = states.groupBy("group", "island").applyInPandas(_evolved(capacity, number), STATE)
    placed = dealt.groupBy("group").cogroup(states.select("group", "packings").groupBy("group")).applyInPandas(_placed, PLACED).checkpoint()
    settled = []
    while groups > 1:
        groups = -(-groups // FAN_IN)
        settled.append(placed.where("not open"))
        left = placed.where("open").withColumn("group", F.floor(F.col("group") / FAN_IN).cast("int"))
        placed = left.groupBy("group").applyInPandas(_merged(capacity), PLACED).checkpoint()
    return reduce(DataFrame.union, settled, placed).drop("group", "open")
