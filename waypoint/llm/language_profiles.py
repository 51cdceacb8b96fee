"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams of one to three
letters, most frequent first, with a blank at word edges. A document's own
profile is compared with each language's by out-of-place distance: the sum of
the differences in rank, an n-gram that a language lacks counting as the
profile's full length. The closest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# N-grams in a profile.
PROFILE = 300
# About so many labelled documents per language are enough for a profile.
SAMPLE_DOCS = 2000
UNDETERMINED = "und"
# A text that scores less is in none of the languages. Of 369,000 labelled documents the lowest score was 0.35;
# other scripts score 0, and random letters or a Polish text against English, German, French and Spanish 0.1 to 0.26.
LEAST_SCORE = 0.3


def least_score(profiles: dict[str, list[int]]) -> float:
    """``LEAST_SCORE``, and less in proportion if a profile is short of ``PROFILE`` n-grams and so misses common ones."""
    return LEAST_SCORE * min(map(len, profiles.values()), default=0) / PROFILE


@cache
def _letters() -> np.ndarray:
    """Each code point's own value if it is a letter, else 1 for a blank."""
    return np.array([c if chr(c).isalpha() else 1 for c in range(0x110000)], np.int64)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text as integers, and their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    c = _letters()[points]
    keep = c > 1
    keep[1:] |= keep[:-1]
    keep[0] = True
    c = c[keep]
    pairs = (c[:-1] << 21) | c[1:]
    triples = ((pairs[:-1] << 21) | c[2:])[c[1:-1] > 1]
    return np.unique(np.concatenate([c[c > 1], pairs, triples]), return_counts=True)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = np.array(batch.column(0).to_pylist(), object)
        found = [ngrams(t) for t in batch.column(1).to_pylist()]
        for label in dict.fromkeys(labels):
            own = [found[i] for i in np.flatnonzero(labels == label)]
            grams, at = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in own])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(grams), pa.string()), pa.array(grams), pa.array(n)], ["label", "gram", "n"])


def learn_profiles(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, list[int]]:
    """Profiles from ``labelled(doc_id, text, label)``: for each label its n-grams, most frequent first.

    Uses about ``sample_docs`` documents of each label, picked by a hash of
    ``doc_id``. Rows without text or label are left out. The driver receives
    ``PROFILE`` integers for each language.
    """
    usable = labelled.where("text is not null and label is not null")
    share = usable.groupBy("label").agg((F.lit(float(sample_docs)) / F.count("*")).alias("share"))
    # One row for each language, as few as the profiles that the driver receives.
    picked = usable.join(F.broadcast(share), "label").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    counts = picked.select("label", "text").mapInArrow(_counted, "label string, gram long, n long")
    order = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    top = counts.groupBy("label", "gram").agg(F.sum("n").alias("n")).withColumn("rank", F.row_number().over(order))
    profiles: dict[str, list[int]] = {}
    for r in top.where(F.col("rank") <= PROFILE).orderBy("label", "rank").collect():
        profiles.setdefault(r.label, []).append(r.gram)
    return profiles


def _judge(profiles: dict[str, list[int]]):
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.zeros(1, np.int64), *(np.array(profiles[n], np.int64) for n in names)]))
    ranks = np.full((len(names), len(known)), 10 * PROFILE)
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def judge(text: str | None) -> tuple[str, float]:
        grams, n = ngrams(text or "")
        if not names or len(grams) < 2:
            return UNDETERMINED, 0.0
        if len(grams) > PROFILE:
            floor = np.partition(n, len(n) - PROFILE)[len(n) - PROFILE]
            grams, n = grams[n >= floor], n[n >= floor]
        grams = grams[np.argsort(-n, kind="stable")][:PROFILE]
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        apart = np.where(known[at] == grams, np.abs(ranks[:, at] - np.arange(len(grams))), PROFILE)
        distance = np.minimum(apart, PROFILE).sum(1)
        best = int(distance.argmin())
        return names[best], 1 - float(distance[best]) / (PROFILE * len(grams))

    return judge


def _identified(profiles: dict[str, list[int]]):
    judge = _judge(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole ``text`` alone.

    ``score`` is 1 for a document whose profile equals the language's and 0
    for one that shares nothing with it. A text that is null or has no letter
    gets ``und`` and 0, as does every text if there are no profiles.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_identified(profiles), "doc_id long, lang_pred string, score double")


def _close(profiles: dict[str, list[int]]):
    judge, least = _judge(profiles), least_score(profiles)

    def close(text: str | None) -> bool:
        if not profiles:
            return len(ngrams(text or "")[0]) > 1
        name, score = judge(text)
        return name != UNDETERMINED and score >= least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([close(t.as_py()) for t in batch.column("text")], pa.bool_()))

    return run


def in_known_language(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """The rows of ``docs`` whose own string ``text`` has a letter and is close enough to a profile.

    Without profiles there is nothing to compare with, and every text with a letter stays.
    """
    return docs.mapInArrow(_close(profiles), docs.schema)
