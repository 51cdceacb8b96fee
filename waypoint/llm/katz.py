"""Katz backoff language model in bucketed tables.

Counts of every order are discounted by Good-Turing estimates. What a context
loses goes to the words never seen after it, in proportion to the next lower
order, with a weight that makes the context's probabilities add up to one. One
unknown-word event holds what the lowest order sets aside.

N-grams are dealt out to buckets by the word before their last one. A bucket
then holds all that follows its contexts, in every order, so counts, weights and
lookups need one shuffle for learning and one for scoring. Tasks sum and sort
n-grams before they send them and pack them as arrays. Common words travel as
their rank by frequency, others as a 64-bit hash (see ``words``); what a bucket
needs to know of those is joined from the table of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm.packed import pack, release, unpack
from waypoint.llm.stored import stored
from waypoint.llm.words import hashed_words, mix

# Counts above this are reliable and keep their full weight.
RELIABLE = 5
# Most words that travel as a rank: their table, 24 bytes each, goes to every task.
COMMON = 1 << 19
# Tokens for each bucket and the fewest buckets; n-grams that a task packs at a time.
BUCKET, MIN_BUCKETS, CHUNK = 1 << 21, 12, 1 << 19
START, END = np.uint64(1), np.uint64(2)

# What a packed row holds of its bucket; rows are read in this order.
RARE, GRAMS, ASKED, SUMS = range(4)
PACKED = "bucket int, kind int, data array<binary>"


@dataclass(frozen=True, eq=False)
class Model:
    """A model in ``path`` and the figures needed besides its tables.

    ``keep`` has the discounts of each order and ``total`` what the counts of
    single words are divided by. ``common``, ``uses`` and ``p`` are the
    hashes, counts and probabilities of common words by rank.
    """

    path: str
    order: int
    tokens: int
    words: int
    unknown: float
    total: float
    keep: list[list[float]]
    buckets: int
    common: np.ndarray
    uses: np.ndarray
    p: np.ndarray


def _grams(order: int):
    """A row for every word and end: its text's id, the word ``w`` and a context for each order from 2."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words, starts in hashed_words(batch.column(1)):
                count = np.diff(starts) + 1
                w = np.insert(words, starts[1:], END)
                columns, context = [w], np.uint64(0)
                opens = np.cumsum(count) - count
                for back in range(1, order):
                    before = np.roll(w, back)
                    for place in range(back):
                        before[opens[count > place] + place] = START
                    context = mix(context * np.uint64(31) + before + np.uint64(back))
                    columns.append(context)
                ids = batch.column(0).slice(first, last - first).take(pa.array(np.repeat(np.arange(len(count)), count)))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c.view(np.int64)) for c in columns)], ["doc_id", "w", *(f"c{m}" for m in range(2, order + 1))])
        release()

    return run


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def ngrams(docs: DataFrame, order: int) -> DataFrame:
    """``doc_id, w, c2, ...`` for every token of ``docs(doc_id, text)``; every text ends with one end token."""
    contexts = "".join(f", c{m} long" for m in range(2, order + 1))
    return _texts(docs).mapInArrow(_grams(order), f"doc_id long, w long{contexts}")


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's texts hold each word, summed over about a million words at a time."""
    def summed(words: list[np.ndarray]) -> pa.RecordBatch:
        w, n = np.unique(np.concatenate(words), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(w.view(np.int64)), pa.array(n)], ["w", "n"])

    kept, size = [], 0
    for batch in batches:
        for first, last, words, _ in hashed_words(batch.column(1)):
            kept += [words, np.full(last - first, END)]
            size += len(words) + last - first
            if size >= 2 * CHUNK:
                yield summed(kept)
                kept, size = [], 0
    if size:
        yield summed(kept)
    kept.clear()
    release()


def discounts(n: dict[int, int]) -> list[float]:
    """Share that counts of 1 to ``RELIABLE`` keep, from the numbers ``n`` of n-grams with each count.

    Where the counts of counts are too few for an estimate between 0 and 1,
    a count ``r`` keeps ``r / (r + 1)``.
    """
    out = []
    for r in range(1, RELIABLE + 1):
        n1, nr, more, last = (n.get(i, 0) for i in (1, r, r + 1, RELIABLE + 1))
        common = (RELIABLE + 1) * last / n1 if n1 else 1.0
        d = ((r + 1) * more / (r * nr) - common) / (1 - common) if nr and common != 1 else 0.0
        out.append(d if 0 < d < 1 else r / (r + 1))
    return out


def _kept(c: np.ndarray, keep: list[float]) -> np.ndarray:
    """Discounted counts."""
    return c * np.append(keep, 1.0)[np.minimum(c, RELIABLE + 1).astype(np.int64) - 1]


def _coder(table: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Replaces values by their place in ``table``; others stay as they are."""
    order = np.argsort(table)
    ranked = table[order]

    def code(values: np.ndarray) -> np.ndarray:
        at = np.searchsorted(ranked, values)
        at[at == len(ranked)] = 0
        return np.where(ranked[at] == values, order[at].astype(np.uint64), values) if len(table) else values

    return code


def _decoded(codes: np.ndarray, table: np.ndarray) -> np.ndarray:
    known = codes < len(table)
    out = codes.copy()
    out[known] = table[codes[known].astype(np.int64)]
    return out


def _after(words: np.ndarray) -> np.ndarray:
    """The context ``c2`` that each word makes."""
    return mix(words + np.uint64(1))


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of rows start that are equal in all columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _rows(rows: list[tuple[int, int, list[bytes]]]) -> pa.RecordBatch:
    bucket, kind, data = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(kind, pa.int32()), pa.array(data, pa.list_(pa.binary()))], ["bucket", "kind", "data"])


def _dealt(order: int, buckets: int, common: np.ndarray, base: np.ndarray | None = None):
    """Sort n-grams and pack them by bucket, to learn from.

    To score texts, ``base`` has each common word's log10 frequency. N-grams
    then take their documents along, and each document's number of common
    words and sum of ``base`` go to some bucket.
    """
    def packed(batches: list[pa.RecordBatch], word: Callable, context: Callable) -> Iterator[pa.RecordBatch]:
        ids = None if base is None else pa.concat_arrays([b.column(0) for b in batches])
        w, c2, *more = (np.concatenate([b.column(i).to_numpy() for b in batches]).view(np.uint64) for i in range(1, order + 1))
        batches.clear()
        # The first bits of the context and of the rest bring equal n-grams together; a few may stay apart.
        at = np.argsort((c2 >> np.uint64(24) << np.uint64(24)) | (sum(more, w) >> np.uint64(40)))
        w, c2, *more = (c[at] for c in (w, c2, *more))
        first = _starts(w, c2, *more)
        ends = np.append(first, len(w))
        w, c2, *more = (c[first] for c in (w, c2, *more))
        bucket = (c2 >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
        w = word(w)
        if base is not None:
            missing, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            begin = _starts(ids, missing)
            doc = np.repeat(np.arange(len(begin), dtype=np.uint32), np.diff(np.append(begin, len(ids))))[at]
            ids, missing = ids[begin], missing[begin].view(np.uint8)
            token = np.repeat(w, np.diff(ends))
            here = np.flatnonzero(token < len(common))
            sums = np.bincount(doc[here], base[token[here].astype(np.int64)], len(ids)).astype(float)
            yield _rows([(int(bucket[0]), SUMS, [pack(c) for c in (ids, missing, np.bincount(doc[here], minlength=len(ids)), sums)])])
        for b in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[b], cuts[b + 1])
            run = _starts(c2[part])
            data = [context(c2[part][run]), np.diff(np.append(run, cuts[b + 1] - cuts[b])).astype(np.uint32), w[part], *(c[part] for c in more),
                    np.diff(ends[cuts[b]: cuts[b + 1] + 1]).astype(np.uint64)]
            if base is not None:
                rows = slice(ends[cuts[b]], ends[cuts[b + 1]])
                own = np.zeros(len(ids), bool)
                own[doc[rows]] = True
                data += [(np.cumsum(own, dtype=np.uint32) - np.uint32(1))[doc[rows]], ids[own], missing[own]]
            yield _rows([(b, GRAMS if base is None else ASKED, [pack(c) for c in data])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, context = _coder(common), _coder(_after(common))
        kept, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                kept.append(batch)
                size += len(batch)
            if size >= CHUNK or batch is None and size:
                yield from packed(kept, word, context)
                size = 0
                release()

    return run


def _unpacked(data: list[bytes], order: int, common: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
    """Words, contexts from ``c2`` and what else a packed row holds; common words stay ranks."""
    codes = unpack(data[0], np.uint64)
    c2 = np.where(codes < len(common), _after(_decoded(codes, common)), codes)
    return unpack(data[2], np.uint64), [np.repeat(c2, unpack(data[1], np.uint32)), *(unpack(c, np.uint64) for c in data[3: order + 1])], data[order + 1:]


def _key(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(context + mix(word))


def _summed(order: int, common: np.ndarray):
    """Add up each bucket's n-grams. Also returns how many occur once, twice and so on in each order, and its rare words."""
    def joined(parts: list[tuple]) -> tuple:
        w, *contexts, n = (np.concatenate(c) for c in zip(*parts, strict=True))
        parts.clear()
        key = _key(contexts[-1], w)
        at = np.argsort(key)
        first = _starts(key[at])
        n, at = np.add.reduceat(n[at], first), at[first]
        order = np.argsort(contexts[0][at])
        return *(c[at[order]] for c in (w, *contexts)), n[order]

    def row(bucket: int, parts: list[tuple]) -> pa.RecordBatch:
        w, *contexts, n = joined(parts)
        sizes = []
        for c in contexts:
            sums = n
            if c is not contexts[-1]:
                _, gram = np.unique(_key(c, w), return_inverse=True)
                sums = np.bincount(gram, n)
            sizes += np.bincount(np.minimum(sums, RELIABLE + 2).astype(np.int64), minlength=RELIABLE + 3)[1: RELIABLE + 2].tolist()
        run = _starts(contexts[0])
        data = [_coder(_after(common))(contexts[0][run]), np.diff(np.append(run, len(w))).astype(np.uint32), w, *contexts[1:], n]
        rare = np.unique(w[w >= len(common)]).view(np.int64)
        out = _rows([(bucket, GRAMS, [pack(c) for c in data])])
        return pa.RecordBatch.from_arrays([*out.columns, pa.array([sizes]), pa.array([rare])], [*out.schema.names, "sizes", "rare"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, parts, size, most = None, [], 0, CHUNK
        for batch in batches:
            for i, bucket in enumerate(batch.column(0).to_pylist()):
                if parts and bucket != last:
                    yield row(last, parts)
                    parts, size, most = [], 0, CHUNK
                    release()
                w, contexts, (n,) = _unpacked(batch.column(2)[i].as_py(), order, common)
                parts.append((w, *contexts, unpack(n, np.uint64)))
                last, size = bucket, size + len(w)
                if size > most:
                    parts, size = [joined(parts)], 0
                    most = max(CHUNK, len(parts[0][0]))
        if parts:
            yield row(last, parts)
        release()

    return run


def _rare_chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``bucket, w, p`` by bucket."""
    kept = [b for b in batches if b.num_rows]
    if kept:
        bucket, w, p = (c.to_numpy() for c in pa.Table.from_batches(kept).columns)
        at = np.argsort(bucket, kind="stable")
        cuts = _starts(bucket[at])
        yield _rows([(bucket[part[0]], RARE, [pack(w[part]), pack(p[part])]) for part in np.split(at, cuts[1:])])


def _by_bucket(rows: DataFrame) -> DataFrame:
    return rows.repartition("bucket").sortWithinPartitions("bucket", "kind")


def _words(spark: SparkSession, path: str, keep: list[float], total: float) -> DataFrame:
    """``w, uses, p`` of every word seen in training."""
    share = F.coalesce(F.get(F.array(*map(F.lit, keep)), F.col("uses").cast("int") - 1), F.lit(1.0))
    share = F.when(F.col("uses") <= RELIABLE, share).otherwise(1.0)
    return spark.read.schema("w long, uses long").parquet(f"{path}/words").withColumn("p", F.col("uses") * share / F.lit(float(total)))


def fit(docs: DataFrame, path: str, order: int = 2) -> Model:
    """Learn from all ``docs(doc_id, text)`` and write the model's tables to the new folder ``path``."""
    spark, texts = docs.sparkSession, _texts(docs)
    texts.mapInArrow(_word_counts, "w long, n long").groupBy("w").agg(F.sum("n").alias("uses")).write.parquet(f"{path}/words")
    counts = spark.read.schema("w long, uses long").parquet(f"{path}/words")
    sizes = {r.uses: r["count"] for r in counts.groupBy("uses").count().collect()}
    tokens, words, keep = sum(c * n for c, n in sizes.items()), sum(sizes.values()), [discounts(sizes)]
    # Without rare words nothing is set aside; one more token then stands for the unknown.
    left = sum(c * n * (1 - keep[0][c - 1]) for c, n in sizes.items() if c <= RELIABLE)
    total, left = (tokens, left) if left > 1e-9 * tokens and tokens else (tokens + 1, 1.0)

    least, some = 1 << 62, 0
    for c in sorted(sizes, reverse=True):
        some += sizes[c]
        if some > COMMON:
            break
        least = c
    found = _words(spark, path, keep[0], total).where((F.col("uses") >= least) | (F.col("w") == int(END))).toArrow()
    w, uses, p = (found.column(c).to_numpy() for c in ("w", "uses", "p"))
    rank = np.lexsort((w, -uses))
    common, uses, p = w[rank].view(np.uint64), uses[rank], p[rank]
    buckets = max(MIN_BUCKETS, -(-tokens // BUCKET))

    if order > 1:
        deal, grams = _dealt(order, buckets, common), _grams(order)
        dealt = texts.mapInArrow(lambda batches: deal(grams(batches)), PACKED)
        schema = f"{PACKED}, sizes array<long>, rare array<long>"
        _by_bucket(dealt).mapInArrow(_summed(order, common), schema).write.parquet(f"{path}/grams")
        grams = spark.read.schema(schema).parquet(f"{path}/grams")
        sizes = grams.agg(*[F.coalesce(F.sum(F.col("sizes")[i]), F.lit(0)) for i in range((order - 1) * (RELIABLE + 1))]).first()
        for m in range(0, len(sizes), RELIABLE + 1):
            keep.append(discounts({i + 1: n for i, n in enumerate(sizes[m: m + RELIABLE + 1]) if n}))
        rare = grams.select("bucket", F.explode("rare").alias("w")).join(_words(spark, path, keep[0], total), "w")
        rare.select("bucket", "w", "p").mapInArrow(_rare_chances, PACKED).write.parquet(f"{path}/rare")
    return Model(path, order, int(tokens), int(words), left / total, total, keep, buckets, common, uses, p)


def _tables(model: Model, grams: tuple, rare: tuple[np.ndarray, np.ndarray]) -> list[tuple]:
    """For each order from 2: n-gram keys and their probabilities, contexts and their backoff weights."""
    w, contexts, n = grams
    known = w < len(model.common)
    lower = np.zeros(len(w))
    lower[known] = model.p[w[known].astype(np.int64)]
    at = np.argsort(rare[0])
    lower[~known] = rare[1][at][np.searchsorted(rare[0][at], w[~known])]
    w, out = _decoded(w, model.common), []
    for context, keep in zip(contexts, model.keep[1:], strict=True):
        keys = _key(context, w)
        if context is contexts[-1]:
            first = np.argsort(keys)
            keys, c = keys[first], n[first]
        else:
            keys, first, gram = np.unique(keys, return_index=True, return_inverse=True)
            c = np.bincount(gram, n)
        kept = _kept(c, keep)
        names, at = np.unique(context[first], return_inverse=True)
        total, held, less = (np.bincount(at, x) for x in (c, kept, lower[first]))
        total += total - held < 1e-9 * total
        p = kept / total[at]
        out.append((keys, p, names, (1 - held / total) / np.maximum(1 - less, 1e-12)))
        if context is not contexts[-1]:
            lower = p[gram]
    return out


def _place(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values the sorted table holds and where."""
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return (table[at] == values if len(table) else np.zeros(len(values), bool)), at


def _ids(ids: bytes, missing: bytes) -> pa.Array:
    return pa.array(unpack(ids, np.int64), mask=unpack(missing, np.uint8).astype(bool))


def _found(ids: pa.Array, tokens: np.ndarray, base: np.ndarray, score: np.ndarray, w: np.ndarray | None = None, lacks: np.ndarray | None = None):
    words = pa.nulls(len(ids), pa.int64()) if w is None else pa.array(w.view(np.int64))
    lacks = np.zeros(len(ids), bool) if lacks is None else lacks
    return pa.RecordBatch.from_arrays(
        [ids, words, pa.array(tokens.astype(np.int64)), pa.array(base), pa.array(score.astype(float)), pa.array(lacks.astype(np.int64))],
        ["doc_id", "w", "n_tokens", "base_score", "score", "lacks"])


def _scored(model: Model):
    """Sums for each document and bucket; tokens that are rare words get a row with ``w`` instead.

    ``lacks`` counts those whose probability under the lowest order is still to be added to ``score``.
    """
    def answer(tables: list[tuple], data: list[bytes]) -> Iterator[pa.RecordBatch]:
        codes, contexts, (rows, doc, ids, missing) = _unpacked(data, model.order, model.common)
        w, score, open_ = _decoded(codes, model.common), np.zeros(len(codes)), np.arange(len(codes))
        for context, (keys, p, names, backoff) in zip(contexts[::-1], tables[::-1], strict=False):
            seen, at = _place(_key(context[open_], w[open_]), keys)
            score[open_[seen]] += np.log10(p[at[seen]])
            open_ = open_[~seen]
            seen, at = _place(context[open_], names)
            score[open_[seen]] += np.log10(backoff[at[seen]])
        common, lacks = codes < len(model.common), np.zeros(len(codes), bool)
        lacks[open_] = True
        here = lacks & common
        score[here] += np.log10(model.p[codes[here].astype(np.int64)])

        gram = np.repeat(np.arange(len(codes)), unpack(rows, np.uint64).astype(np.int64))
        ids, doc, done = _ids(ids, missing), unpack(doc, np.uint32), common[gram]
        zeros = np.zeros(len(ids))
        yield _found(ids, zeros, zeros, np.bincount(doc[done], score[gram[done]], len(ids)))
        gram, doc = gram[~done], doc[~done]
        yield _found(ids.take(pa.array(doc)), np.ones(len(doc)), np.zeros(len(doc)), score[gram], w[gram], lacks[gram])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rare, tables = None, [], []
        for batch in batches:
            for i, (bucket, kind) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)):
                if bucket != last:
                    last, rare, tables = bucket, [(np.zeros(0, np.uint64), np.zeros(0))], []
                    release()
                data = batch.column(2)[i].as_py()
                if kind == RARE:
                    rare.append((unpack(data[0], np.uint64), unpack(data[1], np.float64)))
                elif kind == GRAMS:
                    w, contexts, (n,) = _unpacked(data, model.order, model.common)
                    tables = _tables(model, (w, contexts, unpack(n, np.uint64)), tuple(map(np.concatenate, zip(*rare, strict=True))))
                elif kind == ASKED:
                    yield from answer(tables, data)
                else:
                    ids = _ids(*data[:2])
                    yield _found(ids, unpack(data[2], np.int64), unpack(data[3], np.float64), np.zeros(len(ids)))

    return run


def score(spark: SparkSession, model: Model, docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text)``; ``doc_id`` is unique.

    Returns ``doc_id, n_tokens, n_known, base_score, score``: the number of
    tokens, of those seen in training, and the text's log10 probability under
    add-one word frequencies and under the model. A null text is empty.
    """
    grams = ngrams(docs, model.order)
    if model.order > 1:
        base = np.log10((model.uses + 1) / float(model.tokens + model.words + 1))
        rows = grams.mapInArrow(_dealt(model.order, model.buckets, model.common, base), PACKED)
        for table in ("grams", "rare"):
            rows = rows.union(spark.read.schema(PACKED).parquet(f"{model.path}/{table}"))
        found = stored(_by_bucket(rows).mapInArrow(
            _scored(model), "doc_id long, w long, n_tokens long, base_score double, score double, lacks long"))
    else:
        found = grams.select("doc_id", "w", F.lit(1).alias("n_tokens"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"), F.lit(1).alias("lacks"))
    done = found.where("w is null").select("doc_id", "n_tokens", F.col("n_tokens").alias("n_known"), "base_score", "score")
    uses = F.coalesce("uses", F.lit(0))
    rest = found.where("w is not null").join(_words(spark, model.path, model.keep[0], model.total), "w", "left").select(
        "doc_id", "n_tokens", F.when(uses > 0, F.col("n_tokens")).otherwise(0).alias("n_known"),
        (F.col("n_tokens") * F.log10((uses + 1) / F.lit(float(model.tokens + model.words + 1)))).alias("base_score"),
        (F.col("score") + F.col("lacks") * F.log10(F.coalesce("p", F.lit(model.unknown)))).alias("score"))
    return done.union(rest).groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
