"""Near-duplicate documents against a comparison of all pairs of full shingle sets."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from waypoint.llm.minhash_dedup import near_duplicates
from waypoint.llm.words import hashed_words

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def expected(rows, width, percent):
    """Shingle set sizes and smallest reachable ids, from all pairs."""
    sets = {}
    for i, text in rows:
        w = words_of(text)
        grams = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
        sets[i] = grams
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def made_up_texts():
    """Invented word salad with exact copies, chains of edited copies and odd rows."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Éa", "ß", "a b"]
    texts = [None, "", " \t\n", "one", "One", "one two three", "ONE two\tthree", "x" * 5000]
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(3, 150))
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("  ".join(words))
            if rng.random() < 0.4:
                texts.append(texts[-1].upper())
    texts.append(" ".join(rng.choices(vocabulary, k=30_000)))
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_hashed_words_tell_words_apart():
    texts = [t for _, t in made_up_texts()]
    names = {}
    for first, last, hashes, starts in hashed_words(pa.array(texts, pa.string())):
        for i in range(first, last):
            own = words_of(texts[i])
            got = hashes[starts[i - first]:starts[i - first + 1]].tolist()
            assert len(own) == len(got)
            for w, h in zip(own, got, strict=True):
                assert names.setdefault(w, h) == h
    assert len(set(names.values())) == len(names)


def test_matches_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], "doc_id long, text string, component_id string, n int")
    for width in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, width).collect()}
        assert got == expected(rows, width, 80)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs).collect() == []
