"""Katz backoff: counts against a plain count, probabilities that add up to one, held-out gain."""

from __future__ import annotations

import os
import re
from collections import Counter
from math import log10

import pytest

from waypoint.llm import katz

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ROWS = [(1, "a b a c"), (2, "A b\ta d e"), (3, None), (4, ""), (5, "b a c a b a"), (6, "e " * 300), (7, "a b a c")]
SCHEMA = "doc_id long, text string"


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_add_up(spark, tmp_path, order):
    """After any history, all known words, the end and one unknown word have probability one."""
    model = katz.fit(spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/model", order)
    histories = ["", "a", "a b", "b a", "e e", "zzz", "a zzz", "d e"]
    texts = [(0, h) for h in histories]
    texts += [(0, f"{h} {w}") for h in histories for w in ("a", "b", "c", "d", "e", "unknown")]
    rows = {i: t for i, (_, t) in enumerate(texts)}
    # A text's score ends with its end token: P(h w) = score(h w) - P(end | h w) is read off one word longer texts.
    scores = {rows[r.doc_id].strip(): r.score for r in katz.score(spark, model, spark.createDataFrame(list(rows.items()), SCHEMA)).collect()}
    ends = end_chances(spark, model, sorted(scores), order)
    for h in histories:
        prefix = scores[h] - log10(ends[h])
        total = ends[h] + sum(10 ** (scores[f"{h} {w}".strip()] - log10(ends[f"{h} {w}".strip()]) - prefix) for w in ("a", "b", "c", "d", "e", "unknown"))
        assert total == pytest.approx(1, abs=1e-9)


def end_chances(spark, model, texts, order):
    """Chance of the end after each text: from the score of its last n-gram alone."""
    rows = list(enumerate(texts))
    grams = katz.ngrams(spark.createDataFrame(rows, SCHEMA), order)
    last = grams.where(f"w = {int(katz.END)}")
    original, katz.ngrams = katz.ngrams, lambda docs, order: last
    try:
        return {texts[r.doc_id]: 10 ** r.score for r in katz.score(spark, model, None).collect()}
    finally:
        katz.ngrams = original


def test_counts_and_gain(spark, tmp_path):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text")
    model = katz.fit(docs.where("doc_id % 7 <> 2"), f"{tmp_path}/model")
    tokens = {r.doc_id: [*(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")), "\n"] for r in docs.collect()}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total = sum(counts.values())
    assert (model.tokens, model.words) == (total, len(counts))
    held = [0.0, 0.0]
    for r in katz.score(spark, model, docs).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        if r.doc_id % 7 == 2:
            held = [held[0] + r.base_score, held[1] + r.score]
    assert held[1] > held[0]


def test_model_is_compact_and_complete_without_ranks(spark, tmp_path, monkeypatch):
    """The tables take far less than two hashes an n-gram, and neither ranks nor the size of chunks changes a score."""
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet").select("doc_id", "text")
    learnt = docs.where("doc_id % 7 <> 2")
    model = katz.fit(learnt, f"{tmp_path}/model")
    scores = {r.doc_id: tuple(r) for r in katz.score(spark, model, docs).collect()}
    size = sum(f.stat().st_size for f in (tmp_path / "model").rglob("*.parquet"))
    assert size < 12 * katz.ngrams(learnt, 2).select("w", "c2").distinct().count()
    monkeypatch.setattr(katz, "COMMON", 50)
    monkeypatch.setattr(katz, "CHUNK", 20_000)
    model = katz.fit(learnt, f"{tmp_path}/other")
    assert len(model.common) <= 51
    for r in katz.score(spark, model, docs).collect():
        assert tuple(r) == pytest.approx(scores.pop(r.doc_id), rel=1e-9)
    assert not scores


def test_nothing_to_learn_from(spark, tmp_path):
    model = katz.fit(spark.createDataFrame([], SCHEMA), f"{tmp_path}/model")
    rows = katz.score(spark, model, spark.createDataFrame([(1, None), (2, "a b")], SCHEMA)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, r.score) for r in rows} == {(1, 1, 0, 0.0), (2, 3, 0, 0.0)}
