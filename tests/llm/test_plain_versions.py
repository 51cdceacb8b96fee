"""Language profiles, URL scores and language-model scores against plain versions that follow the definitions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from math import log, log10

import pytest
from pyspark.sql import functions as F

from waypoint.llm import katz
from waypoint.llm.jobs import URL_RULES
from waypoint.llm.language_profiles import PROFILE, identify_language, learn_profiles
from waypoint.llm.url_model import CALIBRATION_SHARE, ORDER, SYMBOLS, judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, name):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/{name}.parquet")


def ranked_ngrams(texts):
    """The most frequent letter n-grams of ``texts``, ties going to the shorter and then the smaller one."""
    n = Counter()
    for text in texts:
        words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
        line = f" {' '.join(words)} " if words else " "
        n.update(c for c in line if c != " ")
        n.update(a + b for a, b in zip(line, line[1:]))
        n.update(a + b + c for a, b, c in zip(line, line[1:], line[2:]) if b != " ")
    return sorted(n, key=lambda g: (-n[g], len(g), g))[:PROFILE]


def test_languages(spark):
    docs = table(spark, "documents").select("doc_id", "text", F.col("lang").alias("label"))
    rows = docs.collect()
    texts = defaultdict(list)
    for r in rows:
        if r.text is not None and r.label is not None and r.doc_id % 4 != 2:
            texts[r.label].append(r.text)
    ranks = {name: {g: i for i, g in enumerate(ranked_ngrams(own))} for name, own in texts.items()}
    got = {r.doc_id: r for r in identify_language(docs, learn_profiles(docs.where("doc_id % 4 <> 2"))).collect()}
    assert len(got) == len(rows)
    for r in rows:
        own = ranked_ngrams([r.text or ""])
        if not own:
            assert (got[r.doc_id].lang_pred, got[r.doc_id].score) == ("und", 0)
            continue
        apart = {name: sum(min(abs(rank.get(g, 2 * PROFILE + i) - i), PROFILE) for i, g in enumerate(own)) for name, rank in ranks.items()}
        best = min(sorted(apart), key=apart.get)
        assert (got[r.doc_id].lang_pred, got[r.doc_id].score) == (best, pytest.approx(1 - apart[best] / (PROFILE * len(own))))


def url_model(texts):
    """Chance of a character after the ``ORDER`` before it: every context length, smoothed by the shorter one."""
    seen = defaultdict(Counter)
    for text in texts:
        for at in range(ORDER, len(text)):
            for n in range(ORDER + 1):
                seen[text[at - n: at]][text[at]] += 1

    def chance(before, c):
        own = seen[before]
        if not before:
            return (own[c] + 1) / (sum(own.values()) + SYMBOLS)
        kinds = sum(n > 0 for n in own.values())
        return (own[c] + kinds * chance(before[1:], c)) / (sum(own.values()) + kinds) if kinds else chance(before[1:], c)

    return chance


def test_url_scores(spark):
    rows = judge_urls(table(spark, "pages"), URL_RULES).withColumn("held", F.pmod(F.xxhash64("host", "path"), F.lit(CALIBRATION_SHARE)) == 0).collect()
    urls = {r.page_id: r.url or "" for r in table(spark, "pages").select("page_id", "url").collect()}

    def framed(r):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r.host + r.path)
        return "^" * ORDER + re.sub("[^a-z0./_%:-]", "*", re.sub("[1-9]", "0", text)) + "$"

    models = [url_model([framed(r) for r in rows if r.rule is not None and r.verdict == verdict and not r.held]) for verdict in ("allow", "block")]
    assert len(rows) == len(urls)
    by_model = {"allow": [], "block": []}
    for r in rows:
        rest = urls[r.page_id].partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        assert (r.host, r.path) == (re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):])[0])
        text = framed(r)
        steps = [log(models[0](text[i - ORDER: i], text[i])) - log(models[1](text[i - ORDER: i], text[i])) for i in range(ORDER, len(text))]
        assert r.score == pytest.approx(sum(steps) / len(steps) if r.host + r.path else 0, abs=1e-9)
        if r.rule is None:
            by_model[r.verdict].append(r.score)
    assert min(by_model["allow"], default=1e9) >= max(by_model["block"], default=-1e9)


def discounted(counts):
    """Good-Turing counts: from 1 to 5 each keeps what the numbers of rarer and less rare n-grams say."""
    n = Counter(counts.values())
    common = 6 * n[6] / n[1] if n[1] else 1
    keep = {}
    for r in range(1, 6):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common) if n[r] and common != 1 else 0
        keep[r] = d if 0 < d < 1 else r / (r + 1)
    return {gram: c * keep.get(c, 1) for gram, c in counts.items()}


def test_language_model_scores(spark, tmp_path):
    docs = table(spark, "documents").select("doc_id", "text")
    tokens = {r.doc_id: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(r.text or "")] + [None] for r in docs.collect()}
    one, two = Counter(), Counter()
    for i, own in tokens.items():
        if i % 7 != 2:
            one.update(own)
            two.update(zip(["", *own], own))
    total, pair = sum(one.values()), discounted(two)
    single = {w: k / total for w, k in discounted(one).items()}
    unseen = 1 - sum(single.values())
    after, keep, lower = Counter(), Counter(), Counter()
    for (before, w), k in pair.items():
        after[before] += two[before, w]
        keep[before] += k
        lower[before] += single[w]

    def chance(before, w):
        whole = after[before] + (after[before] - keep[before] < 1e-9 * after[before])
        if (before, w) in pair:
            return pair[before, w] / whole
        backoff = (1 - keep[before] / whole) / (1 - lower[before]) if after[before] else 1
        return backoff * single.get(w, unseen)

    model = katz.fit(docs.where("doc_id % 7 <> 2"), f"{tmp_path}/model")
    scores = {r.doc_id: r.score for r in katz.score(spark, model, docs).collect()}
    assert scores.keys() == tokens.keys()
    for i, own in tokens.items():
        assert scores[i] == pytest.approx(sum(log10(chance(before, w)) for before, w in zip(["", *own], own)), rel=1e-9)
