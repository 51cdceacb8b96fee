"""Text operators on small invented tables with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from waypoint.llm import mixture, packing
from waypoint.llm.language_profiles import identify_language, learn_profiles
from waypoint.llm.mixture import mix_sources
from waypoint.llm.packing import pack_pieces, token_pieces
from waypoint.llm.tokens import WordEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tokenizer_json():
    return (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")


def test_language_of_held_out_documents(spark, documents):
    profiles = learn_profiles(documents.where("doc_id % 4 <> 2").selectExpr("doc_id", "text", "lang as label"))
    assert set(profiles) == {"en", "de", "fr", "es"}
    found = identify_language(documents, profiles).join(documents, "doc_id").where("doc_id % 4 = 2").collect()
    right = [r.lang_pred == r.lang for r in found]
    assert sum(right) >= 0.97 * len(right)
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, "the cat"), (5, "le chat" * 20_000), (6, "ab\u0000c"), (7, "猫")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int")
    labelled = spark.createDataFrame(
        [(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "en"), (4, "x", None)],
        "doc_id long, text string, label string")
    got = {r.doc_id: r.lang_pred for r in identify_language(docs, learn_profiles(labelled)).collect()}
    assert {i for i, lang in got.items() if lang == "und"} == {1, 2, 3}
    assert (got[4], got[5]) == ("en", "fr")
    nothing = learn_profiles(labelled.where("false"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}


def test_texts_in_no_labelled_language_are_dropped(spark, documents):
    # Made-up texts: other scripts, random letters and nothing at all.
    odd = [(-1, "Это простой текст"), (-2, "这是一个简单的文本"), (-3, "xqz jkw vvv qqq zxcv"), (-4, "12 !?"), (-5, None), (-6, "this is a plain text")]
    columns = documents.select("doc_id", "text", "lang")
    docs = columns.union(spark.createDataFrame([(*r, None) for r in odd], columns.schema))
    kept = {r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert kept == {r.doc_id for r in documents.select("doc_id").collect()} | {-6}


def test_documents_without_id_or_labels_are_kept(spark):
    # Made-up documents; two have no id.
    rows = [(None, "the cat and the dog", "en"), (None, "the dog", "en"), (-3, "le chat et le chien", "fr"), (4, "12 !?", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for given in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = corpus_pipeline.with_language(spark, given, "").collect()
        assert sorted(r.text for r in kept) == sorted(text for _, text, _ in rows[:3])
        assert len({r.doc_id for r in kept}) == 3 and max(r.doc_id for r in kept) == -3


def targets_by_filling(sizes, weights, percent, most):
    """Share the total by weight, again and again among those below their cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = sum(sizes.values()) * percent / 100, set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not over:
            return out | {s: weight[s] * level for s in open_}
        out |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        open_ -= over
    return out


@pytest.mark.parametrize("fan_in", [32, 4])
def test_mixture(spark, monkeypatch, fan_in):
    monkeypatch.setattr(mixture, "FAN_IN", fan_in)
    rng = random.Random(1)
    names = ["a", "b", "B", None, "é", "c", "tiny", "blank"]
    rows = [(i, rng.choices(names[:6], [30, 5, 3, 2, 1, 1])[0], " \tw" * rng.randint(0, 60)) for i in range(1500)]
    rows += [(2000, "tiny", "one\n"), (2001, "blank", " "), (2002, "blank", None), (2003, None, None)]
    docs = spark.createDataFrame([(i, s, t, 5) for i, s, t in rows], "doc_id long, source string, text string, size int")
    size = {i: len(WORD.findall(t or "")) for i, _, t in rows}
    total, longest = defaultdict(int), defaultdict(int)
    for i, s, _ in rows:
        total[s] += size[i]
        longest[s] = max(longest[s], size[i])
    expected = targets_by_filling(total, (3, 1, 2), 150, 2)
    got = mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in got} == size and len(got) == len(rows)
    source, taken = {i: s for i, s, _ in rows}, defaultdict(int)
    for r in got:
        assert r.source_size == total[source[r.doc_id]]
        assert r.target == pytest.approx(expected[source[r.doc_id]])
        assert r.taken == r.copies * r["size"] and r.copies in (0, 1, 2)
        taken[source[r.doc_id]] += r.taken
    for s, words in taken.items():
        assert abs(words - expected[s]) <= longest[s] + 1e-6
    assert sorted(mix_sources(docs).collect()) == sorted(got)
    assert mix_sources(docs.where("false")).collect() == []


def test_mixture_expectation(spark):
    """Over many groups of equal documents, each document's chance is the expected one."""
    docs = spark.range(4000).selectExpr("id as doc_id", "case when id < 3000 then 'a' else 'b' end as source", "repeat('w ', int(1 + id % 7)) as text")
    rows = mix_sources(docs, (1,), 50, 1).collect()
    for k in range(7):
        for source in (range(3000), range(3000, 4000)):
            own = [r for r in rows if r.doc_id % 7 == k and r.doc_id in source]
            assert abs(np.mean([r.copies for r in own]) - own[0].target / own[0].source_size) < 0.15


def test_packing(spark, documents, tokenizer_json, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 500)
    odd = [(-1, None), (-2, ""), (-3, "Ça va bien? I'll  say:\t<|endoftext|> 12\n"), (-4, "é ́e " * 9000)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = {}
    for r in docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at:at + 2048], "<u4")
            expected[r.doc_id, piece] = (at, len(part), crc32(part.tobytes()))
    rows = pack_pieces(token_pieces(docs, tokenizer_json, 2048), 2048).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    fewest = sum(n for _, n, _ in expected.values()) / 2048
    assert len(sequences) <= fewest * 1.02 + 4


def test_short_pieces_fill_sequences_across_groups(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    pieces = spark.range(2000).selectExpr("id as doc_id", "0 as piece", "0L as start", "5 + id % 7 as length", "id as ids_crc32")
    rows = pack_pieces(pieces, 512).collect()
    assert sorted((r.doc_id, r.length, r.ids_crc32) for r in rows) == [(i, 5 + i % 7, i) for i in range(2000)]
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= -(-sum(ends.values()) // 512) + 1


def test_word_ids_are_text_ids(tokenizer_json):
    # Made-up texts: special tokens, control characters and capitals whose lower case ends in a mark.
    texts = [None, "", " ", "The, the THE. x_ _x \"Hi!\" don't. 'a',", "<|endoftext|> <|endoftext|>. a<|endoftext|>b", "İ. É. ẞ! ½. 中文。",
             "a\nb.\n\tc", "a\x01b \x01 \x01\x01 c. x\x01.", "\x1c a\x1cb a\u00a0b.\u3000c"]
    tokenizer, encoder = Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)
    for _ in range(2):
        for first, last, ids, starts in encoder.encode(pa.array(texts), 0):
            found = [part.tolist() for part in np.split(ids, starts[1:-1])]
            assert found == [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts[first:last]]


def test_packing_repeats_and_nothing(spark, tokenizer_json):
    docs = spark.createDataFrame([(1, "a b c", 0)] * 5, "doc_id long, text string, offset int")
    rows = pack_pieces(token_pieces(docs, tokenizer_json, 8), 8).collect()
    assert sorted(r.offset for r in rows) == [0, 0, 0, 4, 4]
    assert pack_pieces(token_pieces(docs.where("false"), tokenizer_json, 8), 8).collect() == []
