"""Each stage of the corpus pipeline on small invented documents, and the whole run on the smallest tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def docs(spark):
    """Distinct texts, exact copies, a near copy, a repeated id and columns named like the stages' own."""
    words = [f"{a}{b}" for a in "bcdfghklmn" for b in ("ando", "erin", "ilo", "osta", "umel", "ar")]
    texts = [" ".join(words[(i * 7 + j * (i + 1)) % len(words)] for j in range(40)) for i in range(12)]
    rows = [(i, t, "xx", "ab"[i % 2], 1, 2) for i, t in enumerate(texts)]
    rows += [(20, texts[0], "xx", "a", 1, 2), (21, texts[1] + " more", "xx", "b", 1, 2), (5, texts[5], "xx", "b", 1, 2)]
    rows += [(30, None, None, None, None, None), (31, "12 34", "xx", "a", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _copy int, copies int")


def test_near_duplicates_keep_one_of_each_group(spark, docs):
    kept = Counter(r.doc_id for r in pipeline.without_near_duplicates(spark, docs, "").collect())
    assert set(kept) == {*range(12), 30, 31}


def test_mixture_repeats_rows_with_all_their_columns(spark, docs):
    got = pipeline.mixed(spark, docs, "")
    assert got.columns == docs.columns
    rows = Counter(got.collect())
    assert set(rows) <= set(docs.collect())
    assert max(rows.values()) <= 4 and sum(rows.values()) <= 2 * docs.count() + 2


def test_packing_places_every_document_once(spark, docs):
    got = pipeline.packed(spark, docs.dropDuplicates(["doc_id"]), "")
    assert {r.doc_id for r in got.collect()} == {*range(12), 20, 21, 30, 31}


def test_whole_run(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    packed = pipeline.run(spark, folder)
    known = spark.read.parquet(f"{folder}/documents.parquet")
    assert packed.select("doc_id").distinct().join(known, "doc_id", "left_anti").isEmpty()
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert fill.agg(F.max("n")).first()[0] <= pipeline.SEQUENCE_TOKENS
