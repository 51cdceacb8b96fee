"""Corpus jobs over a folder of tables: ``documents``, ``embeddings``, ``pages``, ``conversations``.

Each function takes ``(spark, location)``, where ``location`` holds
``<table>.parquet``, and runs one operator on the whole table.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm import katz
from waypoint.llm.centroid_clusters import cluster_vectors
from waypoint.llm.chat_format import format_chats
from waypoint.llm.embedding_dedup import near_duplicate_vectors
from waypoint.llm.hard_negatives import hard_negatives
from waypoint.llm.language_profiles import identify_language, learn_profiles
from waypoint.llm.minhash_dedup import near_duplicates
from waypoint.llm.mixture import mix_sources
from waypoint.llm.packing import pack_pieces, token_pieces
from waypoint.llm.repeated_passages import repeat_digests
from waypoint.llm.url_model import judge_urls
from waypoint.llm.vector_search import top_inner_products
from waypoint.session import checkpoint_dir

URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{table}.parquet")


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(folder: str | None = None) -> str:
    """Contents of the word-level BPE tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def embedding_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.95, with the representative of each group."""
    return near_duplicate_vectors(read(spark, location, "embeddings"), 0.95)


def chat_texts(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation repaired to legal role order and rendered."""
    return format_chats(read(spark, location, "conversations"))


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Every page's URL allowed or blocked by rule or by the character model."""
    return judge_urls(read(spark, location, "pages"), URL_RULES)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document, with profiles learnt from three of four folds."""
    docs, held_out = read(spark, location, "documents"), fold(4) == 2
    profiles = learn_profiles(docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("label")))
    return identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector id with all other vectors."""
    return top_inner_products(read(spark, location, "embeddings"), F.col("vec_id") % 50 == 0, 5, 256)


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.8 of their four-word shingles."""
    return near_duplicates(read(spark, location, "documents"), 4, 80)


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document enter a mixture of 150 % of all words, weighted by source."""
    return mix_sources(read(spark, location, "documents"), (3, 1, 2), 150, 2).drop("copies")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2,048."""
    pieces = token_pieces(read(spark, location, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def document_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log10 probability of every document under a bigram model learnt from six of seven folds."""
    docs, held_out = read(spark, location, "documents").select("doc_id", "text"), fold(7) == 2
    model = katz.fit(docs.where(~held_out), f"{checkpoint_dir(spark)}/katz-{uuid4().hex}", 2)
    return katz.score(spark, model, docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def vector_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Every embedding's cluster among 16, after three rounds, with a digest of the cluster's centroid."""
    found = cluster_vectors(read(spark, location, "embeddings"), k=16, rounds=3, scale=64, width=64, seed=1)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def mined_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Three hard negatives for the five best positives of every fiftieth vector id.

    Every seventh id moves on to the next of the ten labels first, so that
    labels do not merely follow the vectors.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, location, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def documents_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What removing every repeated passage of 400 bytes leaves of each document, as a digest."""
    return repeat_digests(read(spark, location, "documents"), 400)
