"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, location)`` and returns a DataFrame; all but
the last return the columns of ``documents``. ``run`` writes every stage's
result to shared storage and reads it again for the next one.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm.jobs import SEQUENCE_TOKENS, tokenizer_file
from waypoint.llm.language_profiles import in_known_language, learn_profiles
from waypoint.llm.minhash_dedup import near_duplicates
from waypoint.llm.mixture import mix_sources
from waypoint.llm.packing import pack_pieces, token_pieces
from waypoint.session import checkpoint_dir


def with_language(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents in none of the labelled languages: a null text, one without letters or one far from every profile.

    Documents without an id get one below all others, and below 0, as the later stages join by id.
    """
    lowest = min(docs.agg(F.min("doc_id")).first()[0] or 0, 0)
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(lowest) - 1 - F.monotonically_increasing_id()))
    profiles = learn_profiles(docs.select("doc_id", "text", F.col("lang").alias("label")))
    return in_known_language(docs, profiles)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep the smallest document of each group that shares four fifths of its five-word shingles."""
    return docs.join(near_duplicates(docs, 5, 80).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Repeat or drop documents so that each source holds its share of the mixture.

    Rows that share an id are all repeated as often as the one drawn most.
    """
    drawn = mix_sources(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    copies = drawn.select("doc_id", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc_id")
    return docs.join(copies, "doc_id").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2,048."""
    return pack_pieces(token_pieces(docs, tokenizer_file(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``location``; returns the packed pieces."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{location}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, location).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
