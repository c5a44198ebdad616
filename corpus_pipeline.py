"""Prepare a corpus for training: a chain of filters over the documents, then tokens.

Each stage is (name, function of (spark, docs, folder)); its result is written as Parquet and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.config import new_work_dir
from stockrecon.llm import bpe, decontamination, jaccard_join, language_id, line_dedup
from stockrecon.llm.queries import table, vocabulary


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: those that are NULL or have no letter."""
    told = language_id.with_language(docs, language_id.labelled_samples(docs), predicted="_language", score="_score")
    return told.where(F.col("_language") != language_id.NO_LANGUAGE).select(*[F.col(f"`{c}`") for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a source repeats on many pages.

    Copies of a text repeat all its lines.  Documents that would lose most of their text stay whole,
    so that the search for near-duplicates finds the copies and keeps one.
    """
    left = line_dedup.drop_repeated_lines(docs, least_left=0.5)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*[F.col(f"`{c}`") for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    return jaccard_join.drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text, and whether they decode to the same text."""
    decoded = bpe.with_token_ids(docs, vocabulary("byte_bpe_50k.json"), decoded="_decoded")
    return decoded.withColumn("round_trip", F.coalesce("text", F.lit("")) == F.col("_decoded")).drop("_decoded")


STAGES = [
    ("known_language", known_language),
    ("without_repeated_lines", without_repeated_lines),
    ("without_near_duplicates", without_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, work = table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
