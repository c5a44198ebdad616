"""Queries of the training-data operators over a folder of tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockrecon.config import new_work_dir
from stockrecon.llm import bpe, chat_format, decontamination, jaccard_join, language_id, lexical_search, line_dedup, repeated_substrings, token_counts, token_files, topk_search


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that which TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similarity_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near-duplicates and its number of links."""
    return jaccard_join.with_similarity_class(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "class_id", "links")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without substrings that an earlier one has."""
    left = repeated_substrings.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, and which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_contaminated(docs, table(spark, folder, "benchmark")).select("doc_id", "items")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    samples = language_id.labelled_samples(docs.where("NOT held_out"))
    return language_id.with_language(docs.select("doc_id", "held_out", "text"), samples, score="score").drop("text")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back."""
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk_search.as_integers(F.col("embedding")).alias("vector"))
    return topk_search.exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    encoded = bpe.with_token_ids(table(spark, folder, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.json"), decoded="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token files and read each document's ids from them."""
    docs, path = table(spark, folder, "documents"), new_work_dir(spark, "token-files")
    shards = max(1, docs.rdd.getNumPartitions())  # about as large as the files' splits
    token_files.write_token_files(docs, path, vocabulary("word_bpe_49k.json"), end_id=2, shards=shards)
    return token_files.read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on more than a tenth of its pages."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of 512 tokens."""
    docs = table(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.with_prefix_tokens(docs, vocabulary("byte_bpe_50k.json"))
    n_tokens = token_counts.token_count(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 512).alias("over_limit"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item, by their weighted terms."""
    return lexical_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 20)
