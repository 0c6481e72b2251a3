"""Corpus jobs over a folder of tables: each takes (spark, data_dir), reads whole
tables and returns the full result.

Jobs that need a tokenizer take the folder of its files as an argument; without
one they use the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import (alignment, collocations, host_rules, language, merge_replay,
                           near_duplicates, neighbours, packing, passages, sharding, text_scores,
                           token_counts)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _held_out(folds: int) -> Column:
    """Whether a document is kept from training: one in ``folds``, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == 0


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into padded batches of up to 65,536 tokens."""
    return packing.pack(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", _held_out(5).alias("held_out"))
    model = language.learn(docs.where("not held_out").select("doc_id", "text", "lang"))
    return language.identify(docs.drop("lang"), model, keep=["doc_id", "held_out"])


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them."""
    return text_scores.score_texts(documents(spark, data_dir), _held_out(10))


def document_tokens(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Tokens of every document by the word-based BPE tokenizer."""
    return token_counts.token_counts(documents(spark, data_dir),
                                     _tokenizer(folder, "word_bpe_49k.json"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), width=3, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures and the verdict on every document, its host considered."""
    return host_rules.judge(documents(spark, data_dir).select("doc_id", "text", "source")).select(
        "doc_id", *host_rules.MEASURES, "base_failed", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of equal numbers of documents, equal texts together."""
    return sharding.shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE tokens and of their decoding."""
    return merge_replay.encode_documents(documents(spark, data_dir),
                                         _tokenizer(folder, "byte_bpe_50k.tiktoken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def token_links(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model line up in
    every document, and how common their links are in the corpus."""
    return alignment.link_scores(documents(spark, data_dir), _tokenizer(folder, "byte_bpe_50k.json"),
                                 _tokenizer(folder, "piece_bpe_32k.model"))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, data_dir))
