"""Turns raw documents into packed training batches.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs.  All but the last
return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm import host_rules, language, near_duplicates, packing, passages
from salescope.llm.jobs import documents
from salescope.llm.staging import stage


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with only the ``needed`` columns under their own names.  All others go along
    in one, so that none clashes with what an operator adds."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(True).alias("_row"), *rest).alias("_rest"))


def _unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that were packed."""
    packed = found.schema["_rest"].dataType.names
    return found.select(*[F.col("_rest")[c].alias(c) if c in packed else F.col(c) for c in docs.columns])


def drop_bad_pages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, their host considered.

    Null and empty texts go.  Documents without a source are judged as one host; repeated
    rows are judged each.
    """
    judged = host_rules.judge(_packed(docs, "doc_id", "text", "source"))
    return _unpacked(judged.where("kept"), docs)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the labelled languages.

    Texts that are null or have no letter go.  Documents without a lang are not learned from
    and are judged like all others; without any labelled text, all documents go.
    """
    model = language.learn(docs.select("doc_id", "text", "lang"))
    found = language.identify(_packed(docs, "doc_id", "text"), model)
    return _unpacked(found.where("not ambiguous"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its
    five-word shingles.

    Null and empty texts and rows without doc_id stay.  Rows that repeat a doc_id are one
    document: they stay or go together.
    """
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too out of the texts.

    n_chars is counted anew.  A document of which nothing is left goes; null texts and rows
    without doc_id stay as they are, and rows that repeat a doc_id are cut alike.
    """
    found = stage(passages.repeated_passages(docs), "passages")
    cut = _unpacked(passages.remove_passages(_packed(docs, "doc_id", "text"), found), docs)
    return cut.withColumn("n_chars", F.coalesce(F.char_length("text"), F.col("n_chars")))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in padded batches."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", drop_bad_pages),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
