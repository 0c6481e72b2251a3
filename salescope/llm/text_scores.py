"""How likely each text is, by a byte model and by word frequencies, both learned
from the corpus itself.

One pass over the texts to learn from counts byte contexts and words.  Both grow with
the corpus, so only the most frequent ones go to the tasks, as many as stated; all others
are looked up by a join.  As the frequent ones are gone, no key of that join is large.
Where the line is drawn changes no score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import ppm, wordscan
from salescope.llm.staging import map_texts, stage

FREQUENT_CONTEXTS = 1_000_000
FREQUENT_WORDS = 200_000
# Bytes of text scored at once: each needs about 75 bytes of memory in a task.
SCORED_BYTES = 1 << 20
SMOOTHING = 0.1
_WORDS = -1
_END_KEY = 0


def _count(order: int):
    """Rows (kind, key, n): byte contexts under their order, words under _WORDS."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in wordscan.blocks(batches):
            keys, _ = ppm.symbols(*wordscan.text_bytes(block.column("text")), order)
            words, _ = wordscan.words(block.column("text"))
            for kind, found in ((order, keys), (_WORDS, words)):
                key, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), kind, np.int32)), pa.array(key.view(np.int64)),
                     pa.array(n)], ["kind", "key", "n"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([_WORDS], pa.int32()), pa.array([_END_KEY]), pa.array([block.num_rows])],
                ["kind", "key", "n"])
    return run


def _frequent(counts: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Rows split into the most frequent ones, ``most`` at most, and the rest.

    The line is drawn between sixteenths of a power of two, so a few hundred sums are all
    that the session needs to see.
    """
    size = F.floor(F.log2("n") * 16)
    sizes = counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    least, room = float("inf"), most
    for row in sizes:
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    often = size >= F.lit(float(least))
    return counts.where(often), counts.where(~often)


def _table(rows: DataFrame) -> ppm.Table:
    rows = rows.select("key", "log").toArrow()
    return ppm.Table(rows["key"].to_numpy().view(np.uint64), rows["log"].to_numpy())


def _sums(table: ppm.Table, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """For every text, the number and sum of its known keys; and the others as lists of
    keys and of times."""
    logs = table.get(keys).astype(float)
    known = ~np.isnan(logs)
    total = np.concatenate([[0], np.cumsum(np.where(known, logs, 0))])
    number = np.concatenate([[0], np.cumsum(known)])
    rare = np.flatnonzero(~known)
    cuts = np.searchsorted(rare, at)
    found = [np.unique(keys[rare[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]
    bounds = pa.array(np.cumsum([0, *(len(key) for key, _ in found)]), pa.int32())
    lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(part).view(np.int64)))
             for part in zip(*found)]
    return number[at[1:]] - number[at[:-1]], total[at[1:]] - total[at[:-1]], lists


def _score(shared, order: int):
    """Score texts by the broadcast tables of frequent contexts and words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts, frequent = shared.value
        row = TaskContext.get().partitionId() << 33
        for block in wordscan.blocks(batches, most=SCORED_BYTES):
            column = block.column("text")
            _, score, unknown = _sums(contexts, *ppm.symbols(*wordscan.text_bytes(column), order))
            hashes, at = wordscan.words(column)
            number, logs, rare = _sums(frequent, hashes, at)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(row, row + block.num_rows)), block.column("doc_id"),
                block.column("held_out"), pa.array(at[1:] - at[:-1] + 1), pa.array(number),
                pa.array(logs), pa.array(score), *rare, *unknown,
            ], ["row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent_logs", "score",
                "words", "word_times", "contexts", "context_times"])
            row += block.num_rows
    return run


def _rare(scored: DataFrame, keys: str, times: str) -> DataFrame:
    return scored.select("row", F.explode(F.arrays_zip(F.col(keys).alias("key"), F.col(times).alias("times")))
                         .alias("found")).select("row", "found.key", "found.times")


def score_texts(docs: DataFrame, held_out: Column, order: int = ppm.ORDER,
                contexts: int = FREQUENT_CONTEXTS, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every text by models learned from the rows where ``held_out`` is
    false; A-Z count as lower case.

    Returns one row for each input row: doc_id as it is, held_out, n_tokens (words
    and one end), n_known (tokens that occur in the texts learned from),
    train_tokens, base_score (log10 probability by smoothed token frequencies) and
    score (log10 probability of the bytes and their end by the byte model).  At most
    ``contexts`` byte contexts and ``frequent`` words are sent to the tasks.  A null text
    counts as empty; a null ``held_out`` as true.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    counts = stage(map_texts(docs.where(~F.col("held_out")).select("text"),
                             _count(order), "kind int, key long, n long")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts")
    words = counts.where(F.col("kind") == _WORDS)
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"),
                     F.coalesce(F.max(F.when(F.col("key") == _END_KEY, F.col("n"))),
                                F.lit(0))).first()
    tokens, distinct, ends = size
    floor = float(np.log10(SMOOTHING))
    whole = float(np.log10(tokens + SMOOTHING * (distinct + 1)))

    words = words.where(F.col("key") != _END_KEY).select(
        "key", "n", F.log10(F.col("n") + SMOOTHING).alias("log"))
    often, seldom = _frequent(words, frequent)
    nodes = stage(ppm.chances(counts.where(F.col("kind") == order)), "contexts")
    longest = nodes.where(F.col("kind") == order).select(
        "key", "n", F.log10("chance").cast("float").alias("log"))
    usual, unusual = _frequent(longest, contexts)
    shared = spark.sparkContext.broadcast((_table(usual), _table(often)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stage(map_texts(
        docs, _score(shared, order), f"row long, doc_id {kind}, held_out boolean, n_tokens long, "
        "n_frequent long, frequent_logs double, score double, words array<long>, "
        "word_times array<long>, contexts array<long>, context_times array<long>"), "scored")

    unknown = _rare(scored, "contexts", "context_times")
    new = unknown.select("key").distinct().join(longest, "key", "left_anti")
    logs = unusual.select("key", "log").union(
        ppm.escaped(new, nodes, order).select("key", F.col("log").cast("float")))
    added = (unknown.join(logs, "key")
             .select("row", F.lit(0).alias("n_rare"), F.lit(0.0).alias("rare_logs"),
                     (F.col("times") * F.col("log")).cast("double").alias("more"))
             .union(_rare(scored, "words", "word_times")
                    .join(seldom.select("key", "log"), "key")
                    .select("row", "times", F.col("times") * F.col("log"), F.lit(0.0)))
             .groupBy("row").agg(*[F.sum(c).alias(c) for c in ("n_rare", "rare_logs", "more")]))
    known = F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))
    unseen = F.col("n_tokens") - 1 - known
    return scored.join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (known + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0)) + unseen * floor
         + float(np.log10(ends + SMOOTHING)) - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
