"""Length buckets with the least padding, and batches within a token budget.

Batches of padded sequences waste the space between each sequence and the
longest of its batch.  The lengths of the whole corpus form one histogram with
at most ``longest`` entries; dynamic programming over it finds the bucket
lengths with the least total padding.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.staging import number_rows, stage

LONGEST = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def word_count(text: Column) -> Column:
    """Words of a text, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[ \t-\r]+"), "")), F.lit(0))


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths, in order, that sequences should be
    padded to so that the padding in total is least."""
    if not histogram:
        return []
    lengths, counts = (np.array(x, np.int64) for x in zip(*sorted(histogram.items())))
    before = np.concatenate([[0], np.cumsum(counts)])
    # padded[i, j]: tokens when lengths i to j share a bucket
    padded = lengths[None, :] * (before[None, 1:] - before[:-1, None])
    padded = np.where(np.tri(len(lengths), k=-1, dtype=bool), np.iinfo(np.int64).max // 4, padded)
    best, cuts = padded[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[0], best[:-1]])[:, None] + padded
        cuts.append(total.argmin(0))
        best = total.min(0)
    last, found = len(lengths) - 1, []
    for cut in reversed(cuts):
        found.append(int(lengths[last]))
        last = int(cut[last]) - 1
        if last < 0:
            return found[::-1]
    return [int(lengths[last]), *found[::-1]]


def pack(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Lay out every document in padded batches.

    A document's tokens are its words and one end mark.  Documents of more than
    ``longest`` tokens are cut into pieces of that length and a rest, so no word
    is dropped.  Returns one row for each piece: doc_id as it is, piece (from 0),
    first_token, n_tokens, bucket_length (what the piece is padded to), batch_id
    (from 0 in each bucket) and slot (place in the batch, from 0).  A batch holds
    at most ``batch_tokens`` tokens, padding included, or one piece.  A null or
    empty text is a piece with only the end mark.
    """
    counted = docs.select("doc_id", (word_count(F.col("text")) + 1).alias("total"))
    pieces = stage(counted.select(
        "doc_id", "total", F.posexplode(F.sequence(F.lit(0), F.col("total") - 1, F.lit(longest))))
        .select("doc_id", F.col("pos").alias("piece"), F.col("col").alias("first_token"),
                F.least(F.lit(longest), F.col("total") - F.col("col")).alias("n_tokens")),
        "pieces")
    # At most ``longest`` rows reach the driver.
    histogram = dict(pieces.groupBy("n_tokens").count().toPandas().itertuples(index=False))
    bounds = bucket_lengths(histogram, buckets) or [longest]
    bucket = reduce(lambda rest, b: F.when(F.col("n_tokens") <= b, F.lit(b)).otherwise(rest),
                    reversed(bounds[:-1]), F.lit(bounds[-1]))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_length")))
    numbered = number_rows(pieces.withColumn("bucket_length", bucket), ["bucket_length"],
                           [F.col("doc_id"), F.col("piece")], "number",
                           int(sum(histogram.values())))
    return numbered.select(
        "doc_id", "piece", "first_token", "n_tokens", "bucket_length",
        F.floor(F.col("number") / room).alias("batch_id"),
        (F.col("number") % room).cast("int").alias("slot"))
