"""Approximate nearest neighbours through cross-polytope hashing.

Vectors are centred, given one more coordinate that makes near points near in
angle too, and scaled to length one.  A pseudo-random rotation, made of sign
flips and fast Hadamard transforms, turns them, and the signed axis nearest to
a turned vector is its bucket.  Several tables use different rotations.  A query
looks into the buckets of its few nearest axes in every table and ranks all
rows found there by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm.staging import stage

TABLES = 16
PROBES = 10
# The added coordinate, as a share of the vectors' mean distance from their centre.
LIFT = 0.3
# Rows of one bucket that one group of a search compares.
BLOCK_ROWS = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of every row; the width is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]],
                        axis=2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to every unit vector after the
    rotation of ``table``: axis i is i, its opposite i + width."""
    width = 1 << (vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([10, table]).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = hadamard(turned * flips)
    signed = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-signed, axis=1, kind="stable")[:, :count]


def _buckets(tables: int, probes: int, centre: np.ndarray, scale: float):
    """Rows (vec_id, vector, bucket): one for each table and probed axis."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2048):
                part = batch.slice(begin, 2048)
                vectors = np.stack(part.column("vector").to_numpy(zero_copy_only=False))
                lifted = np.column_stack([vectors - centre, np.full(len(vectors), scale)])
                lifted /= np.linalg.norm(lifted, axis=1, keepdims=True)
                for table in range(tables):
                    axes = nearest_axes(lifted, table, probes)
                    for k in range(axes.shape[1]):
                        yield pa.RecordBatch.from_arrays(
                            [part.column("vec_id"), part.column("vector"),
                             pa.array(axes[:, k] + table * 1_000_000)],
                            ["vec_id", "vector", "bucket"])
    return run


def _rank(count: int):
    """The nearest rows of one block of a bucket to the queries that probe it."""
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            ids, there = rows["vec_id"].to_numpy(), np.stack(rows["vector"])
            for query, vector in zip(queries["vec_id"], queries["vector"]):
                gap = np.sqrt(((there - vector) ** 2).sum(1))
                gap[ids == query] = np.inf
                near = np.lexsort([ids, gap])[:count]
                near = near[np.isfinite(gap[near])]
                found.append(pd.DataFrame(
                    {"query_id": query, "vec_id": ids[near], "score": gap[near]}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})
    return run


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10, tables: int = TABLES,
            probes: int = PROBES) -> DataFrame:
    """Find the ``count`` nearest rows of ``vectors`` to every row of ``queries``
    by Euclidean distance, a query's own id left out.

    Both have vec_id and embedding; other columns are ignored.  Returns query_id,
    rank (from 1, ties to the smaller vec_id), vec_id and score (the distance in
    double precision).  Null or zero vectors, those with null or non-finite
    components, and rows without vec_id take no part.  All vectors need the
    same length; a vector of another length than most takes no part either.  A
    query whose buckets hold fewer than ``count`` rows is compared with all rows.
    """
    def clean(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(
            F.col("vec_id").isNotNull() & (F.size("vector") > 0)
            & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("vector", lambda x: x != 0))

    vectors, queries = stage(clean(vectors), "vectors"), clean(queries)
    widths = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n")
    width = (widths.first() or [1])[0]
    vectors, queries = (x.where(F.size("vector") == width) for x in (vectors, queries))
    means = vectors.select([F.avg(F.get("vector", F.lit(i))) for i in range(width)]).first()
    centre = np.array([m or 0.0 for m in means])
    squares = vectors.select(F.avg(F.aggregate(
        F.zip_with("vector", F.array(*map(F.lit, centre.tolist())), lambda x, m: (x - m) * (x - m)),
        F.lit(0.0), lambda total, x: total + x))).first()[0]
    scale = LIFT * (float(np.sqrt(squares or 1.0)) or 1.0)

    fields = "vec_id long, vector array<double>, bucket long"
    placed = stage(vectors.mapInArrow(_buckets(tables, 1, centre, scale), fields), "placed")
    probing = queries.mapInArrow(_buckets(tables, probes, centre, scale), fields)
    # A crowded bucket is dealt over blocks; its queries go to each of them.
    blocks = stage(placed.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")), "blocks")
    rows = placed.join(blocks, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")
    asked = probing.join(blocks, "bucket").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    near = asked.groupBy("bucket", "block").cogroup(rows.groupBy("bucket", "block")).applyInPandas(
        _rank(count), "query_id long, vec_id long, score double")
    found = stage(near.distinct(), "near")
    short = queries.join(found.groupBy(F.col("query_id").alias("vec_id")).count()
                         .where(F.col("count") >= count), "vec_id", "left_anti")
    rest = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(
        vectors.count() // BLOCK_ROWS + 1)).cast("int"))
    number = rest.select(F.max("block")).first()[0] or 0
    everywhere = short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(number))))
    more = everywhere.groupBy("block").cogroup(rest.groupBy("block")).applyInPandas(
        _rank(count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.union(more).distinct().withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))
