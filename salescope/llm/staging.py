"""Helpers shared by the corpus operators: written intermediate tables,
numbering of rows without a single-task window, and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.session import shared_dir

ROWS_PER_BIN = 2_000
BATCH_BYTES = "4m"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it
    back, so later steps neither recompute it nor depend on the executors that
    made it."""
    path = f"{shared_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, run, schema) -> DataFrame:
    """``docs.mapInArrow(run, schema)`` in batches of a few megabytes.

    Spark's default batches are up to 64 MB, which a task holds several times
    over.  The limit is a session setting and stays lowered, as the result may be
    computed at any later time.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.mapInArrow(run, schema)


def number_rows(df: DataFrame, within: list[str], order: list[Column], name: str,
                rows: int) -> DataFrame:
    """Add ``name``: a gapless number from 0 in every group of ``within``, columns
    without nulls.

    Rows are dealt over hash bins of about ``ROWS_PER_BIN`` rows by the values
    of ``order``, which should identify a row; numbers run through the bins in
    turn.  One task sorts one bin, so a group of any size spreads out.  ``df``
    must give the same rows each time it is read, as a staged table does.
    """
    bins = rows // ROWS_PER_BIN + 1
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(*order), F.lit(bins)))
    keys = [*within, "_bin"]
    earlier = Window.partitionBy(*within).orderBy("_bin").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = binned.groupBy(*keys).count().select(
        *keys, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (binned.withColumn("_local", local).join(offsets, keys)
            .withColumn(name, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_bin", "_local", "_offset"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b).

    Returns (node, component) with the smallest node reachable, for every linked
    node but that smallest one.  In each round a node hooks on to its smallest
    neighbour if that is smaller, chains of hooks are followed to their end by
    doubling, and links are redrawn between those ends.  Few links outlive a
    round; every round is a written table.
    """
    links = stage(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .where("a < b").distinct(), "links")
    labels = None
    while True:
        hooks = stage(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component")),
                      "hooks")
        while True:
            ends = hooks.select(F.col("node").alias("component"), F.col("component").alias("next"))
            longer = stage(hooks.join(ends, "component", "left").select(
                "node", F.coalesce("next", "component").alias("component"), "next"), "hooks")
            hooks = longer.drop("next")
            if longer.where("next is not null").isEmpty():
                break
        ends = hooks.select("node", F.col("component").alias("end"))
        if labels is None:
            labels = hooks
        else:
            moved = labels.withColumnRenamed("node", "member").join(
                ends, F.col("component") == F.col("node"), "left").select(
                F.col("member").alias("node"), F.coalesce("end", "component").alias("component"))
            labels = stage(moved.union(hooks), "labels")
        for side in "ab":
            links = links.join(ends.withColumnRenamed("node", side), side, "left").withColumn(
                side, F.coalesce("end", side)).drop("end")
        links = stage(links.where("a <> b")
                      .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return labels
