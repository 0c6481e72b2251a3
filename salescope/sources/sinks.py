"""Writers for results.

Writes replace earlier output (mode ``overwrite``): Spark's commit protocol
only publishes a folder's files when the job succeeds, so a rerun after a
stop replaces partial output and never appends to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_parquet(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> str:
    """Replace the Parquet folder at ``path`` with ``df``; returns the path."""
    writer = df.write.mode("overwrite")
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, keep_existing: bool = False) -> str:
    """Write CSV with a header.

    With ``keep_existing`` an existing folder is left untouched (mode
    ``ignore``); otherwise it is replaced.  Spaces are written as they are.
    Empty text and NULL both read back as NULL, as in any CSV feed.
    """
    (df.write.mode("ignore" if keep_existing else "overwrite")
       .option("header", "true")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
    return path


def write_output(df: DataFrame, root: str, name: str) -> str:
    """Write a small named result as a single Parquet file under ``root/name``.

    ``repartition(1)`` adds a shuffle into one writer task but leaves the
    work before it parallel; ``coalesce(1)`` would run that work in one task
    too.  Use only for results whose size is bounded.
    """
    path = f"{root.rstrip('/')}/{name}"
    return write_parquet(df.repartition(1), path)


def write_reports(spark: SparkSession, outputs: dict[str, DataFrame], root: str,
                  parallel: int = 4) -> DataFrame:
    """Write each named DataFrame to ``root/<name>`` and return a manifest
    with one row per output: output_name and the row_count read back from
    the written files.

    Up to ``parallel`` writes run at once: they are independent Spark jobs,
    and the scheduler interleaves their tasks, so small outputs do not
    leave the cluster idle one after another.
    """
    root = root.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(outputs)))) as pool:
        paths = list(pool.map(lambda item: write_parquet(item[1], f"{root}/{item[0]}"),
                              outputs.items()))
    manifest = None
    for name, path in zip(outputs, paths):
        counted = (spark.read.parquet(path).groupBy().count()
                   .select(F.lit(name).alias("output_name"),
                           F.col("count").cast("bigint").alias("row_count")))
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest
