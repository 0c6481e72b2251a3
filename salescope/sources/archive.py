"""An archive of purchase deliveries, partitioned by purchase day.

Deliveries are CSV files with a header on any storage that Spark reaches.  The
archive keeps their text as it came, so later jobs can clean it by newer rules,
and a job that needs a few days reads only those days' files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salescope.functions import parse_time, utc_date
from salescope.sources.feeds import PURCHASE_COLUMNS
from salescope.sources.storage import exists, move

ARCHIVE_SCHEMA = ", ".join([*(f"`{c}` string" for c in PURCHASE_COLUMNS), "source_file string",
                            "purchase_date date"])


def _headers(spark: SparkSession, source: str) -> DataFrame:
    """source_file and the column names in its first line, in file order."""
    lines = (spark.read.text(source)
                  .where(F.col("_metadata.file_block_start") == 0)
                  .select(F.col("_metadata.file_path").alias("source_file"), "value",
                          F.monotonically_increasing_id().alias("_line")))
    first = lines.groupBy("source_file").agg(F.min_by("value", "_line").alias("header"))
    plain = F.regexp_replace("header", "[\"\r﻿]", "")
    return first.select("source_file", F.transform(F.split(plain, ","), F.trim).alias("names"))


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """The purchases in the CSV files at ``source``, one row per record, with
    the file each came from.

    Every file's columns are matched by its own header, so files may list them in
    different orders, have further columns, or lack some (NULL).  Quoted values
    may hold commas, doubled quotes and line breaks; a file is therefore read by
    one task, so deliver large amounts as several files.  Empty text is NULL.
    """
    headers = _headers(spark, source)
    width = headers.agg(F.max(F.size("names"))).first()[0] or len(PURCHASE_COLUMNS)
    by_position = [f"_c{i}" for i in range(width)]
    rows = (spark.read.schema(", ".join(f"{c} string" for c in by_position))
                 .option("header", True).option("multiLine", True).option("escape", '"')
                 .option("ignoreLeadingWhiteSpace", False)
                 .option("ignoreTrailingWhiteSpace", False)
                 .csv(source)
                 .select("*", F.col("_metadata.file_path").alias("source_file")))

    def named(column: str) -> Column:
        at = F.array_position("names", column)
        text = F.get(F.array(*by_position), (at - 1).cast("int"))
        return F.when(text != "", text).alias(column)

    # There is one header a file; a join by file would bring all its rows to one task.
    return rows.join(F.broadcast(headers), "source_file").select(*map(named, PURCHASE_COLUMNS), "source_file")


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived purchases; filter on purchase_date to read only some days."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).drop("load")


def archive_deliveries(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Add the files at ``source`` that ``archive`` does not hold yet, and return
    the archive.

    A file is known by its full path, so loading it again adds nothing.  Each load
    is written to a hidden folder first and then renamed into the archive: a load
    that stops midway leaves no rows behind, and the next one takes its files
    again.  Purchases whose time does not parse are kept under a NULL day.
    Loads into one archive must not run at the same time.
    """
    archive = archive.rstrip("/")
    new = read_deliveries(spark, source)
    if exists(spark, archive):
        known = read_archive(spark, archive).select("source_file").distinct()
        new = new.join(known, "source_file", "left_anti")
    load = uuid.uuid4().hex
    # Brings each day together to write few files, and splits days that are too large.
    (new.withColumn("purchase_date", utc_date(parse_time("timestamp")))
        .hint("rebalance", "purchase_date")
        .write.partitionBy("purchase_date").parquet(f"{archive}/_loading/{load}"))
    move(spark, f"{archive}/_loading/{load}", f"{archive}/load={load}")
    return read_archive(spark, archive)
