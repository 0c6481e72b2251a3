"""The history of a table that arrives as full deliveries.

A version is one distinct row.  It begins with the delivery that first holds it and ends
with the first one that no longer does; a row that comes back begins a new version.  Each
delivery writes one folder: the versions that it ended, and all that are open after it.
The history is the ended versions of all folders and the open ones of the last.  No folder
is changed later, so taking in a delivery costs what the delivery itself holds, however
long the history is.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from salescope.sources.storage import exists, names

_FOLDER = re.compile(r"^delivery=(\d+)\.")


def _deliveries(spark: SparkSession, root: str) -> dict[int, str]:
    """Number and folder of each delivery taken in.  A write that was stopped is none; of
    two complete ones of a number, the first by name counts."""
    found = {}
    for name in sorted(names(spark, root) or (), reverse=True):
        number = _FOLDER.match(name)
        if number and exists(spark, f"{root}/{name}/_SUCCESS"):
            found[int(number[1])] = f"{root}/{name}"
    return dict(sorted(found.items()))


def _versions(spark: SparkSession, folders: list[str], is_open: bool) -> DataFrame | None:
    part = f"open={str(is_open).lower()}"
    paths = [f"{folder}/{part}" for folder in folders if exists(spark, f"{folder}/{part}")]
    return spark.read.parquet(*paths) if paths else None


def take_in(rows: DataFrame, root: str, number: int) -> bool:
    """Add delivery ``number`` to the history under ``root``.

    Deliveries are taken in by rising number.  One that was taken in before, or that is older
    than the last, changes nothing; returns whether it was new.
    """
    spark, root = rows.sparkSession, root.rstrip("/")
    past = _deliveries(spark, root)
    if past and number <= max(past):
        return False
    versions = rows.withColumns({"_new": F.lit(True), "began_with": F.lit(None).cast("long")})
    known = _versions(spark, list(past.values())[-1:], True)
    if known is not None:
        versions = versions.unionByName(known.drop("ended_with").withColumn("_new", F.lit(False)))
    merged = versions.groupBy(*rows.columns).agg(F.min("began_with").alias("began_with"),
                                                 F.bool_or("_new").alias("open"))
    (merged.withColumns({"began_with": F.coalesce("began_with", F.lit(number)),
                         "ended_with": F.when(~F.col("open"), F.lit(number).cast("long"))})
           .write.partitionBy("open").parquet(f"{root}/delivery={number}.{uuid.uuid4().hex}"))
    return True


def history(spark: SparkSession, root: str) -> DataFrame | None:
    """All versions with began_with and ended_with, the numbers of the deliveries that
    brought and ended them (NULL while open), or None before the first delivery."""
    folders = list(_deliveries(spark, root.rstrip("/")).values())
    parts = [p for p in (_versions(spark, folders, False), _versions(spark, folders[-1:], True))
             if p is not None]
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else next(iter(parts), None)
