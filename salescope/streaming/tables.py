"""Stream sources and result tables shared by the streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from salescope.sources.storage import exists, is_file, names


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.  The source reads folders; a
    single file is turned into a one-character glob that matches only it."""
    if is_file(spark, path):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Parquet files under ``path`` as a stream, with the schema of the files
    already there."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


_VERSION = re.compile(r"^version=(\d+)$")
_PART = re.compile(r"^part=(\d+)$")
# Parts of a keyed table.  Rows are found by it, so it can't change for tables in use.
PARTS = 16


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, on any storage."""
    found = (_VERSION.match(name) for name in names(spark, root) or ())
    return sorted(int(m.group(1)) for m in found if m and exists(spark, f"{root}/{m[0]}/_SUCCESS"))


def _newest_parts(spark: SparkSession, root: str, before: int | None) -> dict[int, str]:
    """Folder of the newest complete version of each part."""
    found = {}
    for version in _versions(spark, root):
        if before is None or version < before:
            folder = f"{root}/version={version}"
            found |= {int(m[1]): f"{folder}/{m[0]}" for m in map(_PART.match, names(spark, folder)) if m}
    return found


def latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The current rows of a keyed table, or None before its first write."""
    parts = _newest_parts(spark, root, None)
    if parts:
        return spark.read.parquet(*parts.values())
    versions = _versions(spark, root)
    return spark.read.parquet(f"{root}/version={versions[0]}") if versions else None


def update_parts(spark: SparkSession, root: str, batch_id: int, updates: DataFrame,
                 keys: Sequence[str], combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write version ``batch_id`` of the keyed table under ``root``.

    The table is split by a hash of ``keys`` into parts.  Only the parts that ``updates``
    has keys of are written anew, as ``combine(their rows so far, updates)``; the others
    stay where they are.  ``updates`` alone must be as ``combine`` would leave them: the
    first rows of a table are written as they come.

    Each batch writes a new version folder and never changes an older one, so a batch
    that is run again after a failure rewrites the same version from the same inputs,
    and a reader always sees complete rows.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS)).cast("int")
    target = f"{root}/version={batch_id}"

    def write(rows: DataFrame) -> None:
        (rows.withColumn("part", part).repartition("part")
             .write.mode("overwrite").partitionBy("part").parquet(target))

    parts = _newest_parts(spark, root, batch_id)
    if not parts:
        write(updates)
        if not any(map(_PART.match, names(spark, target))):
            # A table without rows still has columns.
            spark.createDataFrame([], updates.schema).write.mode("overwrite").parquet(target)
        return
    updates = updates.persist()
    try:
        touched = {row[0] for row in updates.select(part).distinct().collect()}
        earlier = [parts[p] for p in sorted(touched & parts.keys())]
        if touched:
            before = spark.read.schema(updates.schema).parquet(*earlier) if earlier else updates.limit(0)
            write(combine(before, updates))
    finally:
        updates.unpersist()


def upsert(spark: SparkSession, root: str, batch_id: int, updates: DataFrame,
           keys: Sequence[str]) -> None:
    """Replace or add the rows of ``updates``, by key, in the keyed table under ``root``."""
    def replace(before: DataFrame, updates: DataFrame) -> DataFrame:
        same = [before[k].eqNullSafe(updates[k]) for k in keys]
        return before.join(updates.select(*keys), same, "left_anti").unionByName(updates)

    update_parts(spark, root, batch_id, updates, keys, replace)
