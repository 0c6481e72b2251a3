"""What lies at a path, on any storage that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path in its terms."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def names(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder, the name of a file, or None if nothing is there."""
    files, at = _open(spark, path)
    if not files.exists(at):
        return None
    return [status.getPath().getName() for status in files.listStatus(at)]


def exists(spark: SparkSession, path: str) -> bool:
    return names(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    files, at = _open(spark, path)
    return files.exists(at) and files.getFileStatus(at).isFile()


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file or a folder with data in it.

    A folder that holds nothing but the working files of a write that never
    finished has none.  One that holds data beside such working files may belong
    to a write that is still running or was stopped while it published its files:
    that raises an error, so that nobody replaces or reads it by mistake.
    """
    found = names(spark, path)
    if found is None:
        return False
    data = [name for name in found if not name.startswith(("_", "."))]
    if data and "_temporary" in found:
        raise RuntimeError(f"{path} holds data and an unfinished write; complete or remove it")
    return bool(data)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; it is an error if ``target`` exists."""
    files, at = _open(spark, source)
    to = spark._jvm.org.apache.hadoop.fs.Path(target)
    files.mkdirs(to.getParent())
    if files.exists(to) or not files.rename(at, to):
        raise RuntimeError(f"could not move {source} to {target}")
