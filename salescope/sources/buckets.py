"""Tables stored by a key, so that joins and groupings on it needn't regroup them.

Each table is a folder of Parquet files, one for each bucket of the key and sorted by
it.  The folder's name says the key and the number of buckets, so any later session can
open it: Spark knows a table's buckets only from its own catalog.
"""

from __future__ import annotations

import re
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.storage import exists, names

BUCKET_BYTES = 256 << 20
_FOLDER = re.compile(r"^(.+)\.by\.(.+)\.(\d+)$")


def buckets_for(*tables: DataFrame, least: int = 8) -> int:
    """Buckets of about 256 MB for the largest of the tables, by Spark's own estimate.
    Tables that are joined with each other need the same number."""
    size = max(int(t._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
               for t in tables)
    return max(least, ceil(size / BUCKET_BYTES))


def store_by_key(df: DataFrame, root: str, name: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` under ``root`` in buckets of ``key`` and open it.  It is an error if the
    folder exists."""
    path = f"{root.rstrip('/')}/{name}.by.{key}.{buckets}"
    table = f"{name}_{uuid.uuid4().hex}"
    (df.repartition(buckets, key).write.mode("errorifexists").format("parquet")
       .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def open_by_key(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table that ``store_by_key`` wrote under ``root``, with its buckets."""
    root = root.rstrip("/")
    for folder in sorted(names(spark, root) or ()):
        found = _FOLDER.match(folder)
        if found and found[1] == name and exists(spark, f"{root}/{folder}/_SUCCESS"):
            table = f"{name}_{uuid.uuid4().hex}"
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                for f in spark.read.parquet(f"{root}/{folder}").schema)
            spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{found[2]}`) "
                      f"SORTED BY (`{found[2]}`) INTO {found[3]} BUCKETS LOCATION '{root}/{folder}'")
            return spark.table(table)
    raise FileNotFoundError(f"no complete table {name} under {root}")
