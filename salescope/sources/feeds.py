"""Readers for the raw feeds and the other input tables.

The customer and purchase feeds arrive as CSV files with a header.  Columns
are bound by header name and every value stays text: types come only from
parsing in ``operators.clean``.  The same feeds may also be stored as
Parquet tables of text columns; ``load_table`` reads either layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import TimestampNTZType

from salescope.sources.storage import exists

# Columns of the raw feeds, in file order.
PURCHASE_COLUMNS = ("transaction_id", "customer_id", "product_id", "category", "amount",
                    "timestamp")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "email", "country", "segment")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column a nullable string.

    No schema is imposed, so columns bind by header name even when a file
    lists them in another order.  Leading and trailing spaces are kept.
    """
    return (spark.read
            .option("header", "true")
            .option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder or file as written by this library."""
    return spark.read.parquet(path)


def times_in_utc(df: DataFrame) -> DataFrame:
    """Timestamps without a time zone as instants of that UTC time, whatever the
    session's zone is."""
    def instant(c: str):
        time = (F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), F.col(c))) * 1_000_000
        return F.timestamp_micros(F.unix_date(F.col(c).cast("date")) * F.lit(86_400_000_000)
                                  + time.cast("long"))

    return df.withColumns({f.name: instant(f.name) for f in df.schema.fields
                           if isinstance(f.dataType, TimestampNTZType)})


def load_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Table ``name`` under folder ``root``.

    ``fmt`` is 'parquet' (``<root>/<name>.parquet``) or 'csv'
    (``<root>/<name>.csv``), on any storage Spark reaches.  When it is None what
    is there decides, Parquet first.  Times without a zone are read as UTC.
    """
    root = root.rstrip("/")
    if fmt is None:
        fmt = "csv" if (not exists(spark, f"{root}/{name}.parquet")
                        and exists(spark, f"{root}/{name}.csv")) else "parquet"
    if fmt == "csv":
        return read_csv(spark, f"{root}/{name}.csv")
    if fmt == "parquet":
        return times_in_utc(read_parquet(spark, f"{root}/{name}.parquet"))
    raise ValueError(f"unknown format {fmt!r}")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores
    (a small file with few row groups) evenly over all cores.

    Large inputs already scan in many splits and pass through unchanged, so
    this adds a shuffle only where the data is small enough for it to be
    cheap and the scan would otherwise leave most cores idle.  Rows are dealt
    round-robin rather than hashed on a key, so a hot key still spreads over
    every partition and the aggregations that follow combine it map-side
    before their own shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
