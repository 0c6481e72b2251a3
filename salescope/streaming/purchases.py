"""Streaming jobs over arriving purchases.

``clean_stream`` adds each purchase id's first arrival to a cleaned
table.  ``daily_revenue_stream`` and ``customer_spend_stream`` read that
table as a stream and add each batch to the totals in a stored table, so
late purchases update their own day or customer and a restart resumes from
the checkpoint without counting anything twice.
"""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salescope.functions import money, utc_date
from salescope.operators.clean import (CLEAN_TRANSACTION_COLUMNS, estimated_bytes, group_rows,
                                       parse_transactions)
from salescope.operators.sessions import GAP, merge_sessions, report, sessions
from salescope.session import materialize
from salescope.sources.storage import exists
from salescope.streaming.tables import latest_version, read_stream, update_parts

RAW_COLUMNS = ("transaction_id", "customer_id", "product_id", "category", "amount", "timestamp")
# In batches of at least so many bytes, by Spark's estimate, repeated ids are looked for first.
# In smaller ones that takes longer than it saves.
SEARCH_BYTES = 200 << 20
# At most so many repeated ids of one batch are sent to every task.
REPEATED_IDS = 2_000_000


def _first_arrivals(spark: SparkSession, files: list[str], schema: StructType) -> DataFrame:
    """The first row of every purchase id in ``files``, which are in order of arrival.

    Most ids come once.  In a large batch their rows stay where they are read, and only the
    rows of repeated ids are shuffled and sorted.
    """
    if not files:
        return spark.createDataFrame([], schema).select(*RAW_COLUMNS)
    order = spark.createDataFrame(pa.table({"_file": range(len(files)), "_path": files}))
    rows = (spark.read.schema(schema).parquet(*files).where("transaction_id is not null")
                 .select(*RAW_COLUMNS, F.col("_metadata.file_path").alias("_path"),
                         F.col("_metadata.row_index").alias("_row")))

    def first(rows: DataFrame) -> DataFrame:
        found = group_rows(rows.join(F.broadcast(order), "_path"), ["transaction_id"],
                           F.min(F.struct("_file", "_row", *RAW_COLUMNS[1:])).alias("_first"))
        return found.select("transaction_id", *[f"_first.{c}" for c in RAW_COLUMNS[1:]])

    if estimated_bytes(rows) < SEARCH_BYTES:
        return first(rows)
    # Different ids with the same hash count as repeated, which only sends them to the grouping.
    hashed = rows.withColumn("_hash", F.xxhash64("transaction_id"))
    repeated = materialize(group_rows(hashed.select("_hash"), ["_hash"], F.count(F.lit(1)).alias("_rows"))
                           .where("_rows > 1").select("_hash"))
    if repeated.count() > REPEATED_IDS:
        return first(rows)
    once = hashed.join(F.broadcast(repeated), "_hash", "left_anti").select(*RAW_COLUMNS)
    again = materialize(hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash"))
    return once.union(first(again))


def clean_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Stream raw purchases from ``source`` and add, per transaction id, the
    first arrival (parsed as in clean_transactions) to the Parquet table
    ``table``.  Rows with a NULL id are dropped; later copies are dropped
    however late they come.

    Each batch writes its new ids to the folder ``table/batch=<id>``.  The table
    itself says which ids came before, so memory doesn't grow with them; a batch
    reads only their column.  A batch that runs again after a failure finds its
    folder complete and writes nothing, so no row is added twice.
    """
    # The first row of a file stands for the file.
    arrived = read_stream(spark, source, max_files_per_trigger).where("_metadata.row_index = 0").select(
        F.col("_metadata.file_modification_time").alias("t"), F.col("_metadata.file_path").alias("f"))
    schema = spark.read.parquet(source).schema

    def add_new(batch: DataFrame, batch_id: int) -> None:
        out = f"{table.rstrip('/')}/batch={batch_id}"
        if exists(spark, f"{out}/_SUCCESS"):
            return
        files = [row.f for row in sorted(batch.distinct().collect())]
        first = _first_arrivals(spark, files, schema)
        if batch_id:
            before = (spark.read.schema("transaction_id string, batch long").parquet(table)
                           .where(F.col("batch") < batch_id))
            # Few ids come again, so only those few go on to the join with whole rows.
            ids = spark.read.schema(schema).parquet(*files).select("transaction_id") if files else first
            again = before.join(ids, "transaction_id", "left_semi").select("transaction_id")
            first = first.join(again, "transaction_id", "left_anti")
        parse_transactions(first).select(*CLEAN_TRANSACTION_COLUMNS) \
            .write.mode("overwrite").parquet(out)

    writer = arrived.writeStream.foreachBatch(add_new).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def cleaned_table(spark: SparkSession, table: str) -> DataFrame:
    """The cleaned purchases written by ``clean_stream``."""
    return spark.read.parquet(table).select(*CLEAN_TRANSACTION_COLUMNS)


def _totals_stream(spark: SparkSession, rows: DataFrame, key: str, more: dict[str, Column],
                   result_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep the table of purchases, summed amount and ``more`` per ``key`` current.

    ``more`` holds aggregates that combine by themselves, such as a maximum.  Each batch is
    added up first and then merged into the stored parts of the table that it touches.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy(key).agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("_sum"),
                                     *[total.alias(name) for name, total in more.items()])
        update_parts(spark, result_root, batch_id, new, [key],
                     lambda before, new: before.unionByName(new).groupBy(key).agg(
                         F.sum("transactions").alias("transactions"), F.sum("_sum").alias("_sum"),
                         *[total.alias(name) for name, total in more.items()]))

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def daily_revenue_stream(spark: SparkSession, clean_table: str, result_root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Transactions and revenue per UTC date of the cleaned purchases, merged into
    the table under ``result_root`` after each batch.

    No watermark drops late purchases: they update their own day.
    """
    rows = read_stream(spark, clean_table).where("transaction_date is not null").select(
        utc_date("transaction_date").alias("date"), "amount")
    return _totals_stream(spark, rows, "date", {}, result_root, checkpoint, available_now)


def daily_revenue_table(spark: SparkSession, result_root: str) -> DataFrame | None:
    """Current version of the daily revenue table."""
    found = latest_version(spark, result_root)
    return found and found.select("date", "transactions", money("_sum").alias("revenue"))


def customer_spend_stream(spark: SparkSession, clean_table: str, result_root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per customer id: transactions, total amount and last purchase,
    merged into the keyed table under ``result_root`` after each batch."""
    rows = read_stream(spark, clean_table).where("customer_id is not null").select(
        "customer_id", "amount", F.col("transaction_date").alias("last_purchase"))
    return _totals_stream(spark, rows, "customer_id", {"last_purchase": F.max("last_purchase")},
                          result_root, checkpoint, available_now)


def customer_spend_table(spark: SparkSession, result_root: str) -> DataFrame | None:
    """Current version of the customer spend table."""
    found = latest_version(spark, result_root)
    return found and found.select("customer_id", "transactions", money("_sum").alias("total_amount"),
                                  "last_purchase")


def sessions_stream(spark: SparkSession, clean_table: str, result_root: str, checkpoint: str,
                    gap: timedelta = GAP, max_files_per_trigger: int | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the table of shopping sessions under ``result_root`` current.

    Each batch's purchases are grouped into sessions of their own, which are then merged
    with the stored sessions of the parts of the table that they fall into.  A late purchase
    extends an old session or joins two, however late it is: Spark's own session windows
    would have to drop it, or keep every session in memory.
    """
    rows = read_stream(spark, clean_table, max_files_per_trigger).drop("batch")

    def merge(batch: DataFrame, batch_id: int) -> None:
        update_parts(spark, result_root, batch_id, sessions(batch, gap), ["customer_id"],
                     lambda before, new: merge_sessions(before.unionByName(new), gap))

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def sessions_table(spark: SparkSession, result_root: str) -> DataFrame:
    """All shopping sessions so far."""
    return report(latest_version(spark, result_root))
