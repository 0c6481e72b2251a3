"""Running measures per customer over time.

A plain window partitioned by customer would put all of a hot customer's
purchases (a wholesale account can hold a tenth of all rows) into one task.
Here the rows are cut into slices of about equal size, in order of customer and
time.  A long history spans several slices and a slice holds many short ones.
Each slice is worked on alone; only the customer that goes on from the slice
before needs something carried over: a sum, or a summary of the values so far.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from salescope.functions import money
from salescope.session import materialize

SLICE = "_slice"
# Values kept of each slice of a history: ranks are off by 1 in this many at most.
SUMMARY = 2000
SLICE_ROWS = 500_000
LEAST_SLICES = 16


def slices_for(rows: int) -> int:
    """How many slices to cut about ``rows`` rows into: few enough that one fits in a
    task's memory, and at least a handful so that small tables use several cores."""
    return max(LEAST_SLICES, ceil(rows / SLICE_ROWS))


def sliced(rows: DataFrame, by: str, order: str, slices: int | None,
           ties: Column | None = None) -> DataFrame:
    """``rows`` with the number of their slice in the order of ``by`` and
    ``order``, NULLs first.  Rows equal in both share a slice, unless ``ties`` orders
    them further.  Stored, because Spark samples the borders anew whenever the exchange
    runs."""
    keys = [F.col(by).asc_nulls_first(), F.col(order).asc_nulls_first()]
    if ties is not None:
        rows, keys = rows.withColumn("_tie", ties), [*keys, F.col("_tie").asc_nulls_first()]
    ranged = rows.repartitionByRange(slices, *keys) if slices else rows.repartitionByRange(*keys)
    return materialize(ranged.drop("_tie").withColumn(SLICE, F.spark_partition_id()))


def running_total(en: DataFrame, by: str = "customer_id", order: str = "transaction_date",
                  value: str = "amount", name: str = "running_total",
                  slices: int | None = None) -> DataFrame:
    """Adds ``name``: the sum of non-NULL ``value`` over the rows of the same
    ``by`` key (NULL is one key) whose ``order`` is at or before this row's,
    rounded to cents.  Rows with equal times share one total; NULL times
    come first, so their total covers the key's NULL-time rows only.
    NULL when no value is counted.  Spark chooses the number of ``slices``
    unless it is given; ``slices_for`` says how many suit a number of rows.

    A key's NULL-time rows may fill many slices.  Their sum is then taken first."""
    undated = F.col(order).isNull()
    rows = sliced(en, by, order, slices, F.when(undated, F.xxhash64(*en.columns)))
    # Only keys in several slices, of which there are fewer than slices.
    start = (rows.where(undated).groupBy(F.col(by).alias("_key"), SLICE).agg(F.sum(value).alias("_sum"))
                 .groupBy(F.col("_key").alias("_from")).agg(
                     F.sum("_sum").alias("_undated"), F.count(F.lit(1)).alias("_slices"))
                 .where("_slices > 1").drop("_slices"))
    earlier = Window.partitionBy("_key").orderBy("_into").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy(F.col(by).alias("_key"), F.col(SLICE).alias("_into"))
                   .agg(F.sum(value).alias("_sum"))
                   .withColumn("_before", F.sum("_sum").over(earlier))
                   .where("_before is not null").select("_key", "_into", "_before"))
    within = Window.partitionBy(SLICE, by).orderBy(F.col(order).asc_nulls_first()) \
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_within", F.sum(value).over(within))
    # At most one key goes on into each slice, so this side has no more rows than slices.
    joined = rows.join(F.broadcast(carried), (F.col(SLICE) == F.col("_into"))
                       & F.col(by).eqNullSafe(F.col("_key")), "left")
    joined = joined.join(F.broadcast(start), undated & F.col(by).eqNullSafe(F.col("_from")), "left")
    total = (F.when(F.col("_from").isNotNull() | F.col("_undated").isNotNull(), F.col("_undated"))
              .when(F.col("_before").isNull(), F.col("_within"))
              .otherwise(F.col("_before") + F.coalesce("_within", F.lit(0.0))))
    return joined.select(*en.columns, money(total).alias(name))


def _quantiles(codes: np.ndarray, weights: np.ndarray, begins: np.ndarray, ends: np.ndarray,
               ranks: np.ndarray) -> np.ndarray:
    """For each range begin..end of ``codes``, the least code at which the weights of the
    codes up to it reach the rank.

    All ranges descend together through a wavelet matrix: from the highest bit down, codes
    are split by that bit, in order, and each range follows the side that holds its rank.
    """
    answers = np.zeros(len(begins), np.int64)
    for bit in reversed(range(int(codes.max(initial=0)).bit_length())):
        low = (codes >> bit) & 1 == 0
        lows = np.concatenate([[0], np.cumsum(low)])
        heavy = np.concatenate([[0], np.cumsum(np.where(low, weights, 0))])
        inside = heavy[ends] - heavy[begins]
        high = ranks > inside
        ranks = np.where(high, ranks - inside, ranks)
        begins, ends = (np.where(high, lows[-1] + at - lows[at], lows[at]) for at in (begins, ends))
        answers = 2 * answers + high
        codes, weights = (np.concatenate([x[low], x[~low]]) for x in (codes, weights))
    return answers


def _changes(column: pa.ChunkedArray) -> np.ndarray:
    """Whether each value differs from the one before; NULL equals NULL."""
    codes = pc.dictionary_encode(column.combine_chunks(), null_encoding="encode")
    codes = codes.indices.to_numpy(zero_copy_only=False)
    return np.concatenate([[True], codes[1:] != codes[:-1]])


def _percentiles(p: float, by: str, order: str, value: str, name: str):
    """Running percentiles of the rows of one slice, given what is carried in."""
    def run(rows: pa.Table, carried: pa.Table) -> pa.Table:
        if not len(rows):
            return rows.drop_columns([SLICE]).append_column(name, pa.array([], pa.float64()))
        rows = rows.take(pc.sort_indices(rows, [(by, "ascending"), (order, "ascending")],
                                         null_placement="at_start"))
        known = rows[value].is_valid().to_numpy()
        new_key = _changes(rows[by])
        # Rows of one key and time share a result, that of all values up to the last of them.
        firsts = np.flatnonzero(new_key | _changes(rows[order]))
        after = np.append(firsts[1:], len(rows))
        starts = np.maximum.accumulate(np.where(new_key, np.arange(len(rows)), 0))[firsts]
        # What is carried in belongs to the first key and comes before its rows.
        before = carried["point"].to_numpy()
        seen = np.concatenate([[0], np.cumsum(known)]) + len(before)
        begins, ends = np.where(starts == 0, 0, seen[starts]), seen[after]
        # np.unique sorts NaN last and counts all NaN as one value.
        distinct, codes = np.unique(np.concatenate([before, rows[value].to_numpy()[known]]),
                                    return_inverse=True)
        weights = np.concatenate([carried["weight"].to_numpy(), np.ones(int(known.sum()), np.int64)])
        total = np.concatenate([[0], np.cumsum(weights)])
        n = total[ends] - total[begins]
        some = n > 0
        result = np.zeros(len(firsts))
        result[some] = distinct[_quantiles(codes, weights, begins[some], ends[some],
                                           np.ceil(np.round(p * n[some], 6)).astype(np.int64))]
        which = np.repeat(np.arange(len(firsts)), after - firsts)
        return rows.drop_columns([SLICE]).append_column(
            name, pa.array(result[which], pa.float64(), mask=~some[which], from_pandas=False))
    return run


def _summary(value: str):
    """At most SUMMARY of a group's values, evenly spaced by rank, each standing
    for the values from the one before it up to itself."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        values = np.sort(rows[value].to_numpy())
        n = len(values)
        ranks = np.unique(-(-np.arange(1, SUMMARY + 1) * n // SUMMARY))
        return pa.table({"_key": pa.array([key[0].as_py()] * len(ranks), rows["_key"].type),
                         SLICE: pa.array([key[1].as_py()] * len(ranks), pa.int32()),
                         "point": values[ranks - 1], "weight": np.diff(ranks, prepend=0)})
    return run


def running_percentile(en: DataFrame, p: float = 0.9, by: str = "customer_id",
                       order: str = "transaction_date", value: str = "amount",
                       name: str = "percentile_90", slices: int | None = None) -> DataFrame:
    """Adds ``name``: the running ``p`` percentile of the double ``value`` per
    ``by`` key, over the same frame as ``running_total`` (NaN counts as the
    largest value): the value of rank ceil(p * n) among n.

    It is exact for histories within one slice and for sets of up to 2,000 values.
    Of longer ones, earlier slices are known by 2,000 values each, which puts the
    rank off by n / 2,000 at most.  Spark chooses the number of ``slices`` unless
    it is given.
    """
    rows = sliced(en, by, order, slices)
    parts = rows.groupBy(F.col(by).alias("_key"), SLICE).agg(F.lit(1).alias("_one"))
    # A key that goes on is the first of its slice: there are fewer than slices.
    spans = materialize(parts.groupBy("_key").agg(
        F.collect_list(SLICE).alias("_slices"))
        .where(F.size("_slices") > 1))
    long = rows.where(F.col(value).isNotNull()).join(
        F.broadcast(spans.select("_key")), F.col(by).eqNullSafe(F.col("_key"))
    ).select("_key", SLICE, value)
    points = long.groupBy("_key", SLICE).applyInArrow(
        _summary(value), f"_key {en.schema[by].dataType.simpleString()}, {SLICE} int, point double, weight long")
    later = F.filter("_slices", lambda s: s > F.col(SLICE))
    carried = (points.withColumnRenamed("_key", "_of").join(
                   F.broadcast(spans), F.col("_of").eqNullSafe(F.col("_key")))
               .select(F.explode(later).alias(SLICE), "point", "weight")
               .groupBy(SLICE, "point").agg(F.sum("weight").alias("weight")))
    schema = StructType([*en.schema.fields]).add(name, "double")
    return (rows.groupBy(SLICE).cogroup(carried.groupBy(SLICE))
                .applyInArrow(_percentiles(p, by, order, value, name), schema))
