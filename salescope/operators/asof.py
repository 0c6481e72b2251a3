"""As-of joins: what was latest when something happened.

The rows of both sides are merged into one order of key and time and cut into even
slices, so a key with a large share of all rows spreads over many tasks.  Within a
slice, window functions find the latest earlier row.  A key that goes on from the
slice before also gets the latest rows of its earlier slices, at most one small row
for each slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from salescope.operators.windows import SLICE, sliced
from salescope.session import materialize


def _two_latest(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The least ``_entry`` of each group, and the least of another kind."""
    kinds = entries.groupBy(*keys, F.col("_entry._kind").alias("_kind")).agg(
        F.min("_entry").alias("_entry"))
    first = F.min("_entry").over(Window.partitionBy(*keys))
    return kinds.withColumn("_first", first).groupBy(*keys).agg(
        F.first("_first").alias("_first"),
        F.min(F.when(F.col("_kind") != F.col("_first._kind"), F.col("_entry"))).alias("_second"))


def _other(kind: Column, pair: Column | None = None) -> Column:
    """Of two entries of different kinds, best first, the best that isn't ``kind``."""
    first, second = (F.col("_first"), F.col("_second")) if pair is None else (
        pair["_first"], pair["_second"])
    return F.when(first["_kind"] != kind, first).otherwise(second)


def latest_other(rows: DataFrame, by: str, at: str, kind: str, carry: Sequence[str],
                 name: str = "latest", slices: int | None = None) -> DataFrame:
    """Adds ``name``: the latest row of the same ``by`` key that lies before this one
    and has another ``kind``, as a struct of the columns ``carry``, ``kind`` and ``at``.

    ``at`` is a long.  Of several rows at the latest time the least by ``carry``, then
    by ``kind``, counts.  ``name`` is NULL if there is no such row.  A row with a NULL
    key, time or kind finds none and is never found.  Spark chooses the number of
    ``slices`` unless it is given.
    """
    known = F.col(by).isNotNull() & F.col(at).isNotNull() & F.col(kind).isNotNull()
    # Latest first, so that the least entry is the wanted one.
    entry = F.struct((-F.col(at)).alias("_late"), F.struct(*carry).alias("_carry"),
                     F.col(kind).alias("_kind"))
    cut = sliced(rows.where(known).withColumn("_entry", entry), by, at, slices)

    times = Window.partitionBy(SLICE, by).orderBy(at)
    same, earlier = times.rangeBetween(0, 0), times.rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy(SLICE, by, kind).orderBy(at).rangeBetween(Window.unboundedPreceding, 0)
    # Each time's two best entries; of the latest earlier time, the one of another kind.
    # If that time has this row's kind alone, what held for its rows holds here too.
    found = (cut.withColumn("_first", F.min("_entry").over(same))
                .withColumn("_second", F.min(F.when(F.col(kind) != F.col("_first._kind"),
                                                    F.col("_entry"))).over(same))
                .withColumn("_before", F.min(F.struct("_first", "_second")).over(earlier))
                .withColumn("_found", _other(F.col(kind), F.col("_before")))
                .withColumn("_found", F.last("_found", ignorenulls=True).over(own))
                .drop("_first", "_second", "_before"))

    # A key that goes on is the first of its slice, so there are fewer than slices.
    spans = materialize(cut.groupBy(F.col(by).alias("_key"), SLICE).agg(F.lit(1).alias("_one"))
                           .groupBy("_key").agg(F.collect_list(SLICE).alias("_slices"))
                           .where(F.size("_slices") > 1))
    ends = _two_latest(cut.join(F.broadcast(spans), F.col(by) == F.col("_key"))
                          .select("_key", SLICE, "_entry"), ["_key", SLICE])
    later = F.filter("_slices", lambda s: s > F.col(SLICE))
    into = (ends.join(F.broadcast(spans), "_key")
                .select("_key", F.explode(later).alias("_into"), F.array("_first", "_second").alias("_pair"))
                .select("_key", "_into", F.explode("_pair").alias("_entry")).where("_entry is not null"))
    carried = _two_latest(into, ["_key", "_into"])
    joined = found.join(F.broadcast(carried), (F.col(SLICE) == F.col("_into"))
                        & (F.col(by) == F.col("_key")), "left")
    latest = F.coalesce("_found", _other(F.col(kind)))
    columns = [*[latest["_carry"][c].alias(c) for c in carry], latest["_kind"].alias(kind),
               (-latest["_late"]).alias(at)]
    result = joined.select(*rows.columns, F.when(latest.isNotNull(), F.struct(*columns)).alias(name))
    without = rows.where(~known).withColumn(name, F.lit(None).cast(result.schema[name].dataType))
    return result.unionByName(without)


def asof_join(left: DataFrame, right: DataFrame, by: str, at: str, name: str = "latest",
              strict: bool = False, slices: int | None = None) -> DataFrame:
    """Adds to each row of ``left`` the latest row of ``right`` with the same ``by`` key
    whose time is at or before its own, or before it if ``strict``.

    ``at`` is a timestamp in both.  ``name`` is a struct of all columns of ``right``, NULL
    if there is no such row; of several at the latest time, the least by its columns.
    """
    # Twice the microseconds leave room to put equal times of the right side first.
    def merged(side: DataFrame, kind: str, after: int) -> DataFrame:
        row = F.struct(*side.columns)
        return side.select(
            F.col(by).alias("_by"), (F.unix_micros(at) * 2 + after).alias("_at"),
            F.lit(kind).alias("_side"),
            *[(row if kind == k else F.lit(None).cast(of.select(F.struct(*of.columns)).schema[0].dataType))
              .alias(f"_{k}") for k, of in (("left", left), ("right", right))])

    both = merged(left, "left", 0 if strict else 1).unionByName(merged(right, "right", 0))
    found = latest_other(both, "_by", "_at", "_side", ["_right"], "_latest", slices)
    return found.where("_side = 'left'").select("_left.*", F.col("_latest._right").alias(name))


def preceding_events(events: DataFrame, slices: int | None = None) -> DataFrame:
    """What each user did just before every event: their latest earlier event of
    another type, with the seconds since."""
    rows = events.select("event_id", "user_id", "event_type", F.unix_micros("ts").alias("_at"))
    found = latest_other(rows, "user_id", "_at", "event_type", ["event_id"], "_latest", slices)
    return found.select(
        "event_id", "user_id", "event_type", F.col("_latest.event_id").alias("previous_event_id"),
        F.col("_latest.event_type").alias("previous_type"),
        ((F.col("_at") - F.col("_latest._at")) / 1_000_000).alias("seconds_since"))
