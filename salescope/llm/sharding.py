"""Even shards that keep linked documents together, by balanced label propagation.

Documents start spread over the shards at random.  In every pass, a linked
document asks to move to the shard where most of its neighbours are.  Moves are
granted under quotas: as many documents leave a shard as enter it, the balance
being made up by documents without neighbours, which may be anywhere.  Shards
therefore keep their number of documents throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.staging import number_rows, stage

SHARDS = 8
PASSES = 10


def grant(asked: dict[tuple[int, int], int], free: dict[int, int],
          shards: int) -> tuple[dict[tuple[int, int], int], list[tuple[int, int, int, int]]]:
    """Decide how many of the moves (from, to) ``asked`` for are granted, where
    each shard has ``free`` documents that may go anywhere.

    Returns the granted numbers, and for the free documents rows (from, first,
    end, to): those numbered first to end - 1 in their shard go to ``to``.
    """
    granted = dict(asked)
    while True:
        surplus = [0] * shards
        for (source, target), n in granted.items():
            surplus[target] += n
            surplus[source] -= n
        over = next((s for s in range(shards) if surplus[s] > free.get(s, 0)), None)
        if over is None:
            break
        entering = [k for k in granted if k[1] == over and granted[k]]
        excess, total = surplus[over] - free.get(over, 0), sum(granted[k] for k in entering)
        for k in entering:
            granted[k] -= min(granted[k], -(-excess * granted[k] // total))
    filled, takers = [], [[s, -surplus[s]] for s in range(shards) if surplus[s] < 0]
    for shard in range(shards):
        first = 0
        while first < surplus[shard]:
            taker = takers[-1]
            n = min(surplus[shard] - first, taker[1])
            filled.append((shard, first, first + n, taker[0]))
            first += n
            taker[1] -= n
            if not taker[1]:
                takers.pop()
    return granted, filled


def _propagate(state: DataFrame, rows: int, shards: int) -> tuple[DataFrame, int]:
    """One pass over (row, link, shard, ...); returns the new state and how many
    linked documents moved."""
    cells = state.groupBy("link", "shard").count()
    room = max(1, 3 * rows // (4 * shards))
    # At most one entry a shard for each link.  A group of more than three
    # quarters of a shard gets several homes, as not all others there can leave.
    homes = cells.groupBy("link").agg(
        F.sum("count").alias("members"),
        F.sort_array(F.collect_list(F.struct(
            (-F.col("count")).alias("votes"), F.xxhash64("link", "shard").alias("tie"),
            F.col("shard").alias("home")))).alias("ranked")).where("members > 1").select(
        "link", F.expr(f"slice(ranked.home, 1, cast(ceil(members / {room}) as int))")
        .alias("homes"))
    home = F.get("homes", F.pmod("row", F.size("homes")).cast("int"))
    asked = stage(
        state.join(stage(homes, "homes"), "link", "left")
        .withColumn("target", F.when(F.col("homes").isNull(), -1)
                    .when(F.array_contains("homes", F.col("shard")), F.col("shard"))
                    .otherwise(home))
        .drop("homes"), "asked")
    # At most shards * (shards + 1) rows reach the driver.
    flows = {(r.shard, r.target): r["count"]
             for r in asked.where("shard <> target").groupBy("shard", "target").count().collect()}
    free = {s: n for (s, t), n in flows.items() if t < 0}
    granted, filled = grant({k: n for k, n in flows.items() if k[1] >= 0}, free, shards)
    plan = [(s, t, 0, n, t) for (s, t), n in granted.items() if n]
    moved = sum(n for *_, n, _ in plan)
    if not moved:
        return state, 0
    plan += [(s, -1, first, end, to) for s, first, end, to in filled]
    table = state.sparkSession.sql(
        "select * from values " + ", ".join(map(str, plan))
        + " as plan(shard, target, first, end, new_shard)")
    numbered = number_rows(asked.where("shard <> target"), ["shard", "target"],
                           [F.col("link"), F.col("row")], "number", rows)
    after = (numbered.join(F.broadcast(table), ["shard", "target"], "left")
             .where("new_shard is null or (number >= first and number < end)")
             .select("row", "new_shard").where("new_shard is not null"))
    state = stage(state.join(after, "row", "left")
                  .withColumn("shard", F.coalesce("new_shard", "shard")).drop("new_shard"),
                  "shards")
    return state, moved


def shard_documents(docs: DataFrame, shards: int = SHARDS, link: Column | None = None,
                    passes: int = PASSES) -> DataFrame:
    """Put every document into one of ``shards`` shards of equal numbers of
    documents (at most one apart), keeping linked documents together.

    ``link`` is a column whose equal values link documents; by default, equal
    texts.  Passes end when no move is granted, or after ``passes``.  Returns
    one row for each input row: doc_id as it is, size (UTF-8 bytes of the text
    plus 1), text_crc32, shard, and slot (from 0 without gaps in each shard).  A
    null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stage(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.coalesce(F.xxhash64(text if link is None else link), F.lit(0)).alias("link"),
        F.lit(0).alias("all")), "documents")
    n = rows.count()
    state = stage(number_rows(rows, ["all"], [F.col("doc_id"), F.col("link")], "row", n)
                  .withColumn("shard", F.pmod("row", F.lit(shards)).cast("int")).drop("all"),
                  "shards")
    for _ in range(passes):
        state, moved = _propagate(state, n, shards)
        if not moved:
            break
    return number_rows(state, ["shard"], [F.col("row")], "slot", n).select(
        "doc_id", "size", "text_crc32", "shard", "slot")
