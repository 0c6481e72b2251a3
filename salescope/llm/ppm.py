"""A byte model that predicts by partial matching (PPM).

The model is a trie of byte contexts with the bytes that followed each.  A byte
is predicted from the longest known context; a context in which it never
followed gives an escape, with a probability estimated from how many different
bytes it has seen, and the next shorter context predicts instead, leaving out
the bytes that the longer one would have predicted.

A byte and the few before it settle its probability.  The trie is a table that Spark
builds and joins, so it may hold any number of contexts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm import wordscan

ORDER = 5
# What every byte seen in a context gives up of its count for those not seen there.
DISCOUNT = 0.25
END = 0xFF  # no UTF-8 text holds this byte; it ends a text and fills contexts before it
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


class Table:
    """A hash table from 64-bit keys to numbers that looks up whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = max(4, (2 * len(keys)).bit_length())
        self.mask, self.shift = (1 << bits) - 1, np.uint64(64 - bits)
        self.keys = np.full(1 << bits, _EMPTY)
        self.values = np.full(1 << bits, np.nan, values.dtype)
        slots, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            _, first = np.unique(slots[left], return_index=True)
            first = first[self.keys[slots[left[first]]] == _EMPTY]
            self.keys[slots[left[first]]] = keys[left[first]]
            self.values[slots[left[first]]] = values[left[first]]
            left = np.delete(left, first)
            slots[left] = (slots[left] + 1) & self.mask

    def __getstate__(self) -> tuple[np.ndarray, np.ndarray]:
        full = self.keys != _EMPTY
        return self.keys[full], self.values[full]

    def __setstate__(self, entries: tuple[np.ndarray, np.ndarray]) -> None:
        self.__init__(*entries)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of every key; nan for unknown ones."""
        slots = self._slots(keys)
        there = self.keys[slots]
        found = self.values[slots]
        found[there != keys] = np.nan
        left = np.flatnonzero((there != keys) & (there != _EMPTY))
        while len(left):
            slots[left] = (slots[left] + 1) & self.mask
            there = self.keys[slots[left]]
            hit = there == keys[left]
            found[left[hit]] = self.values[slots[left[hit]]]
            left = left[~hit & (there != _EMPTY)]
        return found


def symbols(data: np.ndarray, at: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts as 64-bit keys, one for each byte and end: the byte in the lowest
    place, the ``order`` bytes before it above.  Also the bounds of each text."""
    n = at[1:] - at[:-1]
    bounds = np.concatenate([[0], np.cumsum(n + 1)])
    stream = np.full(len(data) + len(n), END, np.uint8)
    text = np.repeat(np.arange(len(n)), n)
    stream[np.arange(len(data)) + text] = wordscan.LOWER[data]
    place = np.arange(len(stream)) - np.repeat(bounds[:-1], n + 1)
    keys = stream.astype(np.uint64)
    for back in range(1, order + 1):
        before = np.full(len(stream), END, np.uint64)
        before[back:] = stream[:-back]
        before[place < back] = END
        keys |= before << np.uint64(8 * back)
    return keys, bounds


def chances(counts: DataFrame) -> DataFrame:
    """The trie's nodes with the share of their context that each takes: (kind, key, n,
    chance), from the counts (key, n) of its longest nodes under their order ``kind``.

    A key holds a byte and, above it, the ``kind`` bytes before it.
    """
    shorter = F.explode(F.transform(
        F.sequence(F.lit(0), "kind"), lambda k: F.struct(k.alias("kind"), _last_bytes("key", k + 1).alias("key"))))
    nodes = counts.select(shorter.alias("node"), "n").groupBy("node.kind", "node.key").agg(F.sum("n").alias("n"))
    context = F.expr("shiftrightunsigned(key, 8)")
    seen = nodes.groupBy("kind", context.alias("context")).agg(F.sum("n").alias("seen"))
    return nodes.withColumn("context", context).join(seen, ["kind", "context"]).select(
        "kind", "key", "n", ((F.col("n") - DISCOUNT) / F.col("seen")).alias("chance"))


def _last_bytes(key: str, n: Column) -> Column:
    return F.col(key).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), n * 8) - 1)


def _escapes(nodes: DataFrame) -> DataFrame:
    """Log10 of the escape of every context (kind, context): what it leaves for other
    bytes, over the share that the next shorter context gives to those."""
    shorter = nodes.select((F.col("kind") + 1).alias("kind"), F.col("key").alias("short"),
                           F.col("chance").alias("below"))
    children = nodes.select("kind", F.expr("shiftrightunsigned(key, 8)").alias("context"), "chance",
                            _last_bytes("key", F.col("kind")).alias("short"))
    left = children.join(shorter, ["kind", "short"], "left").groupBy("kind", "context").agg(
        F.greatest(1 - F.sum("chance"), F.lit(1e-12)).alias("escape"),
        F.greatest(1 - F.sum(F.coalesce("below", F.lit(1 / 256))), F.lit(1e-9)).alias("rest"))
    return left.select("kind", "context", F.log10(F.col("escape") / F.col("rest")).alias("escape"))


def escaped(keys: DataFrame, nodes: DataFrame, order: int) -> DataFrame:
    """Log10 probabilities (key, log) of distinct keys of ``order`` that are no nodes.

    Their longest known form predicts, after the escapes from all longer contexts.  A byte
    that was never seen at all is one of 256.
    """
    kinds = F.explode(F.sequence(F.lit(0), F.lit(order))).alias("kind")
    forms = keys.select("key", kinds).withColumn("form", _last_bytes("key", F.col("kind") + 1))
    known = nodes.select("kind", F.col("key").alias("form"), F.log10("chance").alias("chance"))
    steps = (forms.withColumn("context", F.expr("shiftrightunsigned(form, 8)"))
             .join(known, ["kind", "form"], "left").join(_escapes(nodes), ["kind", "context"], "left"))
    # At most one step for each order.
    gathered = steps.groupBy("key").agg(
        F.max(F.when(F.col("chance").isNotNull(), F.struct("kind", "chance"))).alias("best"),
        F.collect_list(F.struct("kind", F.coalesce("escape", F.lit(0.0)).alias("escape"))).alias("steps"))
    longest = F.coalesce("best.kind", F.lit(-1))
    passed = F.aggregate("steps", F.lit(0.0), lambda total, step: total + F.when(
        step["kind"] > longest, step["escape"]).otherwise(0.0))
    return gathered.select("key", (passed + F.coalesce("best.chance", F.lit(-float(np.log10(256))))).alias("log"))
