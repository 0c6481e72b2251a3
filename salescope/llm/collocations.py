"""Phrases of two to four words that occur together more often than apart.

Texts are parsed prefix-free: wherever a window of three words has a hash of a
certain form, a chunk ends with that window and the next one begins with it.  Equal
passages therefore give equal chunks, whatever surrounds them.  The distinct chunks
form a dictionary with the number of times each occurs, and all later passes read
the dictionary instead of the texts.  A phrase that lies in the overlap of two chunks
is counted in the second only.

Counting takes two passes.  The first counts words and word pairs by their hashes.
A phrase can only be frequent if all words and pairs in it are, so the second pass
counts the exact texts of just those phrases.  What the first pass found goes to the
tasks as a bit table of fixed size: where it errs, it lets a phrase through that the
exact count then drops.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salescope.llm import wordscan
from salescope.llm.staging import map_texts, stage

LONGEST = 4
OVERLAP = LONGEST - 1
CHUNK_WORDS = 32
MOST_CHUNK_WORDS = 4096
LEAST_COUNT = 30
PHRASES = 2000
RANKED_PARTS = 64
TABLE_BITS = 28

# Lower case; marks that end a piece become line feeds, and a tab a blank.
_PLAIN = wordscan.LOWER.copy()
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = ord("\n")
_PLAIN[ord("\t")] = ord(" ")
# Stands between a chunk's own words and those it shares with the next one.
_SHARED = b"\t"


class _Words:
    """The words of a column of texts: hashes, bounds in bytes, each text's first
    word, and whether a piece begins with the word."""

    def __init__(self, column: pa.Array, plain: np.ndarray | None = None):
        data, offsets = wordscan.text_bytes(column)
        self.data = data = data if plain is None else plain[data]
        inside = (data != ord(" ")) & (data != ord("\n")) & (data != ord("\t"))
        filled = offsets[:-1] < offsets[1:]
        firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[firsts], closes[lasts] = inside[firsts], inside[lasts]
        self.starts, self.ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.at = np.searchsorted(self.starts, offsets)
        lines = np.searchsorted(np.flatnonzero(data == ord("\n")), self.starts)
        self.begins = np.ones(len(self.starts) + 1, bool)
        self.begins[1:-1] = lines[1:] != lines[:-1]
        self.begins[self.at] = True
        tabs = np.flatnonzero(data == ord("\t"))
        self.own = (np.searchsorted(tabs, self.starts)
                    == np.repeat(np.searchsorted(tabs, offsets[:-1]), np.diff(self.at)))
        self.inside = inside
        self.hashes, _ = wordscan.words(pa.LargeStringArray.from_buffers(
            len(column), pa.py_buffer(offsets.astype(np.int64)),
            pa.py_buffer(np.ascontiguousarray(data))))

    def strings(self) -> pa.Array:
        """The words themselves."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return pa.LargeStringArray.from_buffers(
            len(self.starts), pa.py_buffer(offsets.astype(np.int64)),
            pa.py_buffer(self.data[self.inside]))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for block in wordscan.blocks(batches):
        for lang in pc.unique(block.column("lang")).to_pylist():
            yield lang, block.filter(pc.equal(block.column("lang"), lang))


def _parse(chunk_words: int):
    """Cut texts into chunks of about ``chunk_words``: own words, and after a tab up to
    three words of the next chunk, as far as their piece goes on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _by_language(batches):
            words = _Words(block.column("text"), _PLAIN)
            n = len(words.starts)
            if not n:
                continue
            text = np.repeat(words.at[:-1], np.diff(words.at))
            opens = (np.arange(n) - text) % MOST_CHUNK_WORDS == 0
            windows = wordscan.windows(words.hashes, OVERLAP)
            opens[:len(windows)] |= windows % np.uint64(chunk_words) == 0
            first = np.flatnonzero(opens)
            after = np.append(first[1:], n)
            shared, goes_on = np.zeros(len(first), np.int64), np.ones(len(first), bool)
            for k in range(OVERLAP):
                goes_on &= ~words.begins[np.minimum(after + k, n)]
                shared += goes_on
            data = words.data.tobytes()
            last = np.maximum(after + shared, 1) - 1
            bounds = zip(words.starts[first].tolist(), words.ends[after - 1].tolist(),
                         words.starts[np.minimum(after, n - 1)].tolist(),
                         words.ends[last].tolist(), shared.tolist())
            chunks = [data[a:b] + _SHARED + data[c:d] if more else data[a:b]
                      for a, b, c, d, more in bounds]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(chunks)), pa.array(chunks, pa.binary()).cast(pa.string())],
                ["lang", "text"])
    return run


def _keys(words: _Words, width: int, lang: str) -> np.ndarray:
    """A language's own hash of every run of ``width`` words, padded to all words."""
    found = wordscan.windows(words.hashes, width) + np.uint64(zlib.crc32(lang.encode()))
    return np.concatenate([wordscan.mix(found), np.zeros(len(words.hashes) - len(found), np.uint64)])


def _count_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, n) of words and of pairs within a piece."""
    for lang, block in _by_language(batches):
        words = _Words(block.column("text"))
        times = np.repeat(block.column("n").to_numpy(), np.diff(words.at))
        pairs = words.own & ~words.begins[1:]
        keys = np.concatenate([_keys(words, 1, lang)[words.own], _keys(words, 2, lang)[pairs]])
        found, back = np.unique(keys, return_inverse=True)
        n = np.bincount(back, np.concatenate([times[words.own], times[pairs]]), len(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def _frequent(counts: DataFrame, least: int) -> np.ndarray:
    """Bit table of the keys that reach ``least``: at most 2 ** (TABLE_BITS - 6)
    rows come to the driver, whatever their number."""
    rows = (counts.where(F.col("n") >= least)
            .groupBy(F.expr(f"(key >> 6) & {(1 << (TABLE_BITS - 6)) - 1}").alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def _count_phrases(shared):
    """Rows (lang, phrase, n) of phrases whose words and pairs are all frequent; the
    empty phrase counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, blank = shared.value, pa.scalar(" ", pa.large_string())

        def known(keys: np.ndarray) -> np.ndarray:
            bits = table[(keys >> np.uint64(6)) & np.uint64(len(table) - 1)]
            return (bits >> (keys & np.uint64(63))) & np.uint64(1) == 1

        for lang, block in _by_language(batches):
            words = _Words(block.column("text"))
            n, strings = len(words.starts), words.strings()
            times = np.repeat(block.column("n").to_numpy(), np.diff(words.at))
            pair = ~words.begins[1:] & known(_keys(words, 2, lang))
            phrases, found = [pa.array([""], pa.large_string())], [times[words.own].sum(keepdims=True)]
            fits = words.own & known(_keys(words, 1, lang))
            for width in range(1, LONGEST + 1):
                if width > 1:
                    # The pair that ends the phrase; what ran over the end is no pair.
                    fits = (words.own if width == 2 else fits) & np.append(
                        pair[width - 2:], np.zeros(min(width - 2, n), bool))
                at = np.flatnonzero(fits)
                parts = [strings.take(pa.array(at + i)) for i in range(width)]
                phrases.append(pc.binary_join_element_wise(*parts, blank)
                               if width > 1 else parts[0])
                found.append(times[at])
            counted = pa.table({"phrase": pa.chunked_array(phrases), "n": np.concatenate(found)}
                               ).group_by("phrase").aggregate([("n", "sum")])
            counted = pa.table({"lang": pa.array([lang] * len(counted), pa.string()),
                                "phrase": counted["phrase"].cast(pa.string()),
                                "n": counted["n_sum"]})
            yield from counted.to_batches()
    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT,
                  chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """How often every phrase of one to four words occurs in each language: (lang,
    phrase, n), for n of at least ``least``, and all words under the empty phrase."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = stage(map_texts(texts, _parse(chunk_words), "lang string, text string")
                   .groupBy("lang", "text").agg(F.count("*").alias("n")), "chunks")
    hashed = map_texts(chunks, _count_hashes, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n"))
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(hashed, least))
    return stage(map_texts(chunks, _count_phrases(shared), "lang string, phrase string, n long")
                 .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                 .where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, phrases: int = PHRASES,
                 chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Each language's phrases that are most often seen whole, compared with their
    parts.

    Words count in lower case (A-Z) and phrases stay within a piece between
    punctuation marks or lines.  Each phrase of two to four words that occurs at
    least ``least`` times is cut where its parts l and r are the most frequent, and
    scores floor(2,000,000 * a / (l + r)), with a for the whole.  It is left out if a
    longer phrase makes up at least 80 of 100 of its occurrences.

    Returns the first ``phrases`` of each language: lang (`und` for null), rank,
    phrase, a, l, r, n (all words of the language) and score.  Null and empty texts
    add nothing; repeated rows count each time.
    """
    counts = phrase_counts(docs, least, chunk_words)
    exact = "decimal(38,0)"
    whole = counts.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"))
    found = whole.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    def part(begin: str, size: str):
        return F.expr(f"array_join(slice(words, {begin}, {size}), ' ')")

    left, right = (whole.select("lang", F.col("phrase").alias(f"{side}_part"),
                                F.col("a").alias(side)) for side in "lr")
    scored = (found.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
              .select("lang", "phrase", "a", "k", part("1", "k").alias("l_part"),
                      part("k + 1", "size(words) - k").alias("r_part"))
              .join(left, ["lang", "l_part"]).join(right, ["lang", "r_part"])
              .withColumn("score", F.expr(
                  f"(2000000 * cast(a as {exact})) div (cast(l as {exact}) + r)"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = (found.select("*", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("k"))
              .where("size(words) > 2")
              .select("lang", "a", "words", "k",
                      F.explode(F.expr("sequence(1, size(words) - k + 1)")).alias("begin"))
              .select("lang", part("begin", "k").alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as {exact}) < 80 * cast(a as {exact})")
    # A large language is ranked in parts first, and only each part's best ones together.
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    ranked = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= phrases)
    sizes = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
