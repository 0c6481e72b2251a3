"""Passages that repeat across documents, exactly or with small changes.

Seeds are runs of ``SEED`` words, picked so that any ``SEED + SPACING - 1``
words in a row hold one (minimizers).  Each seed is joined to its first
occurrence, the one in the document with the smallest id, so a passage found in
n documents gives n matches a seed and not n squared.  The matches of a document
with one earlier document form fragments on a common diagonal; fragments are
chained in order of position, with a cost for gaps, through a Fenwick tree; and
the chain is aligned word by word from the words kept around every seed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm import wordscan
from salescope.llm.staging import map_texts, stage

SEED = 6
SPACING = 16
LEAST_WORDS = 50
# Shorter matches with one document only count as parts of a longer passage.
LEAST_PART = 20
LEAST_MATCH = 0.8
GAP_COST = 0.1
# Equal words that must follow a changed one for a match to go on.
CHANGE_COST = 2
_AROUND = 21  # words kept on either side of a seed, 3 bits each
_NONE = 7
_PLACES = np.arange(_AROUND, dtype=np.uint64) * np.uint64(3)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours; ``width``
    is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def seed_places(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Positions of the seeds among the words of several texts."""
    if len(hashes) < SEED:
        return np.zeros(0, np.int64)
    grams = wordscan.windows(hashes, SEED)
    whole = np.ones(len(hashes) + SEED, bool)
    for back in range(1, SEED):  # grams that run into the next text
        whole[np.maximum(at[1:] - back, 0)] = False
    whole = whole[:len(grams)]
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    # Texts stand apart, so that no window holds seeds of two.
    apart = SPACING - 1
    text = np.repeat(np.arange(1, len(at)), np.diff(at))[:len(grams)]
    places = np.arange(len(grams)) + apart * text
    padded = np.full(len(grams) + apart * (len(at) + 1), top)
    padded[places] = np.where(whole, grams, top)
    least = _sliding(_sliding(padded, SPACING, np.minimum), SPACING, np.maximum)
    return np.flatnonzero(whole & (least[places - apart] == grams))


def _around(hashes: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray,
            step: int) -> np.ndarray:
    """Three bits of each of the words next to ``places``, the nearest lowest."""
    kept = np.zeros(len(places), np.uint64)
    for i in range(_AROUND):
        place = places + step * i
        inside = (place >= low) & (place < high)
        word = hashes[np.clip(place, 0, len(hashes) - 1)] % np.uint64(_NONE)
        kept |= np.where(inside, word, np.uint64(_NONE)) << np.uint64(3 * i)
    return kept.view(np.int64)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in wordscan.blocks(batches):
        hashes, at = wordscan.words(block.column("text"))
        places = seed_places(hashes, at)
        text = np.searchsorted(at, places, side="right") - 1
        low, high = at[text], at[text + 1]
        yield pa.RecordBatch.from_arrays([
            pa.array(wordscan.windows(hashes, SEED)[places].view(np.int64)),
            block.column("doc_id").take(pa.array(text)), pa.array((places - low).astype(np.int32)),
            pa.array(_around(hashes, places - 1, low, high, -1)),
            pa.array(_around(hashes, places + SEED, low, high, 1))],
            ["seed", "doc_id", "word", "before", "after"])


def chain(fragments: np.ndarray) -> list[list[int]]:
    """Best chains of fragments (start, end, other start, other end, matched).

    A fragment may follow another that ends before it in both documents; a gap
    costs ``GAP_COST`` a word on either side.  A Fenwick tree over the other
    document's positions holds the best chain up to each.
    """
    n = len(fragments)
    if n == 1:
        return [[0]]
    start, end, other_start, other_end, matched = fragments.T.tolist()
    ranks = sorted(set(other_end))
    tree = [(-1.0, -1)] * (len(ranks) + 1)
    score, previous = [0.0] * n, [-1] * n
    ready = iter(sorted(range(n), key=end.__getitem__))
    waiting = next(ready)
    place = {x: i for i, x in enumerate(ranks, 1)}
    borders = np.searchsorted(ranks, other_start, side="right").tolist()
    for j in sorted(range(n), key=start.__getitem__):
        while waiting is not None and end[waiting] <= start[j]:
            entry = (score[waiting] + GAP_COST * (end[waiting] + other_end[waiting]), waiting)
            i = place[other_end[waiting]]
            while i < len(tree):
                tree[i] = max(tree[i], entry)
                i += i & -i
            waiting = next(ready, None)
        best, i = (-1.0, -1), borders[j]
        while i:
            best = max(best, tree[i])
            i -= i & -i
        gain = best[0] - GAP_COST * (start[j] + other_start[j])
        score[j] = matched[j] + max(gain, 0.0)
        previous[j] = best[1] if gain > 0 else -1
    chains, used = [], [False] * n
    for j in sorted(range(n), key=score.__getitem__, reverse=True):
        links = []
        while j >= 0 and not used[j]:
            used[j] = True
            links.append(j)
            j = previous[j]
        if links:
            chains.append(links[::-1])
    return chains


def _equal(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Which of the words around two seeds are equal (rows by places)."""
    first = one.view(np.uint64)[:, None] >> _PLACES & np.uint64(_NONE)
    second = two.view(np.uint64)[:, None] >> _PLACES & np.uint64(_NONE)
    return (first == second) & (first != _NONE)


def _reach(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far a match goes on past its seed, and the equal words on the way.

    It ends where equal words outweigh changed ones most, so it crosses a changed word if
    enough equal ones follow, and never ends on one.
    """
    gain = np.cumsum(np.where(equal, 1, -CHANGE_COST), 1)
    far = np.where(gain.max(1) > 0, gain.argmax(1) + 1, 0)
    counts = np.concatenate([np.zeros((len(equal), 1), int), np.cumsum(equal, 1)], 1)
    return far, counts[np.arange(len(equal)), far]


def align(m: dict[str, np.ndarray]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Aligned parts (doc_id, first word, end, matched words, other document,
    its first word) from matches in order of doc_id, other and word."""
    ahead, back = _equal(m["after"], m["other_after"]), _equal(m["before"], m["other_before"])
    step = np.diff(m["word"])
    same = ((m["doc_id"][1:] == m["doc_id"][:-1]) & (m["other"][1:] == m["other"][:-1]))
    joined = (same & (step == np.diff(m["other_word"])) & (step <= SEED + _AROUND))
    between = np.clip(step - SEED, 0, _AROUND)
    counts = np.concatenate([np.zeros((len(ahead), 1), int), np.cumsum(ahead, 1)], 1)
    equal = counts[np.arange(len(between)), between]
    joined &= 2 * equal >= between
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    last = np.append(first[1:], len(m["word"])) - 1
    # Matched words of a fragment: its seeds, and equal words between them.
    gain = np.concatenate([[0], np.where(joined, np.minimum(step, SEED) + equal, 0)])
    matched = SEED + np.add.reduceat(gain, first)
    (left, before), (right, after) = _reach(back[first]), _reach(ahead[last])
    start, end = m["word"][first], m["word"][last] + SEED
    other_start, other_end = m["other_word"][first], m["other_word"][last] + SEED
    fragments = np.column_stack([start, end, other_start, other_end, matched]).astype(np.int64)
    pair = np.concatenate([[0], np.flatnonzero(~same[first[1:] - 1]) + 1, [len(first)]])
    for a, b in zip(pair[:-1].tolist(), pair[1:].tolist()):
        for links in chain(fragments[a:b]):
            i, j = a + links[0], a + links[-1]
            begin, stop = int(start[i] - left[i]), int(end[j] + right[j])
            # The words between two fragments are aligned from both sides.
            words = int(before[i] + after[j]) + sum(int(matched[a + k]) for k in links)
            for k, following in zip(links, links[1:]):
                gap = min(start[a + following] - end[a + k],
                          other_start[a + following] - other_end[a + k])
                words += int(min(gap, after[a + k] + before[a + following]))
            if stop - begin >= LEAST_PART and words >= LEAST_MATCH * (stop - begin):
                yield (int(m["doc_id"][first[i]]), begin, stop, min(words, stop - begin),
                       int(m["other"][first[i]]), int(other_start[i] - left[i]))


def _merge(parts: list[tuple[int, int, int, int, int, int]], least: int) -> Iterator[tuple]:
    """Passages of at least ``least`` words from the parts of whole documents."""
    passage = None
    for part in [*sorted(parts), None]:
        if passage and part and part[0] == passage[0] and part[1] <= passage[2] + 1:
            if part[2] - part[1] > passage[6]:
                passage[4:] = [part[4], part[5], part[2] - part[1]]
            passage[3] += max(0, min(part[3], part[2] - passage[2]))
            passage[2] = max(passage[2], part[2])
            continue
        if passage and passage[2] - passage[1] >= least:
            yield (passage[0], passage[1], passage[2] - passage[1], passage[3], *passage[4:6])
        passage = [*part, part[2] - part[1]] if part else None


def _passages(least: int):
    names = ["doc_id", "first_word", "n_words", "matched_words", "source_id", "source_word"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
            ids = table["doc_id"].to_numpy()
            whole = int(np.searchsorted(ids == ids[-1], True)) if len(ids) else 0
            rest = table.slice(whole)
            yield from found(table.slice(0, whole))
        if rest is not None:
            yield from found(rest)

    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table):
            parts = align({name: table[name].to_numpy() for name in table.column_names})
            rows = list(_merge(list(parts), least))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*rows)], names)
    return run


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find passages of at least ``least_words`` words that an earlier document,
    one with a smaller doc_id, has too, word for word or with a few changes.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  A-Z
    count as lower case.  Returns one row for each passage: doc_id, first_word
    (from 0), n_words, matched_words, source_id and source_word (an earlier
    document and where most of the passage starts in it).  The earliest document
    of a passage is only named as a source.  Null or short texts and rows without
    doc_id have no passages; rows that repeat a doc_id are not compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        "doc_id is not null and text is not null")
    seeds = map_texts(
        docs, _seeds, "seed long, doc_id long, word int, before long, after long")
    shared = stage(seeds.groupBy("seed").agg(
        F.min(F.struct("doc_id", "word", "before", "after")).alias("other"),
        F.max("doc_id").alias("latest")).where("latest > other.doc_id")
        .select("seed", F.col("other.doc_id").alias("other"), F.col("other.word").alias("other_word"),
                F.col("other.before").alias("other_before"),
                F.col("other.after").alias("other_after")), "shared-seeds")
    matches = seeds.join(shared, "seed").where("doc_id > other").drop("seed")
    return (matches.repartition("doc_id").sortWithinPartitions("doc_id", "other", "word", "other_word")
            .mapInArrow(_passages(least_words),
                        "doc_id long, first_word long, n_words long, matched_words long, "
                        "source_id long, source_word long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in wordscan.blocks(batches):
        texts = []
        for text, spans in zip(block.column("text").to_pylist(), block.column("_cut").to_pylist()):
            if spans and text:
                data = text.encode()
                words = [match.span() for match in _WORD.finditer(data)]
                kept, done = [], 0
                for span in sorted(spans, key=lambda s: s["first_word"]):
                    kept.append(data[done:words[span["first_word"]][0]])
                    done = words[min(span["first_word"] + span["n_words"], len(words)) - 1][1]
                text = b"".join([*kept, data[done:]]).decode()
            texts.append(text)
        place = block.schema.get_field_index("text")
        yield block.set_column(place, "text", pa.array(texts, pa.string()))


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut ``passages`` (doc_id, first_word, n_words) out of the texts.

    Returns the columns of ``docs``.  A document of which no word is left goes;
    documents without passages stay as they are, null texts included.
    """
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("first_word", "n_words")).alias("_cut"))
    joined = docs.drop("_id", "_cut").join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    return (map_texts(joined, _cut, joined.schema)
            .where(F.col("_cut").isNull() | F.col("text").rlike(r"[^ \t-\r]")).drop("_cut"))
