"""Links between the tokens that two tokenizers give the same texts.

Tokenizer A is a byte-level BPE in JSON, B a sentencepiece model.  Both begin a
new token where a blank follows another character, so a text falls into segments
that are encoded alone, once for as long as a task's bounded table holds them.

The ends of the A and B tokens are merged along the merge path: binary searches on
its diagonals cut the two sorted lists into pieces of equal work, each piece finds
its own common ends, and their running number joins what a cut divides.  Tokens
between two common ends form a group, and every A token of a group is linked with
every B token of it.

How many documents hold a link is counted over the whole corpus.  Links that are in
more than a stated share of all counted rows go to every task, and there can only be
so many of them.  The others are looked up by a join, in which no key is large.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import wordscan
from salescope.llm.staging import map_texts, stage

PIECE_WORK = 1 << 16
BLOCK_BYTES = 2 << 20
CHUNK_CHARS = 8_000
TABLE_SEGMENTS = 300_000
TABLE_CHARS = 16 << 20
TALLY_SEGMENTS = 500_000
FREQUENT_LINKS = 500_000
_GAP = re.compile(r"(?<=\S) ")


def path_cuts(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge path of two strictly rising arrays crosses every
    ``work``-th diagonal: bounds of the pieces in ``a`` and in ``b``.

    Equal values stay in one piece, so a piece may hold one value more.
    """
    diagonal = np.arange(work, len(a) + len(b), work)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = np.zeros(len(diagonal), bool)
        first[open_] = a[middle[open_]] <= b[diagonal[open_] - 1 - middle[open_]]
        low = np.where(open_ & first, middle + 1, low)
        high = np.where(open_ & ~first, middle, high)
    other = diagonal - low
    split = (low > 0) & (other < len(b))
    split[split] = a[low[split] - 1] == b[other[split]]
    return (np.concatenate([[0], low, [len(a)]]),
            np.concatenate([[0], other + split, [len(b)]]))


def merge_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group number of every A token and every B token, and the groups' ends,
    from the tokens' ends in the same bytes."""
    cuts_a, cuts_b = path_cuts(a, b, work)
    groups_a, groups_b, ends, closed = [], [], [], 0
    for a0, a1, b0, b1 in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:]):
        ours, theirs = a[a0:a1], b[b0:b1]
        common = np.intersect1d(ours, theirs, assume_unique=True)
        groups_a.append(np.searchsorted(common, ours) + closed)
        groups_b.append(np.searchsorted(common, theirs) + closed)
        ends.append(common)
        closed += len(common)
    return np.concatenate(groups_a), np.concatenate(groups_b), np.concatenate(ends)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of every run, end to end."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable
    Latin-1 for itself, the other bytes in turn from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Encodes texts by both tokenizers and links their tokens."""

    def __init__(self, definition: str, model: bytes):
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        byte_of = _byte_characters()
        vocabulary = self.a.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte_of.get(c, 0) for c in token)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.get_piece_size())]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Decimal ids with what follows them in a group: A inside, A last, B inside, B last.
        self.written = [f"{i}{after}" for size, after in (
            (len(self.a_bytes), ","), (len(self.a_bytes), "|"),
            (len(self.b_bytes), ","), (len(self.b_bytes), ";")) for i in range(size)]
        self.forget()

    def forget(self) -> None:
        """Empty the table of known segments."""
        self.known: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 5), np.int64)  # A tokens, B tokens, groups, links, differs
        self.links = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Both tokenizers' ids of a blank and each text; nothing if their bytes
        are not those of the text."""
        found = zip(self.a.encode_batch_fast([" " + t for t in texts], add_special_tokens=False),
                    self.b.encode(texts, num_threads=1), texts)
        for a, b, text in found:
            # B gives an empty text no tokens, not even the one for the blank before it.
            a, b, whole = a.ids, b if text else [self.b.piece_to_id("▁")], b" " + text.encode()
            same = (b"".join(map(self.a_bytes.__getitem__, a)) == whole
                    and b"".join(map(self.b_bytes.__getitem__, b)) == whole)
            yield (a, b) if same else None

    def _learn(self, new: list[str]) -> None:
        """Add segments to the table, in order."""
        # Segments that end in a blank would run into the next one.
        chunks: list[list[int]] = []
        room = 0
        for i, segment in enumerate(new):
            alone = not segment or segment[-1].isspace()
            if alone or room <= 0:
                chunks.append([])
                room = CHUNK_CHARS
            chunks[-1].append(i)
            room = 0 if alone else room - len(segment) - 1
        order, a, b, differs = [], [], [], []
        again = []
        for chunk, ids in zip(chunks, self._encode(
                [" ".join(map(new.__getitem__, chunk)) for chunk in chunks])):
            if ids is None:
                again += chunk
            else:
                order += chunk
                a += ids[0]
                b += ids[1]
        for i, ids in zip(again, self._encode([new[i] for i in again])):
            if ids is None:
                differs.append(i)
            else:
                order.append(i)
                a += ids[0]
                b += ids[1]
        sizes = np.zeros((len(new), 5), np.int64)
        sizes[differs, 4] = 1
        groups = [""] * len(new)
        link_sizes = np.zeros(len(new), np.int64)
        links = np.zeros(0, np.int64)
        if order:
            order = np.array(order)
            ends = np.cumsum([len(new[i].encode()) + 1 for i in order])
            a, b = np.array(a), np.array(b)
            ends_a, ends_b = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
            group_a, group_b, group_ends = merge_ends(ends_a, ends_b)
            in_a, in_b = np.bincount(group_a), np.bincount(group_b)
            start_b = np.cumsum(in_b) - in_b
            partners = in_b[group_a]
            pairs = np.repeat(a, partners) * len(self.b_bytes) + b[
                _spread(start_b[group_a], partners)]
            bounds = [np.concatenate([[0], np.searchsorted(x, ends, side="right")])
                      for x in (ends_a, ends_b, group_ends)]
            many = np.concatenate([[0], np.cumsum(in_a * in_b)])[bounds[2]]
            for column, at in enumerate([*bounds, many]):
                sizes[order, column] = np.diff(at)

            last_a = np.diff(group_a, append=-1) != 0
            last_b = np.diff(group_b, append=-1) != 0
            code = np.concatenate([
                a + last_a * len(self.a_bytes),
                2 * len(self.a_bytes) + b + last_b * len(self.b_bytes)])
            place = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
            parts = list(map(self.written.__getitem__, code[place].tolist()))
            tokens = (bounds[0] + bounds[1]).tolist()
            for i, begin, end in zip(order.tolist(), tokens[:-1], tokens[1:]):
                groups[i] = "".join(parts[begin:end])
            # Links lie in the order of encoding; the table wants that of the segments.
            link_sizes[order] = np.diff(many)
            begins = np.zeros(len(new), np.int64)
            begins[order] = many[:-1]
            links = pairs[_spread(begins, link_sizes)]
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(link_sizes)])

    def segments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Table numbers of the segments of all texts, and each text's bounds
        among them.  An empty text has none."""
        if len(self.known) > TABLE_SEGMENTS or self.chars > TABLE_CHARS:
            self.forget()
        known, new, found, bounds = self.known, [], [], [0]
        for text in texts:
            for segment in _GAP.split(text) if text else ():
                i = known.get(segment)
                if i is None:
                    i = known[segment] = len(known)
                    new.append(segment)
                found.append(i)
            bounds.append(len(found))
        if new:
            self.chars += sum(map(len, new))
            self._learn(new)
        return np.array(found, np.int64), np.array(bounds)

    def tally(self, text: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (text, link) in order, and how often each occurs, for segments
        and the texts that they are in."""
        keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for begin in range(0, len(segment), TALLY_SEGMENTS):
            part = slice(begin, begin + TALLY_SEGMENTS)
            sizes = np.diff(self.first)[segment[part]]
            found, n = np.unique(
                (np.repeat(text[part], sizes) << 40)
                | self.links[_spread(self.first[segment[part]], sizes)], return_counts=True)
            if begin:
                keys, back = np.unique(np.concatenate([keys, found]), return_inverse=True)
                times = np.bincount(back, np.concatenate([times, n]), len(keys)).astype(np.int64)
            else:
                keys, times = found, n
        return keys >> 40, keys & ((1 << 40) - 1), times


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _lists(owner: np.ndarray, n: int, values: np.ndarray) -> pa.Array:
    """``values`` as one list for each of ``n`` owners, which are in order."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(values))


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str,
          keep_groups: bool = False) -> DataFrame:
    """Encode every text by both tokenizers and link their tokens.

    Returns one row for each input row: row (a number of its own), doc_id as it is,
    n_a and n_b (tokens), n_groups, n_links, groups_sha256, and the distinct links
    (link: A id times the size of B's vocabulary plus B id) with their times in the
    text; with ``keep_groups`` also token_groups, `a1,a2|b1;a3|b2,b3` in decimal ids.
    A text that is null or empty, or that a tokenizer does not give back byte for
    byte, has no tokens: zeros and an empty digest.
    """
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_tokenizer, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*shared.value)
        row = TaskContext.get().partitionId() << 33
        for block in wordscan.blocks(batches, most=BLOCK_BYTES):
            n = block.num_rows
            found, at = aligner.segments([t or "" for t in block.column("text").to_pylist()])
            total = np.zeros((len(found) + 1, 5), np.int64)
            np.cumsum(aligner.sizes[found], axis=0, out=total[1:])
            sizes = total[at[1:]] - total[at[:-1]]
            whole = sizes[:, 4] == 0
            sizes *= whole[:, None]
            texts = ["".join(map(aligner.groups.__getitem__, found[begin:end].tolist()))[:-1]
                     if good else "" for begin, end, good in zip(at[:-1], at[1:], whole)]
            owner = np.repeat(np.arange(n), np.diff(at))
            good = whole[owner]
            owner, link, times = aligner.tally(owner[good], found[good])
            columns = {
                "row": pa.array(np.arange(row, row + n)), "doc_id": block.column("doc_id"),
                **{name: pa.array(sizes[:, i]) for i, name in enumerate(
                    ["n_a", "n_b", "n_groups", "n_links"])},
                "groups_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() if t else ""
                                           for t in texts], pa.string()),
                "link": _lists(owner, n, link), "times": _lists(owner, n, times)}
            if keep_groups:
                columns["token_groups"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))
            row += n

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), run, (
        f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, link array<long>, times array<long>"
        + ", token_groups string" * keep_groups))


def link_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many texts hold each link of ``align``'s rows, and whether no other link
    of its A token is in more: (link, n, best)."""
    counts = stage(aligned.select(F.explode("link").alias("link")).groupBy("link")
                   .agg(F.count("*").alias("n")), "links")
    token = F.floor(F.col("link") / b_size)
    highest = counts.groupBy(token.alias("a")).agg(F.max("n").alias("highest"))
    return counts.withColumn("a", token).join(highest, "a").select(
        "link", "n", (F.col("n") == F.col("highest")).alias("best"))


def _look_up(shared):
    """Sum up the counts of the links in the broadcast table; list the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts, best = shared.value
        for batch in batches:
            n = batch.num_rows
            lists = batch.column("link")
            link = lists.flatten().to_numpy(zero_copy_only=False)
            times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(table, link), max(len(table) - 1, 0))
            hit = table[at] == link if len(table) else np.zeros(len(link), bool)
            at, found = at[hit], times[hit]
            bounds = np.searchsorted(owner[hit], np.arange(n + 1))
            total, top = (np.diff(np.concatenate([[0], np.cumsum(found * of[at])])[bounds])
                          for of in (counts, best))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(total), pa.array(top),
                 _lists(owner[~hit], n, link[~hit]), _lists(owner[~hit], n, times[~hit])],
                ["row", "count_sum", "n_best", "link", "times"])
    return run


def link_scores(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str,
                frequent: int = FREQUENT_LINKS) -> DataFrame:
    """Align the tokens of every text, and weigh its links by the whole corpus.

    Returns one row for each input row: the columns of ``align`` from doc_id to
    n_links and groups_sha256, n_best (links whose count of texts is the highest of
    their A token, ties included) and count_sum (those counts over all links).  At
    most ``frequent`` links are sent to the tasks, whatever the size of the corpus.
    """
    aligned = stage(align(docs, byte_tokenizer, piece_tokenizer), "aligned")
    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_tokenizer).get_piece_size()
    counts = stage(link_counts(aligned, b_size), "link-counts")
    held = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    least = held // frequent + 1
    often = counts.where(F.col("n") >= least).orderBy("link").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        tuple(often[name].to_numpy().astype(np.int64) for name in ("link", "n", "best")))
    looked_up = stage(aligned.select("row", "link", "times").mapInArrow(
        _look_up(shared),
        "row long, count_sum long, n_best long, link array<long>, times array<long>"), "weighed")
    rare = (looked_up.select("row", F.explode(F.arrays_zip("link", "times")).alias("found"))
            .select("row", "found.link", "found.times")
            .join(counts.where(F.col("n") < least), "link")
            .select("row", (F.col("times") * F.col("n")).alias("count_sum"),
                    (F.col("times") * F.col("best").cast("long")).alias("n_best")))
    sums = (looked_up.select("row", "count_sum", "n_best").union(rare).groupBy("row")
            .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    return aligned.join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
