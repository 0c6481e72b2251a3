"""Byte-level BPE encoding by replaying the merges over many words at once.

A task gathers the distinct words of a block of texts and keeps an inverted
index from each possible merge to the places where its two tokens meet.  Merges
are applied in rank order to all their places; a merge only changes the pairs
with its two neighbours, so only those are entered anew.
"""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from salescope.llm import wordscan
from salescope.llm.staging import map_texts

# How texts are split before merging; no merge crosses a piece.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
TABLE_ENTRIES = 1_000_000


class MergeReplay:
    """Encoder for a rank file: lines of a base64 token and its rank."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank)
                      for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merges = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = rank
        self.known: dict[str, str] = {}

    def replay(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of every word."""
        merged = self.merges.get
        token: list[int] = []
        starts = []
        for word in words:
            starts.append(len(token))
            token.extend([self.ranks[word]] if word in self.ranks
                         else [self.ranks[word[i:i + 1]] for i in range(len(word))])
            token.append(-1)
        after = list(range(1, len(token) + 1))
        before = list(range(-1, len(token) - 1))
        places = defaultdict(list)
        for i, pair in enumerate(zip(token, token[1:])):
            rank = merged(pair)
            if rank is not None:
                places[rank].append(i)
        queue = list(places)
        heapify(queue)
        while queue:
            rank = heappop(queue)
            waiting = sorted(places.pop(rank, ()))
            for done, i in enumerate(waiting, 1):
                j = after[i]
                if token[i] < 0 or merged((token[i], token[j])) != rank:
                    continue
                token[i], token[j] = rank, -2
                after[i] = after[j]
                before[after[j]] = i
                lower = False
                for left in (before[i], i):
                    if left >= 0:
                        found = merged((token[left], token[after[left]]))
                        if found is not None:
                            if found not in places:
                                heappush(queue, found)
                            places[found].append(left)
                            lower |= found < rank
                if lower:
                    # The new pair comes first in its word, before other places.
                    places[rank].extend(waiting[done:])
                    heappush(queue, rank)
                    break
        ends = [*starts[1:], len(token)]
        return [[t for t in token[a:b] if t >= 0] for a, b in zip(starts, ends)]

    def encode(self, texts: list[str]) -> Iterator[str]:
        """Each text's token ids in decimal, joined by one space."""
        pieces = [self.split(text) for text in texts]
        new = set().union(*pieces) - self.known.keys()
        if len(self.known) + len(new) > TABLE_ENTRIES:
            self.known = {}
            new = set().union(*pieces)
        new = list(new)
        self.known.update(zip(new, (
            " ".join(map(str, ids)) for ids in self.replay([w.encode() for w in new]))))
        for words in pieces:
            yield " ".join(map(self.known.__getitem__, words))

    def decode(self, ids: str) -> bytes:
        """The bytes that decimal token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, map(int, ids.split())))


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> MergeReplay:
    return MergeReplay(rank_file)


def encode_documents(docs: DataFrame, rank_file: str, keep_ids: bool = False) -> DataFrame:
    """Encode every text with the byte-level BPE ranks in ``rank_file`` and
    decode the ids again.

    The file is read by the session and sent to the tasks.  Returns one row for
    each input row: doc_id as it is, n_tokens, ids_sha256 (of the decimal ids
    joined by one space) and decoded_sha256 (of the decoded bytes); with
    ``keep_ids`` also token_ids.  A null text counts as empty and has no tokens.
    """
    with open(rank_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for block in wordscan.blocks(batches):
            texts = [text or "" for text in block.column("text").to_pylist()]
            rows = [(ids.count(" ") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                     hashlib.sha256(encoder.decode(ids)).hexdigest(),
                     *([list(map(int, ids.split()))] if keep_ids else []))
                    for ids in encoder.encode(texts)]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), *map(pa.array, zip(*rows), kinds)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"][
                    :5 if keep_ids else 4])

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = ", token_ids array<int>" if keep_ids else ""
    return map_texts(
        docs.select("doc_id", "text"), run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string{more}")
