"""Vectorised scanning of text columns: words, their hashes and shingles.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; hashing lower-cases A-Z only.  Everything here works
on Arrow string arrays inside a task, a bounded number of bytes at a time, so
memory follows the number of words and never the length of one text times a
constant for every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_PIECE = 1 << 19

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    if "up" not in _powers or len(_powers["up"]) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(n, _PIECE + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array end to end, and where each text
    begins (one more offset than texts).  A null text has no bytes."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_string()).fill_null("")
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text; a
    longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of stretches of about ``_PIECE`` bytes that end at a separator."""
    begin = 0
    while begin < len(data):
        end = begin + _PIECE
        while end < len(data):
            gap = np.flatnonzero(_SEPARATOR[data[end:end + _PIECE]])
            if len(gap):
                end += int(gap[0])
                break
            end += _PIECE
        end = min(end, len(data))
        yield begin, end
        begin = end


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of every text in order, and the bounds of
    each text's words in that array (one more than texts)."""
    data, offsets = text_bytes(column)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hashes, starts = [], []
    for begin, end in _pieces(data):
        part = data[begin:end]
        inside = ~_SEPARATOR[part]
        cut = first[begin:end + 1]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | cut[1:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | cut[1:-1]
        a, b = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        if not len(a):
            continue
        up, down = _power_tables(len(part) + 1)
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up[:len(part)], out=total[1:])
        hashes.append(mix((total[b] - total[a]) * down[a]))
        starts.append(a + begin)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words; entry i covers words
    i to i + width - 1, whatever text they belong to."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _BASE + hashes[i:i + n]
    return mix(total)
