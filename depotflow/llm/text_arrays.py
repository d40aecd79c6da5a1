"""Words and shingles of whole Arrow batches of texts, as numpy arrays.

Functions that Spark calls with Arrow batches use this module to look at
every word of every text without a Python loop over words. Texts are handled
in blocks of whole documents (a text longer than a block is a block of its
own), so memory follows the block size and the longest text, not the table.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. Words and shingles are identified by 64-bit hashes;
two different words of one comparison share a hash with a probability of
about 5e-20.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
                   0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Block(NamedTuple):
    """Consecutive texts of a batch: rows ``first`` to ``last`` (exclusive), their UTF-8 bytes and text bounds."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """All words of a block: byte ranges, hashes, and for each text the range of its words (``bounds``)."""

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, block_texts: int = 1000) -> Iterator[Block]:
    """Split a text column (nulls count as empty) into blocks of whole texts, of at most ``block_texts`` each."""
    for begin in range(0, len(column), block_texts):
        part = pc.fill_null(column.slice(begin, block_texts), "").cast(pa.large_string())
        n = len(part)
        offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset: part.offset + n + 1]
        raw = part.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        first = 0
        while first < n:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
            yield Block(begin + first, begin + last, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
            first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every span, from one running sum over the block."""
    power, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def words(block: Block, lower: bool) -> Words:
    """Find and hash every word; ``lower`` folds A-Z first."""
    data = _LOWER[block.data] if lower else block.data
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[block.bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    return Words(start, end, span_hashes(data, start, end), np.searchsorted(start, block.bounds))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; of the whole sequence when it is shorter; none without words."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    out = np.full(n - width + 1, width, np.uint64)
    for k in range(width):
        out += hashes[k: n - width + 1 + k] * _SALTS[k]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_sets(column: pa.Array, size: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """For each row its number and the sorted distinct hashes of its lower-cased ``size``-word shingles, by block."""
    for block in blocks(column):
        found = words(block, lower=True)
        yield [(block.first + k, distinct(shingles(found.hashes[found.bounds[k]: found.bounds[k + 1]], size)))
               for k in range(block.last - block.first)]
