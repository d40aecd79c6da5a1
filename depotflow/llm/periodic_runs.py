"""Find and collapse stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, at least three periods and ``MIN_WORDS`` words long, that no neighbouring word extends.
Runs are looked for at doubling scales. At scale s every s-th word starts a
block, and a block that lies in a run with a period of s to 2s words occurs again that
many words later. Whether it does is asked for all those distances at once: the squared
differences between a block and what follows it are summed by a
number-theoretic transform (a convolution in exact integer arithmetic), and a sum of zero
marks an occurrence. Its distance then seeds an extension to both sides, word by word.

Texts are laid end to end, parted by words that occur only once, so many short
texts share one transform. Work grows with the number of words times the
logarithm of the longest text; memory with the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text_arrays import Words, blocks, mix, words

#: A run has at least this many words and this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: A prime with roots of unity of every order used here, and one of its generators. Words become numbers modulo it; different
#: words that share a number, or sums that are a multiple of it, only cost an extension that fails.
PRIME, GENERATOR = 786433, 10
#: Blocks are as long as their scale, up to this many words. Longer scales look for their first words only.
WIDEST = 64
ROWS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _reduced(x: np.ndarray) -> np.ndarray:
    """The same numbers modulo the prime, between minus and plus half of it."""
    return x - PRIME * np.rint(x * (1.0 / PRIME))


@lru_cache
def _transforms(width: int) -> tuple[np.ndarray, np.ndarray]:
    """The transform of ``width`` numbers to twice as many, and from there back to the first ``width`` sums."""
    size = 2 * width
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, k, PRIME) for k in range(size)])
    k = np.arange(size)
    back = powers[np.outer(k, -k[:width]) % size] * pow(size, -1, PRIME) % PRIME
    return _reduced(powers[np.outer(k[:width], k) % size].astype(float)), _reduced(back.astype(float))


class _Spectra:
    """Transforms of all blocks of ``width`` words, and of what starts at each block and is twice as long."""

    def __init__(self, numbers: np.ndarray, width: int):
        self.width = width
        padded = np.zeros((len(numbers) // width + 3) * width)
        padded[: len(numbers)] = numbers
        there, self.back = _transforms(width)
        found = _reduced(padded.reshape(-1, width) @ there).astype(np.float32)
        self.block = found[:, -np.arange(2 * width) % (2 * width)]
        found[:-1, ::2] += found[1:, ::2]
        found[:-1, 1::2] -= found[1:, 1::2]
        self.window = found
        squares = np.concatenate(([0], np.cumsum((padded * padded).astype(np.int64))))
        self.squares = (squares[width:] - squares[:-width]).astype(float)

    def occurrences(self, block: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, distance) wherever a block's words occur in the window it is paired with."""
        positions, distances = [], []
        for at in range(0, len(block), ROWS):
            b, w = block[at: at + ROWS], window[at: at + ROWS]
            products = _reduced(np.multiply(self.block[b], self.window[w], dtype=float)) @ self.back
            starts = (w * self.width)[:, None] + np.arange(self.width)
            row, shift = np.nonzero(_reduced(self.squares[b * self.width][:, None] + self.squares[starts] - 2 * products) == 0)
            positions.append(b[row] * self.width)
            distances.append((w - b)[row] * self.width + shift)
        return np.concatenate(positions), np.concatenate(distances)


def _same_words(sums: np.ndarray, powers: np.ndarray, at: np.ndarray, distance: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words from ``at`` on (``way`` 1) or before it (-1) equal those ``distance`` later; too many only if hashes collide."""
    length = np.zeros(len(at), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step >> 1:
        longer = length + step
        fits = np.flatnonzero(longer <= room)
        a = at[fits] if way > 0 else at[fits] - longer[fits]
        b, d = a + longer[fits], distance[fits]
        same = (sums[b] - sums[a]) * powers[d] == sums[b + d] - sums[a + d]
        length[fits[same]] += step
    return length


def _needed(period):
    return np.maximum(MIN_WORDS, MIN_PERIODS * period)


def find_runs(found: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a block of texts: (text, start, length, period), by text, start and period."""
    lengths = np.diff(found.bounds)
    texts = np.arange(len(lengths))
    first = found.bounds[:-1] + texts
    last = first + lengths
    hashes = mix(np.arange(found.bounds[-1] + len(texts), dtype=np.uint64) + _STEP)  # what stays of these parts the texts
    hashes[np.arange(found.bounds[-1]) + np.repeat(texts, lengths)] = found.hashes
    longest = int(lengths.max(initial=0))
    runs = np.zeros((0, 3), np.int64)
    if longest < MIN_WORDS:
        return (runs[:, 0],) * 4

    numbers = _reduced((hashes % np.uint64(PRIME)).astype(float))
    powers = np.full(len(hashes) + 1, _STEP)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])))
    scale, spectra, known = 8, None, set()
    while scale == 8 or MIN_PERIODS * scale <= longest:
        width = min(scale, WIDEST)
        if spectra is None or spectra.width != width:
            spectra = _Spectra(numbers, width)
        # Every block with each window that starts up to two scales later, as far as its text can hold such a run.
        start = np.arange(0, len(hashes), scale)
        text = np.searchsorted(last, start)
        steps = np.arange(0 if scale == 8 else scale // width, 2 * scale // width) * width
        room = np.where(lengths[text] >= MIN_WORDS, np.minimum(last[text] - start - width, lengths[text] // MIN_PERIODS), -1)
        row, step = np.nonzero(steps <= room[:, None])
        if len(row):
            block = start[row] // width
            at, distance = spectra.occurrences(block, block + steps[step] // width)
            # Known runs have shorter periods. A longer one cannot repeat twice inside them.
            reach = np.zeros(len(hashes), np.int64)
            np.maximum.at(reach, runs[:, 0], runs[:, 1])
            new = (distance > 0) & (at + distance + width <= len(hashes)) & (at + 2 * distance > np.maximum.accumulate(reach)[at])
            runs = np.concatenate((runs, _extended(hashes, sums, powers, at[new], distance[new], known)))
        scale *= 2

    start, end, period = runs.T
    text = np.searchsorted(last, start)
    order = np.lexsort((period, start))
    return text[order], (start - first[text])[order], (end - start)[order], period[order]


def _extended(hashes, sums, powers, at, distance, known: set) -> np.ndarray:
    """Runs (start, end, period) around the seeds that are not ``known`` yet.

    A stretch that was found before, with a smaller period, has this one as its multiple.
    """
    right = _same_words(sums, powers, at, distance, len(hashes) - at - distance, 1)
    left = _same_words(sums, powers, at, distance, at, -1)
    seeds = np.column_stack((at - left, at + right + distance, distance, at))[left + right + distance >= _needed(distance)]
    runs = []
    for start, end, period, seed in seeds[np.lexsort(seeds.T[2::-1])].tolist():
        if (start, end) in known:
            continue
        differs = np.flatnonzero(hashes[start: end - period] != hashes[start + period: end]) + start
        if len(differs):  # two hashes of different stretches were equal
            k = np.searchsorted(differs, seed)
            start = differs[k - 1] + 1 if k else start
            end = differs[k] + period if k < len(differs) else end
        if end - start >= _needed(period) and (start, end) not in known:
            known.add((start, end))
            runs.append((start, end, period))
    return np.array(runs, np.int64).reshape(-1, 3)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = words(block, lower=False)
            text, start, length, period = find_runs(found)
            n_texts = block.last - block.first

            edges = np.zeros(len(found.start) + 1, np.int64)
            np.add.at(edges, found.bounds[text] + start + period, 1)
            np.add.at(edges, found.bounds[text] + start + length, -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            inside = np.zeros(len(block.data) + 1, np.int8)
            inside[found.start[kept]] += 1
            inside[found.end[kept]] -= 1
            keep = np.cumsum(inside[:-1], dtype=np.int8) > 0
            owner = np.searchsorted(found.bounds, kept, "right") - 1
            spaces = found.start[kept[1:][owner[1:] == owner[:-1]]] - 1  # one space before each word but a text's first
            data = block.data.copy()
            data[spaces] = 32
            keep[spaces] = True
            ends = np.concatenate(([0], np.cumsum(keep)))[block.bounds].astype(np.int32)

            runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, n_texts),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)), pa.int32()), runs),
                pa.StringArray.from_buffers(n_texts, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[keep].tobytes()))],
                names=["id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, ``runs`` (start, length, period; words count from 0) and the text without their repetitions.

    ``collapsed`` keeps the first period of every run and joins the kept words with one space. Runs are in order of
    start and period. Null, empty and wordless texts have no runs and collapse to the empty text.
    Texts of any length are read whole, by one task each. Repeated rows are returned as often as they
    occur, an empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    found = texts.mapInArrow(_collapse, f"id {kind}, runs array<struct<start long, length long, period long>>, collapsed string")
    return found.select(F.col("id").alias(id_col), "runs", "collapsed")
