"""Split whole texts into the pre-tokens of byte-level BPE, as numpy arrays.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
matched again and again; here they come from comparing the kinds of neighbouring characters.
Each different piece of a block is then encoded once.
"""

from __future__ import annotations

import base64
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import regex

from depotflow.llm.text_arrays import Block, span_hashes

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_QUOTE = 39
KEPT_PIECES = 1_000_000


class Encoded(NamedTuple):
    """Token ids of all texts of a block in a row, and each text's range (``bounds``)."""

    ids: np.ndarray
    bounds: np.ndarray


@cache
def _kinds() -> np.ndarray:
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            first, last = ord(found[0][0]), ord(found[0][-1])
            kinds[first: last + 1] = kind
    return kinds


def piece_bounds(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(byte offsets where the pieces of a block start, with its end; each text's range of pieces)."""
    data = block.data
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(block.bounds), np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds()[codes]
    n = len(codes)
    text_starts = np.searchsorted(at, block.bounds[:-1][block.bounds[:-1] < len(data)])
    new_text = np.zeros(n + 1, bool)
    new_text[text_starts] = True
    new_text[n] = True

    start = new_text[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # The last space of a run belongs to what follows: joined to it if it is a plain space, else a piece of its own.
    space = kind == _SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:] & ~new_text[1:n])
    start[last] = True
    joined = last[codes[last] == 32]
    start[joined + 1] = False
    # Contractions: a quote that starts a piece, with the small letters after it.
    quote = np.flatnonzero(start[:-1] & (codes[:-1] == _QUOTE) & (kind[1:] == _LETTER) & ~new_text[1:n])
    if len(quote):
        after = codes[quote + 1]
        second = np.where((quote + 2 < n) & ~new_text[np.minimum(quote + 2, n)], codes[np.minimum(quote + 2, n - 1)], 0)
        length = np.where(np.isin(after, [ord(c) for c in "stmd"]), 2, 0)
        for a, b in ("re", "ve", "ll"):
            length[(after == ord(a)) & (second == ord(b))] = 3
        quote, length = quote[length > 0], length[length > 0]
        start[quote + 1] = False
        rest = quote + length
        rest = rest[rest < n]
        start[rest] = True
    pieces = np.flatnonzero(start)
    offsets = np.append(at[pieces], len(data))
    return offsets, np.searchsorted(offsets[:-1], block.bounds)


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of all elements of the given ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def encode_block(block: Block, encode: Callable[[bytes], list[int]], known: dict[int, bytes],
                 whole: Callable[[np.ndarray], np.ndarray] | None = None) -> Encoded:
    """Encode every text of a block, each different piece once.

    ``whole`` finds the ids of pieces that are tokens by themselves (-1 otherwise);
    ``encode`` does the others. ``known`` keeps what was encoded before, for up to a million pieces.
    """
    offsets, bounds = piece_bounds(block)
    hashes, first, which = np.unique(span_hashes(block.data, offsets[:-1], offsets[1:]), return_index=True, return_inverse=True)
    tokens = whole(hashes) if whole else np.full(len(hashes), -1)
    missing = np.flatnonzero(tokens < 0)
    raw = block.data.tobytes()
    found = []
    begin, end = offsets[first[missing]].tolist(), offsets[first[missing] + 1].tolist()
    for key, a, b in zip(hashes[missing].tolist(), begin, end):
        ids = known.get(key)
        if ids is None:
            if len(known) >= KEPT_PIECES:
                known.clear()
            ids = known[key] = np.array(encode(raw[a:b]), np.uint32).tobytes()
        found.append(ids)
    lengths = np.ones(len(hashes), np.int64)
    lengths[missing] = [len(x) >> 2 for x in found]
    starts = np.arange(len(hashes))
    sizes = lengths[missing]
    starts[missing] = len(hashes) + np.cumsum(sizes) - sizes
    store = np.concatenate((tokens.astype(np.uint32), np.frombuffer(b"".join(found), np.uint32)))
    ids = store[expand(starts[which], lengths[which])]
    return Encoded(ids, np.concatenate(([0], np.cumsum(lengths[which])))[bounds])


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its number on each line; the size of a vocabulary."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
