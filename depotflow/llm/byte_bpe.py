"""Byte-level BPE encoding and decoding of whole texts.

Pieces that are tokens themselves are found by a minimal perfect hash: one
number per bucket of keys sends every token to a slot of its own, and the slot
holds the token's hash and id. All other pieces are merged pair by pair, lowest
rank first, with a heap over a linked list of their bytes.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.pretokens import encode_block, expand, read_ranks
from depotflow.llm.text_arrays import blocks, mix, span_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash(NamedTuple):
    """``shift`` per bucket, and the key hash and value of every slot."""

    shift: np.ndarray
    keys: np.ndarray
    values: np.ndarray


def _slots(hashes: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    moved = mix(hashes + shift.astype(np.uint64) * _STEP) % np.uint64(size)
    return np.where(shift < 0, -shift - 1, moved.astype(np.int64))


def perfect_hash(hashes: np.ndarray, values: np.ndarray) -> PerfectHash:
    """Place all (distinct) keys in as many slots: large buckets first, single keys into what is left."""
    size, n_buckets = len(hashes), len(hashes) // 4 + 1
    buckets = defaultdict(list)
    for k, bucket in enumerate((hashes % np.uint64(n_buckets)).tolist()):
        buckets[bucket].append(k)
    shift, slot_of, free = np.zeros(n_buckets, np.int64), np.zeros(size, np.int64), np.ones(size, bool)
    tries = np.arange(256)
    for bucket, keys in sorted(buckets.items(), key=lambda x: -len(x[1])):
        if len(keys) == 1:
            break
        first = 0
        while True:
            slots = np.sort(np.stack([_slots(np.full(256, hashes[k]), first + tries, size) for k in keys]), axis=0)
            good = free[slots].all(axis=0) & (slots[1:] != slots[:-1]).all(axis=0)
            if good.any():
                break
            first += 256
        shift[bucket] = first + int(good.argmax())
        slot_of[keys] = _slots(hashes[keys], np.full(len(keys), shift[bucket]), size)
        free[slot_of[keys]] = False
    singles = [(b, keys[0]) for b, keys in buckets.items() if len(keys) == 1]
    for (bucket, key), slot in zip(singles, np.flatnonzero(free).tolist()):
        shift[bucket], slot_of[key] = -slot - 1, slot
    keys, placed = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    keys[slot_of], placed[slot_of] = hashes, values
    return PerfectHash(shift, keys, placed)


def find(table: PerfectHash, hashes: np.ndarray) -> np.ndarray:
    """The value of each key, -1 for keys that are not in the table."""
    slots = _slots(hashes, table.shift[(hashes % np.uint64(len(table.shift))).astype(np.int64)], len(table.keys))
    return np.where(table.keys[slots] == hashes, table.values[slots], -1)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a piece: join the neighbours of lowest rank, leftmost first, until none can be joined."""
    n = len(piece)
    end = list(range(1, n + 1))  # of the part that starts here; 0 once it is joined to the one before
    before = list(range(-1, n))
    heap = [(rank, k, k + 2) for k in range(n - 1) if (rank := ranks.get(piece[k: k + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, stop = heapq.heappop(heap)
        middle = end[left]
        if not middle or middle >= stop or end[middle] != stop:
            continue
        end[left], end[middle], before[stop] = stop, 0, left
        if stop < n and (rank := ranks.get(piece[left: end[stop]])) is not None:
            heapq.heappush(heap, (rank, left, end[stop]))
        if left and (rank := ranks.get(piece[before[left]: stop])) is not None:
            heapq.heappush(heap, (rank, before[left], stop))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at: end[at]]])
        at = end[at]
    return ids


class Vocabulary(NamedTuple):
    """Ranks of all tokens, their perfect hash, and their bytes in a row by id."""

    ranks: dict[bytes, int]
    table: PerfectHash
    data: np.ndarray
    bounds: np.ndarray


def vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Prepare the lookups of a vocabulary whose ids run from 0 without gaps."""
    tokens = sorted(ranks, key=ranks.get)
    data = np.frombuffer(b"".join(tokens), np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in tokens])))
    return Vocabulary(ranks, perfect_hash(span_hashes(data, bounds[:-1], bounds[1:]), np.arange(len(tokens))), data, bounds)


def decode(ids: np.ndarray, words: Vocabulary) -> np.ndarray:
    """The bytes of all ids in a row."""
    return words.data[expand(words.bounds[ids], words.bounds[ids + 1] - words.bounds[ids])]


def _encode(batches: Iterator[pa.RecordBatch], shared, digest: bool) -> Iterator[pa.RecordBatch]:
    words: Vocabulary = shared.value
    names = np.array([str(k).encode() for k in range(len(words.ranks))], object)
    known: dict[int, bytes] = {}  # of this task only: the next one may use another vocabulary
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = encode_block(block, partial(merge_bytes, ranks=words.ranks), known, partial(find, words.table))
            ids = found.ids.astype(np.int64)
            rows = [batch.column(0).slice(block.first, block.last - block.first), pa.array(np.diff(found.bounds))]
            if digest:
                text = decode(ids, words).tobytes()
                sizes = np.concatenate(([0], np.cumsum(words.bounds[ids + 1] - words.bounds[ids])))[found.bounds].tolist()
                spans = list(zip(found.bounds.tolist(), found.bounds[1:].tolist()))
                rows += [pa.array([hashlib.sha256(b" ".join(names[ids[a:b]].tolist())).hexdigest() for a, b in spans], pa.string()),
                         pa.array([hashlib.sha256(text[a:b]).hexdigest() for a, b in zip(sizes, sizes[1:])], pa.string())]
                yield pa.RecordBatch.from_arrays(rows, names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])
            else:
                rows.append(pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(rows, names=["id", "n_tokens", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    words: Vocabulary = shared.value
    for batch in batches:
        texts = [decode(np.array(ids or [], np.int64), words).tobytes().decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Per input row its id, ``n_tokens`` and ``ids``; with ``digest`` hashes of the ids and of the decoded bytes instead.

    ``rank_file`` is a vocabulary file that the session's driver can open; it is sent to the
    tasks. Null and empty texts have no tokens. Special tokens are ordinary text. Equal texts get equal
    ids, repeated rows are returned as often as they occur, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary(read_ranks(rank_file)))
    schema = f"id {dict(texts.dtypes)['id']}, n_tokens long, " + (
        "ids_sha256 string, decoded_sha256 string" if digest else "ids array<int>")
    return texts.mapInArrow(partial(_encode, shared=shared, digest=digest), schema).withColumnRenamed("id", id_col)


def decode_ids(tokens: DataFrame, rank_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every row's ids; null or no ids give an empty text."""
    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary(read_ranks(rank_file)))
    return rows.mapInArrow(partial(_decode, shared=shared), f"id {dict(rows.dtypes)['id']}, text string").withColumnRenamed("id", id_col)
