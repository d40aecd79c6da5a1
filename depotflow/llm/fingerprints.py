"""Text fingerprints: bottom-k sketches of word shingles.

A fingerprint holds the ``k`` smallest hashes of a text's five-word shingles. Those of
two parts merge into that of the whole, and two fingerprints tell how alike their texts are, how
much of one the other contains, and how many different shingles there are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text_arrays import distinct, shingle_sets

SIZE = 128
SHINGLE_WORDS = 5
_RANGE = float(1 << 48)
PART_ROWS = 2000
MAX_PARTS = 10_000


def sketches(texts: list[str], k: int = SIZE) -> list[np.ndarray]:
    """The ``k`` smallest shingle hashes (48 bits, ascending) of every text; all of them if there are fewer."""
    return [s[:k] >> np.uint64(16) for rows in shingle_sets(pa.array(texts, pa.string()), SHINGLE_WORDS) for _, s in rows]


def to_text(sketch: np.ndarray) -> str:
    """A sketch as text, six bytes a hash."""
    return base64.b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    """The sketch that a fingerprint holds."""
    raw = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).copy().view(">u8").ravel().astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray, k: int = SIZE) -> np.ndarray:
    """The sketch of the union of two parts."""
    return distinct(np.concatenate((a, b)))[:k]


def distinct_count(sketch: np.ndarray, k: int = SIZE) -> float:
    """How many different shingles there are: exact below ``k``, else from how dense the smallest hashes lie."""
    return float(len(sketch)) if len(sketch) < k else (k - 1) / (float(sketch[k - 1]) + 1) * _RANGE


def resemblance(a: np.ndarray, b: np.ndarray, k: int = SIZE) -> float:
    """The estimated share of common shingles among all of two texts; 1 for two texts without words."""
    both = merge(a, b, k)
    if not len(both):
        return 1.0
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both))


def containment(a: np.ndarray, b: np.ndarray, k: int = SIZE) -> float:
    """The estimated share of the first text's shingles that the second has too."""
    size = distinct_count(a, k)
    return min(1.0, resemblance(a, b, k) * distinct_count(merge(a, b, k), k) / size) if size else 1.0


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [to_text(s[:SIZE] >> np.uint64(16)) for rows in shingle_sets(batch.column(1), SHINGLE_WORDS) for _, s in rows]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=["id", "fingerprint"])


def fingerprint_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) per input row. Null and empty texts have an empty fingerprint, equal texts equal ones."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_fingerprints, f"id {dict(texts.dtypes)['id']}, fingerprint string").withColumnRenamed("id", id_col)


def _deal(batches: Iterator[pa.RecordBatch], bounds: list[int], heads: dict[int, int] | None) -> Iterator[pa.RecordBatch]:
    """Give every row its part; with ``heads``, the first row of a part also ends the part before it."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        part = len(bounds) - np.searchsorted(bounds, ids, "right")
        if heads is None:
            yield pa.RecordBatch.from_arrays([pa.array(part), batch.column(0)], names=["part", "id"])
            continue
        first = {}
        for before, head in heads.items():
            first.setdefault(head, []).append(before)
        again = [(row, before) for row in np.flatnonzero(np.isin(ids, list(first))) for before in first[int(ids[row])]]
        rows = np.concatenate((np.arange(len(ids)), np.array([r for r, _ in again], np.int64)))
        parts = np.concatenate((part, np.array([p for _, p in again], np.int64)))
        chosen = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.arange(len(rows)) >= len(ids)), *chosen.columns],
                                         names=["part", "ends", "id", "text"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come part by part, largest id first; each is compared with the one after it."""
    held: tuple | None = None
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns)))
        kept = [(*row, sketch) for row, sketch in zip(rows, sketches([row[3] for row in rows]))]
        if held:
            kept.insert(0, held)
        held = kept[-1] if kept else held
        pairs = [(x, y) for x, y in zip(kept, kept[1:]) if not x[1] and x[0] == y[0]]
        if not pairs:
            continue
        texts = [x[3][: len(x[3]) - len(x[3]) // 2] + y[3][: len(x[3]) // 2] for x, y in pairs]
        new = sketches(texts)
        yield pa.RecordBatch.from_arrays([
            pa.array([x[2] for x, _ in pairs], pa.int64()), pa.array([len(x[3]) for x, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in texts], pa.string()),
            pa.array([to_text(x[4]) for x, _ in pairs], pa.string()), pa.array([to_text(s) for s in new], pa.string()),
            pa.array([resemblance(x[4], s) for (x, _), s in zip(pairs, new)], pa.float64()),
            pa.array([resemblance(x[4], y[4]) for x, y in pairs], pa.float64()),
        ], names=["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited form of it, and say how alike the fingerprints are.

    The edited text keeps the first half and goes on with as many characters, or all, of
    the next text by descending id; the text of the largest id follows the last. Rows are dealt to parts of neighbouring ids,
    and a part also gets the first row of the next one, so texts move once and no task sees more than its
    part. Ids are integers; rows of equal id are ordered by text and a null id comes last. Null texts are empty;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    lowest = -(1 << 63)
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(lowest)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = texts.select("id")
    parts = min(MAX_PARTS, ids.count() // PART_ROWS + 1)
    cuts = ids.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)], 10 * MAX_PARTS)).first()[0] if parts > 1 else []
    bounds = sorted(set(cuts or []))
    heads = ids.mapInArrow(partial(_deal, bounds=bounds, heads=None), "part long, id long").groupBy("part").agg(F.max("id").alias("id"))
    heads = sorted((r.part, r.id) for r in heads.collect())  # one row a part
    following = {part: heads[(k + 1) % len(heads)][1] for k, (part, _) in enumerate(heads)}
    dealt = texts.mapInArrow(partial(_deal, bounds=bounds, heads=following), "part long, ends boolean, id long, text string")
    dealt = dealt.repartition(max(1, len(heads)), "part").sortWithinPartitions("part", "ends", F.desc("id"), "text")
    found = dealt.mapInArrow(_edited, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                      "near_edited double, near_next double")
    return found.withColumn("id", F.when(F.col("id") != lowest, F.col("id"))).withColumnRenamed("id", id_col)
