"""A text quality classifier that weighs passages: attention-based multiple-instance learning.

A text is a bag of passages. Every passage is encoded, a gated attention layer
says how much it matters, and the weighted sum of the encodings is scored. Only
whole texts carry labels; which passages decide is learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.quality_rules import char_flags, repeated
from depotflow.llm.text_arrays import Block, blocks, mix, words
from depotflow.session import limit_batches

PASSAGE_WORDS = 100
_CLASSES = [char_flags("|"), char_flags("#$%&*<>"), char_flags("!?"), char_flags(".,;:"), char_flags("0123456789"),
            char_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), np.arange(256) >= 128, char_flags("_=/\\{}[]@")]
N_FEATURES = len(_CLASSES) + 4


class Model(NamedTuple):
    """Feature scaling, the passage encoder, the two attention gates with their weights, and the final layer."""

    mean: np.ndarray
    spread: np.ndarray
    encode: np.ndarray
    value: np.ndarray
    gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """(features of all passages of a block, the range of passages of each text); a text without words has one, of zeros."""
    found = words(block, lower=False)
    n_words = np.diff(found.bounds)
    per_text = np.maximum(-(-n_words // PASSAGE_WORDS), 1)
    bounds = np.concatenate(([0], np.cumsum(per_text)))
    text = np.repeat(np.arange(len(n_words)), per_text)
    first = found.bounds[text] + (np.arange(bounds[-1]) - bounds[text]) * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, found.bounds[text + 1])
    n = np.maximum(last - first, 1)
    sizes = np.concatenate(([0], np.cumsum(found.end - found.start)))
    n_bytes = np.maximum(sizes[last] - sizes[first], 1)
    features = np.zeros((len(text), N_FEATURES), np.float32)
    for k, flags in enumerate(_CLASSES):
        sums = np.concatenate(([0], np.cumsum(flags[block.data])))
        in_words = np.concatenate(([0], np.cumsum(sums[found.end] - sums[found.start])))
        features[:, k] = (in_words[last] - in_words[first]) / n_bytes
    h, owner = found.hashes, np.repeat(np.arange(len(n_words)), n_words)
    again, copies = np.zeros(len(h) + 1, np.int64), np.zeros(len(h) + 1, np.int64)
    if len(h) > 2:
        again[2:] = np.cumsum((h[1:] == h[:-1]) & (owner[1:] == owner[:-1]))
        copies[3:] = np.cumsum(repeated(mix(mix(mix(h[:-2] + owner[:-2].astype(np.uint64)) + h[1:-1]) + h[2:])))
    features[:, -4] = (again[last] - again[first]) / n
    features[:, -3] = (copies[last] - copies[first]) / n
    features[:, -2] = np.log1p(n_bytes / n)
    features[:, -1] = np.log1p(last - first)
    return features, bounds


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its key and the features of its passages."""
    for batch in batches:
        for block in blocks(batch.column(1)):
            features, bounds = passages(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.last - block.first),
                 pa.array([features[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["id", "bag"])


def _forward(m: Model, features: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
    x = np.column_stack(((features - m.mean) / m.spread, np.ones(len(features))))
    h = np.tanh(x @ m.encode)
    a, g = np.tanh(h @ m.value), 1 / (1 + np.exp(-h @ m.gate))
    raw = (a * g) @ m.attend
    raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    weight = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
    z = np.add.reduceat(weight[:, None] * h, starts)
    return x, h, a, g, weight, z, 1 / (1 + np.exp(-(z @ m.score[:-1] + m.score[-1])))


def fit(bags: list[np.ndarray], labels: np.ndarray, width: int = 16, steps: int = 400, seed: int = 7) -> Model:
    """Train on whole bags by Adam."""
    features = np.concatenate(bags)
    sizes = np.array([len(b) for b in bags])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    random = np.random.default_rng(seed)
    m = Model(features.mean(0), features.std(0) + 1e-3, random.normal(0, 0.3, (N_FEATURES + 1, width)),
              random.normal(0, 0.3, (width, 8)), random.normal(0, 0.3, (width, 8)), random.normal(0, 0.3, 8),
              random.normal(0, 0.3, width + 1))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in m[2:]]
    for step in range(1, steps + 1):
        x, h, a, g, weight, z, p = _forward(m, features, starts, sizes)
        d = (p - labels) / len(labels)
        dz = np.repeat(d[:, None] * m.score[:-1], sizes, axis=0)
        dw = (h * dz).sum(1)
        ds = weight * (dw - np.repeat(np.add.reduceat(weight * dw, starts), sizes))
        da, dg = ds[:, None] * m.attend * g * (1 - a * a), ds[:, None] * m.attend * a * g * (1 - g)
        dh = (weight[:, None] * dz + da @ m.value.T + dg @ m.gate.T) * (1 - h * h)
        slopes = [x.T @ dh, h.T @ da, h.T @ dg, (a * g).T @ ds, np.append(z.T @ d, d.sum())]
        new = []
        for param, slope, (first, second) in zip(m[2:], slopes, moments):
            slope = slope + 1e-5 * param
            first += 0.1 * (slope - first)
            second += 0.01 * (slope * slope - second)
            new.append(param - 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8))
        m = Model(m.mean, m.spread, *new)
    return m


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    m = model.value
    for batch in batches:
        for block in blocks(batch.column(1)):
            features, bounds = passages(block)
            score = _forward(m, features, bounds[:-1], np.diff(bounds))[-1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, block.last - block.first), pa.array(score)], names=["id", "score"])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample: int = 6000) -> Model | None:
    """Learn from about ``sample`` labelled texts, chosen by a hash of their id.

    Rows without an id or a label are skipped; an id with several labels counts with the lowest. None without any labelled text.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().groupBy("id").agg(F.min("label").alias("label"))
    n = known.count()
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < sample / max(n, sample) * (1 << 30)
    known = known.where(chosen)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(chosen)
    bags = texts.join(known, "id", "left_semi").mapInArrow(_bags, f"id {dict(texts.dtypes)['id']}, bag binary")
    rows = bags.join(known, "id").orderBy("id", "bag").collect()
    if not rows:
        return None
    return fit([np.frombuffer(r.bag, np.float32).reshape(-1, N_FEATURES) for r in rows],
               np.array([float(r.label > 0) for r in rows]))


def quality_scores(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per input row: the probability of a good text, from its whole text.

    Null and empty texts are one passage without words and get that passage's
    score. Without a model every score is 0.5. Equal texts get equal scores, repeated rows are returned
    as often as they occur, an empty table gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return texts.select(F.col("id").alias(id_col), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(partial(_score, model=shared), f"id {dict(texts.dtypes)['id']}, score double").withColumnRenamed("id", id_col)


def _good(batches: Iterator[pa.RecordBatch], model, text: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(text)):
            features, bounds = passages(block)
            keep = _forward(model.value, features, bounds[:-1], np.diff(bounds))[-1] >= least
            yield batch.slice(block.first, block.last - block.first).filter(pa.array(keep))


def keep_good_texts(docs: DataFrame, model: Model | None, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns; all rows without a model."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_good, model=shared, text=docs.columns.index(text_col), least=least), docs.schema)
