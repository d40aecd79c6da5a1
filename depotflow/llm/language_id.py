"""Language identification with one character language model per language.

Each model is an interpolated Kneser-Ney model of four characters. All of them
share sorted arrays of n-gram hashes with one column of log probabilities per
language. A text gets the language with the lowest cross-entropy per character;
where even that is far above what the language's own texts show, it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text_arrays import blocks, mix
from depotflow.session import limit_batches

ORDER = 4
UNKNOWN = "und"
_SPACE = 32


class Level(NamedTuple):
    """One n-gram length: sorted hashes with log probabilities, and sorted contexts with log backoff weights."""

    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray


class Model(NamedTuple):
    """Languages, levels from one character up, log probability of a new character, and limits of cross-entropy."""

    languages: list[str]
    levels: list[Level]
    new_char: float
    limits: np.ndarray


@cache
def _folded() -> np.ndarray:
    """The small letter of every letter, and a space for all else."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            table[code] = ord(char.lower()[0])
    return table


def _letters(block) -> tuple[np.ndarray, np.ndarray]:
    """The folded characters of all texts, runs of other characters as one space, three spaces before each text."""
    codes = np.frombuffer(block.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    chars = np.zeros(len(block.data) + 1, np.int64)
    np.cumsum((block.data & 0xC0) != 0x80, out=chars[1:])
    bounds = chars[block.bounds]
    codes = _folded()[codes]
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != _SPACE) | (codes[:-1] != _SPACE)
    keep[bounds[:-1][bounds[:-1] < len(codes)]] = True
    kept = np.concatenate(([0], np.cumsum(keep)))[bounds]
    pad = ORDER - 1
    out = np.full(kept[-1] + pad * (len(bounds) - 1), _SPACE, np.uint64)
    shift = np.repeat(np.arange(1, len(bounds)) * pad, np.diff(kept))
    out[np.arange(kept[-1]) + shift] = codes[keep]
    return out, kept + pad * np.arange(len(bounds))


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    out = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        out = (out + column.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted four-character n-grams of each language in a batch."""
    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for language in sorted(set(languages)):
            for block in blocks(batch.column(0).filter(pa.array(languages == language))):
                codes, bounds = _letters(block)
                at = np.arange(len(codes))
                owner_start = np.repeat(bounds[:-1], np.diff(bounds))
                at = at[at >= owner_start + ORDER - 1]
                packed = np.stack([codes[at - k] for k in range(ORDER - 1, -1, -1)]).astype(np.uint32)
                grams, counts = np.unique(np.ascontiguousarray(packed.T).view("V16").ravel(), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array([g.tobytes() for g in grams], pa.binary()),
                     pa.array(counts.astype(np.int64))], names=["lang", "gram", "n"])


def _fit(rows: list) -> Model:
    """Kneser-Ney models from the counted n-grams (lang, gram, n); the counts are bounded by the sample."""
    import pandas as pd  # only here, so that tasks that predict do not load it

    counts = pd.DataFrame(rows, columns=["lang", "gram", "n"])
    languages = sorted(counts["lang"].unique())
    chars = np.frombuffer(b"".join(counts["gram"]), np.uint32).reshape(-1, ORDER)
    names = [f"c{k}" for k in range(ORDER)]
    top = pd.DataFrame(chars, columns=names)
    top["lang"], top["n"] = counts["lang"].map(languages.index).to_numpy(), counts["n"].to_numpy()
    tables = {ORDER: top}
    for size in range(ORDER - 1, 0, -1):  # shorter n-grams count the distinct characters before them
        tables[size] = tables[size + 1].groupby(["lang", *names[ORDER - size:]]).size().rename("n").reset_index()
    alphabet = tables[1]["c3"].nunique() + 1
    levels: list[Level] = []
    lower = None
    for size in range(1, ORDER + 1):
        table, columns = tables[size], names[ORDER - size:]
        ones, twos = ((table["n"] == k).groupby(table["lang"]).sum() for k in (1, 2))
        discount = table["lang"].map((ones + 1) / (ones + 2 * twos + 2)).to_numpy()
        context = ["lang", *columns[:-1]]
        by = table.assign(d=discount).groupby(context)
        totals, kinds = by["n"].transform("sum").to_numpy(), by["d"].transform("sum").to_numpy()
        grams = table[columns].drop_duplicates().reset_index(drop=True)
        row = table[columns].merge(grams.assign(row=np.arange(len(grams))), on=columns, how="left")["row"].to_numpy()
        own = np.zeros((len(grams), len(languages)))
        own[row, table["lang"]] = np.maximum(table["n"] - discount, 0) / totals
        contexts = table[columns[:-1]].drop_duplicates().reset_index(drop=True) if size > 1 else pd.DataFrame(index=[0])
        weights = np.ones((len(contexts), len(languages)))
        if size > 1:
            where = table[columns[:-1]].merge(contexts.assign(row=np.arange(len(contexts))), on=columns[:-1], how="left")["row"].to_numpy()
            weights[where, table["lang"]] = kinds / totals
            at = grams[columns[:-1]].merge(contexts.assign(row=np.arange(len(contexts))), on=columns[:-1], how="left")["row"].to_numpy()
            below = grams[columns[1:]].merge(lower[0].assign(row=np.arange(len(lower[0]))), on=columns[1:], how="left")["row"].to_numpy()
            probability = own + weights[at] * lower[1][below]
            keys = _hash([contexts[c].to_numpy() for c in columns[:-1]])
        else:
            share = np.zeros(len(languages))
            share[table["lang"]] = kinds / totals
            weights[0] = share
            probability = own + share / alphabet
            keys = np.zeros(1, np.uint64)
        lower = grams, probability
        hashes = _hash([grams[c].to_numpy() for c in columns])
        order, order_c = np.argsort(hashes), np.argsort(keys)
        levels.append(Level(hashes[order], np.log(probability[order]).astype(np.float32), keys[order_c],
                            np.log(weights[order_c]).astype(np.float32)))
    return Model(languages, levels, -float(np.log(alphabet)), np.full(len(languages), np.inf))


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _log_probabilities(model: Model, grams: list[np.ndarray], size: int) -> np.ndarray:
    """Log probability, per language, of each n-gram's last character after the others; misses back off."""
    level = model.levels[size - 1]
    at, known = _find(level.grams, _hash(grams))
    out = level.logs[at]
    missing = np.flatnonzero(~known)
    if len(missing):
        rest = [g[missing] for g in grams]
        if size == 1:
            out[missing] = level.weights[0] + np.float32(model.new_char)
        else:
            context, seen = _find(level.contexts, _hash(rest[:-1]))
            out[missing] = np.where(seen[:, None], level.weights[context], 0) + _log_probabilities(model, rest[1:], size - 1)
    return out


def _entropies(column: pa.Array, model: Model) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row, letters per text, cross-entropy per text and language) of each block."""
    for block in blocks(column):
        codes, bounds = _letters(block)
        at = np.arange(len(codes))
        at = at[at >= np.repeat(bounds[:-1], np.diff(bounds)) + ORDER - 1]
        ends = np.searchsorted(at, bounds)
        # Each different n-gram of the block is looked up once.
        keys = _hash([codes[at - k] for k in range(ORDER - 1, -1, -1)])
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        logs = _log_probabilities(model, [codes[at[first] - k] for k in range(ORDER - 1, -1, -1)], ORDER)
        n = np.diff(ends)
        entropy = np.empty((len(n), len(model.languages)))
        for k in range(len(model.languages)):
            sums = np.concatenate(([0.0], np.cumsum(logs[which, k], dtype=np.float64)))
            entropy[:, k] = -np.diff(sums[ends]) / np.maximum(n, 1)
        letters = np.concatenate(([0], np.cumsum(codes[at] != _SPACE)))
        yield block.first, block.last, np.diff(letters[ends]), entropy


def _predict(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        for first, last, letters, entropy in _entropies(batch.column(1), model):
            best = entropy.argmin(axis=1)
            least = entropy.min(axis=1)
            share = 1 / np.exp(-20 * (entropy - least[:, None])).sum(axis=1)
            accepted = (letters > 0) & (least <= model.limits[best])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(names[np.where(letters > 0, best, -1)], pa.string()),
                 pa.array(np.where(letters > 0, share, 0.0)), pa.array(np.where(letters > 0, least, np.nan)), pa.array(accepted)],
                names=["id", "lang_pred", "score", "entropy", "accepted"])


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         texts_per_language: int = 1500, slack: float = 1.25) -> Model | None:
    """Learn one model per language from about ``texts_per_language`` whole texts of each (by a hash of the text).

    A text is later rejected when its cross-entropy exceeds ``slack`` times the
    highest of the sampled texts of its language. Null texts and languages are skipped; None without any labelled text.
    """
    spark = labelled.sparkSession
    limit_batches(spark)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    totals = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return None
    share = F.coalesce(*(F.when(F.col("lang") == k, F.lit(texts_per_language / n)) for k, n in totals.items()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))
    sample = sample if min(totals.values()) > texts_per_language // 10 else rows.where(
        (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)) | (share > 10))
    counts = (sample.mapInArrow(_gram_counts, "lang string, gram binary, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rows = counts.collect()
    if not rows:
        return None
    model = _fit(rows)
    shared = spark.sparkContext.broadcast(model)
    scored = (sample.select("lang", "text").mapInArrow(
        partial(_predict, model=shared), "id string, lang_pred string, score double, entropy double, accepted boolean")
        .where("id = lang_pred").groupBy("id").agg(F.max("entropy").alias("most")).collect())
    most = {r.id: r.most for r in scored}
    return model._replace(limits=np.array([slack * most.get(x, np.inf) for x in model.languages]))


def predict_language(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: ``lang_pred``, ``score`` (0 to 1), cross-entropy per character and whether it is ``accepted``.

    Texts that are null or have no letter are ``und`` with score 0 and not
    accepted; so are all texts when ``model`` is None. Equal texts get equal results; of tied languages the first
    by name wins. Repeated rows are returned as often as they occur; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if model is None:
        return texts.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.lit(None).cast("double").alias("entropy"), F.lit(False).alias("accepted"))
    schema = f"id {dict(texts.dtypes)['id']}, lang_pred string, score double, entropy double, accepted boolean"
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(partial(_predict, model=shared), schema).withColumnRenamed("id", id_col)


def _known_language(batches: Iterator[pa.RecordBatch], model, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, letters, entropy in _entropies(batch.column(text), model.value):
            keep = (letters > 0) & (entropy.min(axis=1) <= model.value.limits[entropy.argmin(axis=1)])
            yield batch.slice(first, last - first).filter(pa.array(keep))


def keep_known_languages(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """The rows whose language is accepted, with all their columns; all rows without a model."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_known_language, model=shared, text=docs.columns.index(text_col)), docs.schema)


def fold_of(id_col: str, folds: int) -> Column:
    """A stable fold number of an id: the CRC-32 of its decimal text, modulo ``folds``."""
    return F.crc32(F.encode(F.col(id_col).cast("string"), "UTF-8")) % folds
