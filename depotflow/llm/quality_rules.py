"""Text quality from rules that vote or abstain, weighed by how well they agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.text_arrays import Block, blocks, mix, span_hashes, words
from depotflow.llm.weak_labels import ABSTAIN, fault_posteriors
from depotflow.session import run_folder, write_and_read

_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_small", "n_shouts",
             "n_lines", "n_runs", "n_attached", "n_stacked"]


def char_flags(*chars: str) -> np.ndarray:
    """A table that tells which bytes are among the given characters."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in "".join(chars)]] = True
    return table


_SYMBOLS, _SHOUTS = char_flags("#*$%&|<>"), char_flags("!?")
_CAPITALS, _SMALL = char_flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), char_flags("abcdefghijklmnopqrstuvwxyz")


def count_between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between consecutive bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] |= same
    out[order[:-1]] |= same
    return out


def measure_block(block: Block) -> list[np.ndarray]:
    """The measures of every text of a block, in the order of ``_MEASURES``."""
    data, bounds = block.data, block.bounds
    found = words(block, lower=False)
    n_words = np.diff(found.bounds)
    whole = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=whole[1:])
    letters = np.concatenate(([0], np.cumsum(whole[found.end] - whole[found.start])))

    texts = np.arange(len(bounds) - 1)
    breaks = np.flatnonzero(data == 10)
    start = np.concatenate((bounds[:-1], breaks + 1))
    text_of = np.concatenate((texts, np.searchsorted(bounds, breaks, "right") - 1))
    order = np.lexsort((start, text_of))
    start, text_of = start[order], text_of[order]
    end = np.where(np.append(text_of[1:], -1) == text_of, np.append(start[1:], 0) - 1, bounds[text_of + 1])
    has_word = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end, text_of = start[has_word], end[has_word], text_of[has_word]
    n_lines = np.bincount(text_of, minlength=len(texts))
    lines = span_hashes(data, start, end)
    order = np.lexsort((lines, text_of))
    again = (lines[order][1:] == lines[order][:-1]) & (text_of[order][1:] == text_of[order][:-1])
    n_dup = np.bincount(text_of[order][1:][again], minlength=len(texts))

    owner = np.repeat(texts, n_words)
    covered, h = np.zeros(len(owner), bool), found.hashes
    runs = np.zeros(len(owner), bool)
    if len(owner) > 2:
        salt = mix(owner.astype(np.uint64) + np.uint64(1))
        windows = np.flatnonzero(owner[2:] == owner[:-2])
        keys = mix(mix(mix(h[windows] + salt[windows]) + h[windows + 1]) + h[windows + 2])
        twice = windows[repeated(keys)]
        for k in range(3):
            covered[twice + k] = True
        runs[1:] = (h[1:] == h[:-1]) & (owner[1:] == owner[:-1])

    # Symbols right behind a word, and symbols right behind another symbol; those between table cells are neither.
    symbols = _SYMBOLS[data]
    after_symbol, after_space = np.zeros(len(data), bool), np.ones(len(data), bool)
    after_symbol[1:], after_space[1:] = symbols[:-1], data[:-1] <= 32
    after_symbol[bounds[:-1][n_words > 0]], after_space[bounds[:-1][n_words > 0]] = False, True
    return [n_words, np.diff(letters[found.bounds]), count_between(symbols, bounds), n_dup,
            count_between(covered, found.bounds), count_between(_CAPITALS[data], bounds), count_between(_SMALL[data], bounds),
            count_between(_SHOUTS[data], bounds), n_lines, count_between(runs, found.bounds),
            count_between(symbols & ~after_symbol & ~after_space, bounds), count_between(symbols & after_symbol, bounds)]


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            ids = batch.column(0).slice(block.first, block.last - block.first)
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(x.astype(np.int64)) for x in measure_block(block))],
                                             names=["id", *_MEASURES])


def _vote(value: Column, bad: float, good: float) -> Column:
    """0 from ``bad`` on, 1 up to ``good``, and no vote between them."""
    return F.when(value >= bad, 0).when(value <= good, 1).otherwise(ABSTAIN)


def _votes() -> list[Column]:
    """Each rule looks for one kind of fault: it votes 0 when it finds it and 1 when the text is clearly free of it."""
    n = F.greatest("n_words", F.lit(1))
    mean_length = F.col("word_chars") / n
    return [
        _vote(F.col("n_symbols") / n, 0.3, 0.05),
        _vote(F.col("n_attached") / n, 0.3, 0.05),
        _vote(F.col("n_stacked") / n, 0.3, 0.05),
        _vote(F.col("n_repeat_words") / n, 0.5, 0.1),
        _vote(F.col("n_runs") / n, 0.2, 0.02),
        _vote(F.col("n_capitals") / F.greatest(F.col("n_capitals") + F.col("n_small"), F.lit(1)), 0.5, 0.15),
        _vote(F.col("n_shouts") / n, 0.3, 0.02),
        _vote(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.5, 0.1),
        F.when(~mean_length.between(2, 15), 0).when(mean_length.between(3, 12), 1).otherwise(ABSTAIN),
    ]


def rule_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: measures of its text, whether it fails the basic limits, its quality probability and ``kept``.

    Nine rules vote for or against each text: symbols, symbols attached to words, symbols in a row, repeated
    passages, words said again at once, capitals, exclamation marks, repeated lines and word length.
    Expectation-maximisation over the counted vote patterns of all rows learns how reliable each rule is and how
    many texts are good, so one rule that the others contradict does not reject a text, such as a table with
    its | signs. ``quality`` is the resulting probability of a good text and 0.5 or more keeps it. A text of
    fewer than 50 words, or with over half its words in repeated three-word windows, is
    never kept. Null and empty texts have no words, so they fail. Repeated rows are
    returned as often as they occur, an empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    measured = texts.mapInArrow(_measures, f"id {kind}, " + ", ".join(f"{m} long" for m in _MEASURES))
    measured = write_and_read(measured.withColumn("votes", F.array(*_votes())), run_folder(spark, "quality-rules"))
    counts = measured.groupBy("votes").count().collect()  # at most three to the ninth rows
    quality = fault_posteriors([(tuple(r.votes), r["count"]) for r in counts])
    table = spark.createDataFrame([(list(v), p) for v, p in quality.items()], "votes array<int>, quality double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.join(F.broadcast(table), "votes", "left")
            .select(F.col("id").alias(id_col), *_MEASURES[:5], failed.alias("base_failed"),
                    (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality"))
