"""Score texts with a word-pair language model with Katz backoff, counted over the whole corpus.

Every word pair seen, be it once, keeps a Good-Turing discounted share of its first word's
count. What the discounts free goes to all other words in proportion to their
own frequency, through one backoff weight per first word that makes its probabilities add up to one.
Pairs are kept as pairs of word classes, 32 bits of each word's hash, so that one number holds a pair;
the few words that share a class share its pairs in proportion to their own frequency.

The log probability of a text is then a sum over the words and pairs in it. Most of it is known where the
text is read: the items that occur most often are sent to the tasks, a fixed number of them, and a pair of a training text
that is not among those seen more often was seen just there, once. What is left of a text's items, picked by a filter,
meets the table of the model in a join. The pairs themselves are shuffled and stored once.
As long as all word classes fit in ``KNOWN_CLASSES``, tasks look them up in memory; beyond that they are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.ngram_join import slot_of
from depotflow.llm.text_arrays import Block, blocks, words
from depotflow.session import limit_batches, release_shuffles, run_folder, write_and_read
from depotflow.sources import files

#: Hashes that stand for the end of a text and for the history of its first word.
END, START = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
FREQUENT = 1_000_000
KNOWN_CLASSES = 6_000_000
COUNTED_AT_ONCE, ROWS_AT_ONCE = 3_000_000, 100_000
#: Pairs lie in up to this many parts. Tasks that add up their counts get about ``PAIRS_A_TASK`` each, up to one task a part.
PARTS, PAIRS_A_TASK = 1 << 15, 1_000_000
#: Filters travel in slices of this many bytes: Spark hands thousands of rows to a task at once.
SLICE = 1 << 14
#: What an item adds to a text: to its base score, to its score, and to its number of known words.
ADDS = ("base", "score", "known")
CLASS_OF_FIRST = np.uint64(0xFFFFFFFF00000000)
#: Counts up to this one are discounted by Good-Turing. Larger ones keep nearly all, so that every word leaves something to others.
LARGEST_DISCOUNTED, LARGE_KEEP = 5, 0.98


def _search(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """``np.searchsorted`` for keys in any order. Sorted first, they meet a large table one part after the other, which is several times faster."""
    order = np.argsort(keys)
    places = np.empty(len(keys), np.int64)
    places[order] = np.searchsorted(table, keys[order])
    return places


class Classes(NamedTuple):
    """Word classes in order: occurrences, number of words, and (in another broadcast) the log weight of words never seen after the class."""

    key: np.ndarray
    of: np.ndarray
    size: np.ndarray
    weight: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        return np.minimum(_search(self.key, keys.astype(np.uint32)), len(self.key) - 1)


class Estimates(NamedTuple):
    """What turns counts into probabilities: the share that each count keeps, and the divisor of single words."""

    keep: np.ndarray
    room: float

    def shares(self, items: np.ndarray, n, classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pairs seen ``n`` times: place of the first class, the second's probability after it, and by itself."""
        first, second = classes.find(items >> np.uint64(32)), classes.find(items & np.uint64(0xFFFFFFFF))
        own = classes.of[second].astype(float) + classes.size[second]
        return first, self.keep[np.minimum(n, LARGEST_DISCOUNTED + 1)] * n / classes.of[first], own / self.room

    def scores(self, items: np.ndarray, n, classes: Classes) -> np.ndarray:
        """What pairs add to the score of a text whose words are all taken for unseen after their predecessor."""
        first, after, own = self.shares(items, n, classes)
        return np.log10(after) - np.log10(own) - classes.weight[first]


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words of all texts, each followed by its end; the word before each; each text's range)."""
    found = words(block, lower=True)
    texts = len(found.bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(found.bounds))
    tokens = np.full(len(owner) + texts, END)
    tokens[np.arange(len(owner)) + owner] = found.hashes
    bounds = found.bounds + np.arange(texts + 1)
    before = np.roll(tokens, 1)
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _pair(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """One number for two words, from which the classes of both can be read again: 32 bits for each."""
    return (before & CLASS_OF_FIRST) | (token >> np.uint64(32))


def _pairs(texts: pa.Array) -> Iterator[np.ndarray]:
    """All pairs of some texts, a block of texts at a time."""
    return (_pair(before, token) for token, before, _ in map(_tokens, blocks(texts)))


def _count(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[pa.RecordBatch]:
    """Words, or pairs, counted over every few million of them."""
    found: list[np.ndarray] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            found += _pairs(batch.column(0)) if pairs else [t for t, _, _ in map(_tokens, blocks(batch.column(0)))]
        if found and (batch is None or sum(map(len, found)) >= COUNTED_AT_ONCE):
            every = np.concatenate(found)
            found = []
            every.sort()  # in place: np.unique would hold several copies
            first = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1]))) if len(every) else np.zeros(0, np.int64)
            items, n = every[first], np.diff(first, append=len(every))
            del every, first
            for k in range(0, len(items), ROWS_AT_ONCE):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(items[k: k + ROWS_AT_ONCE].view(np.int64)), pa.array(n[k: k + ROWS_AT_ONCE])], names=["item", "n"])


def _shares(batches: Iterator[pa.RecordBatch], estimates: Estimates, classes) -> Iterator[pa.RecordBatch]:
    """Per first class of counted pairs: what the second ones take of its count, and of all words."""
    for batch in batches:
        items, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        first, after, own = estimates.shares(items, n, classes.value)
        places, of = np.unique(first, return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(classes.value.key[places].astype(np.int64)), pa.array(np.bincount(of, after)),
                                          pa.array(np.bincount(of, own))], names=["before", "p", "q"])


def _pair_scores(batches: Iterator[pa.RecordBatch], estimates: Estimates, classes, weight, asked, n_bits: int) -> Iterator[pa.RecordBatch]:
    """What pairs add to a score. Those seen once are left out unless a text may ask that did not bring them."""
    table = classes.value._replace(weight=weight.value)
    for batch in batches:
        items, n = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        byte, bit = slot_of(items, n_bits)
        wanted = (n > 1) | ((asked.value[byte] & bit) > 0)
        items, n = items[wanted], n[wanted]
        yield pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(n), pa.array(estimates.scores(items, n, table))],
                                         names=["item", "n", "score"])


def _score(batches: Iterator[pa.RecordBatch], frequent, kept, n_bits: int, estimates: Estimates, classes, weight) -> Iterator[pa.RecordBatch]:
    """Per text one row with what is known of it, and one row for each item that must be looked up, with its value if that fails."""
    items, values = frequent.value
    table = None if classes is None else classes.value._replace(weight=weight.value)
    for batch in batches:
        for block in blocks(batch.column(1)):
            token, before, bounds = _tokens(block)
            n_texts = len(bounds) - 1
            text = np.repeat(np.arange(n_texts), np.diff(bounds))
            found, owner = np.concatenate((token, _pair(before, token))), np.concatenate((text, text))
            at = np.minimum(_search(items, found), max(len(items) - 1, 0))
            hit = items[at] == found if len(items) else np.zeros(len(found), bool)
            sums = [np.bincount(owner[hit], weights=values[k][at[hit]], minlength=n_texts) for k in range(3)]
            byte, bit = slot_of(found, n_bits)
            rest = ~hit & ((kept.value[byte] & bit) > 0)
            otherwise = np.zeros(len(found))
            if table is not None:
                learned = batch.column(2).slice(block.first, n_texts).to_numpy(zero_copy_only=False)
                once = np.flatnonzero(~hit & learned[owner] & (np.arange(len(found)) >= len(token)))
                otherwise[once] = estimates.scores(found[once], 1, table)
                sums[1] += np.bincount(owner, weights=np.where(rest, 0, otherwise), minlength=n_texts)
            rest = np.flatnonzero(rest)
            keys = batch.column(0).slice(block.first, n_texts)
            own = pa.StructArray.from_arrays([pa.array(x, pa.float64()) for x in (np.diff(bounds), *sums)], names=["n_tokens", *ADDS])
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([keys, keys.take(pa.array(owner[rest]))]),
                pa.concat_arrays([keys, pa.array(found[rest].view(np.int64))]),
                pa.concat_arrays([pa.nulls(n_texts, pa.float32()), pa.array(otherwise[rest].astype(np.float32))]),
                pa.concat_arrays([own, pa.nulls(len(rest), own.type)])], names=["key", "item", "otherwise", "own"])


def _slices(bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    for first in range(0, len(bits), SLICE):
        piece = bits[first: first + SLICE]
        if piece.any():
            yield pa.RecordBatch.from_arrays([pa.array([first // SLICE], pa.int32()), pa.array([piece.tobytes()])], names=["slice", "bits"])


def _mark(batches: Iterator[pa.RecordBatch], n_bits: int, texts: bool) -> Iterator[pa.RecordBatch]:
    """One task's part of a filter over the items in the first column, or over the pairs of the texts there.

    Counting the pairs in a step before this one would take a second Python process for each task, which then stays
    and holds its own copy of all that later steps look up.
    """
    bits = np.zeros(n_bits >> 3, np.uint8)
    for batch in batches:
        for items in _pairs(batch.column(0)) if texts else [batch.column(0).to_numpy()]:
            np.bitwise_or.at(bits, *slot_of(items, n_bits))
    yield from _slices(bits)


def _merge(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """All tasks' parts of some slices of a filter in one."""
    bits = np.zeros(size, np.uint8)  # what no slice touches takes no memory
    for batch in batches:
        for place, piece in zip(batch.column(0).to_pylist(), batch.column(1)):
            bits[place * SLICE: (place + 1) * SLICE] |= np.frombuffer(piece.as_buffer(), np.uint8)
    yield from _slices(bits)


def _most_frequent(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The items above the lowest count that at most ``FREQUENT`` items reach, sorted, with what they add."""
    level = F.floor(F.log2("n") * 8)
    room, lowest = FREQUENT, None
    for row in sorted(model.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    rows = model.where(level >= lowest if lowest is not None else F.lit(False)).select("item", *ADDS).toArrow()
    items = rows["item"].to_numpy().view(np.uint64)
    order = np.argsort(items)
    return items[order], [rows[k].to_numpy()[order].astype(kind) for k, kind in zip(ADDS, ("f8", "f8", "i1"))]


def _bits_for(rows: int) -> int:
    """The size of a filter that lets few other values through: 16 bits a value, from 128 KB to 32 MB."""
    return 1 << min(max(20, (16 * rows).bit_length()), 28)


def katz_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, held_out, n_tokens, n_known, train_tokens, base_score and score (both log10).

    The model learns from the rows where ``held_out`` is not true and scores all. A-Z are folded; every text ends
    with one more token, so a null or empty text has one. ``base_score`` uses single words with one added to each
    count. Equal rows get equal scores and are returned as often as they occur. Without any training row all
    words are unknown; an empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "katz")
    limit_batches(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where(~F.col("held_out")).select("text")
    first_class, second_class = F.shiftrightunsigned("item", 32), F.col("item").bitwiseAND(F.lit((1 << 32) - 1))
    count = partial(DataFrame.mapInArrow, schema="item long, n long")

    def filter_of(items: DataFrame, n_bits: int, name: str, texts: bool = False):
        """A broadcast filter that lets through all ``items``, or all pairs of ``texts``, and some others that joins drop later."""
        schema, size = "slice int, bits binary", n_bits >> 3
        tasks = max(12, spark.sparkContext.defaultParallelism)
        marked = write_and_read(items.coalesce(tasks).mapInArrow(partial(_mark, n_bits=n_bits, texts=texts), schema), f"{folder}/{name}")
        bits = np.zeros(size, np.uint8)
        for row in marked.repartition("slice").mapInArrow(partial(_merge, size=size), schema).toLocalIterator():
            bits[row["slice"] * SLICE: (row["slice"] + 1) * SLICE] = np.frombuffer(row["bits"], np.uint8)
        files.delete(spark, f"{folder}/{name}")
        return spark.sparkContext.broadcast(bits)

    single = write_and_read(count(training, partial(_count, pairs=False)).groupBy("item").agg(F.sum("n").alias("n")), f"{folder}/words")
    total, distinct, ends = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(
        F.sum(F.when(F.col("item") == int(END.view(np.int64)), F.col("n"))), F.lit(0))).first()
    room = float(total + distinct + 1)
    start = int(START) >> 32
    classes = single.groupBy(first_class.alias("class")).agg(F.sum("n").alias("of"), F.count("*").alias("size")).union(
        spark.range(1).select(F.lit(start).cast("long"), F.lit(int(ends)).cast("long"), F.lit(0).cast("long")))

    # Pairs lie together by first word, so few rows are left of each; those of very common words are spread.
    common = [r["class"] for r in classes.where(F.col("of") * 1000 > total).select("class").collect()]  # fewer than 1000
    part = F.when(first_class.isin(common), F.col("item")).otherwise(first_class) if common else first_class
    pairs = count(training, partial(_count, pairs=True)).withColumn("part", F.pmod(F.xxhash64(part), F.lit(PARTS)).cast("short")).repartition(min(PARTS, 1 + total // PAIRS_A_TASK), "part")
    pairs = write_and_read(pairs.groupBy("part", "item").agg(F.sum("n").alias("n")).select("item", "n"), f"{folder}/pairs")
    release_shuffles(spark)

    # Good-Turing: a count r stands for r* = (r + 1) n(r + 1) / n(r).
    seen = {r.n: r["count"] for r in pairs.where(F.col("n") <= LARGEST_DISCOUNTED + 1).groupBy("n").count().collect()}
    keep = np.full(LARGEST_DISCOUNTED + 2, LARGE_KEEP)
    for r in range(1, LARGEST_DISCOUNTED + 1):
        if r in seen:
            keep[r] = min(0.95, max(0.2, (r + 1) * seen.get(r + 1, 0) / (r * seen[r])))
    estimates = Estimates(keep, room)
    known = weights = None
    if distinct <= KNOWN_CLASSES:
        of = F.col("of").cast("int") if total < 1 << 31 else F.col("of")
        rows = classes.select((F.col("class") - (1 << 31)).cast("int").alias("class"), of, F.col("size").cast("byte")).toArrow()
        order = np.argsort(rows["class"].to_numpy())
        key = (rows["class"].to_numpy()[order].astype(np.int64) + (1 << 31)).astype(np.uint32)
        table = Classes(key, rows["of"].to_numpy()[order], rows["size"].to_numpy()[order], np.zeros(0))
        del rows, order
        known = spark.sparkContext.broadcast(table)
        shares = pairs.mapInArrow(partial(_shares, estimates=estimates, classes=known), "before long, p double, q double")
    else:
        kept = F.element_at(F.lit(keep[1:]), F.least("n", F.lit(LARGEST_DISCOUNTED + 1)).cast("int"))
        own = classes.where("size > 0").select(F.col("class").alias("second"), ((F.col("of") + F.col("size")) / room).alias("q"))
        history = classes.select(F.col("class").alias("before"), "of")
        valued = pairs.withColumns({"before": first_class, "second": second_class}).join(own, "second").join(history, "before").select(
            "item", "n", "before", (kept * F.col("n") / F.col("of")).alias("p"), "q")
        valued = shares = write_and_read(valued, f"{folder}/valued")
    left = write_and_read(shares.groupBy("before").agg(F.log10((1 - F.sum("p")) / (1 - F.sum("q"))).alias("weight")), f"{folder}/weights")
    first = left.where(F.col("before") == start).first()

    if known is not None:
        rows = left.toArrow()
        weight = np.zeros(len(table.key))
        weight[table.find(rows["before"].to_numpy())] = rows["weight"].to_numpy()
        del rows
        weights = spark.sparkContext.broadcast(weight)
        n_bits = _bits_for(total // 8)
        asked = filter_of(texts.where("held_out").select("text"), n_bits, "asked", texts=True)
        scored = pairs.mapInArrow(partial(_pair_scores, estimates=estimates, classes=known, weight=weights, asked=asked, n_bits=n_bits), "item long, n long, score double")
    else:
        scored = valued.join(left, "before").select("item", "n", (F.log10("p") - F.log10("q") - F.col("weight")).alias("score"))
    model = write_and_read(
        single.withColumn("before", first_class).join(left, "before", "left").select(
            "item", "n", F.log10(F.col("n") + 1).alias("base"),
            (F.log10(F.col("n") + 1) + F.coalesce("weight", F.lit(0.0))).alias("score"), F.lit(1.0).alias("known"))
        .union(scored.select("item", "n", F.lit(0.0), "score", F.lit(0.0))), f"{folder}/model")
    files.delete(spark, f"{folder}/pairs")
    release_shuffles(spark)

    n_bits = _bits_for(model.count())
    keyed = texts.select(F.xxhash64("id", "text").alias("key"), "text", (~F.col("held_out")).alias("learned"))
    found = keyed.mapInArrow(
        partial(_score, frequent=spark.sparkContext.broadcast(_most_frequent(model)), kept=filter_of(model.select("item"), n_bits, "model-filter"),
                n_bits=n_bits, estimates=estimates, classes=known, weight=weights),
        "key long, item long, otherwise float, own struct<n_tokens double, base double, score double, known double>")
    # A text's own row has no item to look up: its key stands there, only to spread these rows.
    is_own = F.col("own").isNotNull()
    looked_up = {"base": F.coalesce("base", F.lit(0.0)), "score": F.coalesce("score", "otherwise"), "known": F.coalesce("known", F.lit(0.0))}
    per_text = (found.join(model.select("item", *ADDS), "item", "left").groupBy("key").agg(
        F.sum("own.n_tokens").alias("n_tokens"), F.count("own").alias("rows"),
        *(F.sum(F.when(is_own, F.col(f"own.{k}")).otherwise(value)).alias(k) for k, value in looked_up.items())))
    n_tokens = F.round(F.col("n_tokens") / F.col("rows")).cast("long")
    unknown = n_tokens * F.lit(-float(np.log10(room)))
    return (texts.select("id", "held_out", F.xxhash64("id", "text").alias("key")).join(per_text, "key")
            .select(F.col("id").alias(id_col), "held_out", n_tokens.alias("n_tokens"),
                    F.round(F.col("known") / F.col("rows")).cast("long").alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                    (unknown + F.col("base") / F.col("rows")).alias("base_score"),
                    (unknown + F.col("score") / F.col("rows") + F.lit(float(first.weight) if first else 0.0)).alias("score")))
