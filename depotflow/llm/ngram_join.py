"""Near-duplicate texts: an exact join on the Jaccard similarity of word n-gram sets.

Two texts link when the shingles they share are at least ``percent`` % of the
shingles that either has. Every text orders its shingles from rare to common;
two similar texts must then share a shingle within their first few (their
prefixes), so only texts that meet on a prefix shingle are compared. Length,
position and suffix bounds drop most of those, and each pair that is left is
counted once.

How the work is spread:

* Texts with equal shingle sets form one class, and only classes are joined, so
  a large group of copies costs one row.
* How common a shingle is comes from a table of counters of fixed size, filled
  from every text. Any fixed order gives the same links; the counts only make
  passages that many texts share come last, where they bring no comparisons.
* A class is first compared with one central class it meets. Those links merge
  most of a large group of near copies; afterwards only pairs of classes that
  are still in different groups are compared, which changes no component. Whoever
  needs the links themselves gets all of them from ``ngram_links``.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.components import connected_components
from depotflow.llm.text_arrays import mix, shingle_sets
from depotflow.session import limit_batches, run_folder, write_and_read

COUNTERS = 1 << 20
FILTER_BITS = 1 << 25
SUFFIX_PARTS = 32
#: Tasks that fill a filter; each makes one of full size.
FILTER_TASKS = 24
_HASH_BITS = np.uint64(40)


def _signature(s: np.ndarray) -> np.int64:
    """One number for a whole set; 0 for the empty one."""
    return mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per text: id, set size and set signature; at the end of the task one row of shingle counters."""
    counters = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        n, signature = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for rows in shingle_sets(batch.column(1), size):
            for row, s in rows:
                n[row] = len(s)
                signature[row] = _signature(s)
            slots = np.concatenate([s for _, s in rows]) & np.uint64(COUNTERS - 1)
            counters += np.bincount(slots.view(np.int64), minlength=COUNTERS).astype(np.uint32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n), pa.array(signature), pa.nulls(len(n), pa.binary())],
            names=["id", "n", "signature", "counters"])
    if counters.any():
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([counters.tobytes()])],
            names=["id", "n", "signature", "counters"])


def _ordered(s: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Shingles as keys that sort from rare to common: the counter, then 40 bits of the hash."""
    common = np.minimum(counters[s & np.uint64(COUNTERS - 1)], (1 << 23) - 1).astype(np.uint64)
    return np.sort((common << _HASH_BITS) | (s >> np.uint64(24)))


def _prefix_length(n: int, percent: int) -> int:
    return n - -(-n * percent // 100) + 1


def _each_set(batches, size, counters):
    """Blocks of (signature, shingles, ordered keys), one for every distinct non-empty set of a batch."""
    for batch in batches:
        seen = {0}
        for rows in shingle_sets(batch.column(1), size):
            found = []
            for _, s in rows:
                signature = int(_signature(s))
                if signature not in seen:
                    seen.add(signature)
                    found.append((signature, s, _ordered(s, counters)))
            yield found


def _prefixes(batches: Iterator[pa.RecordBatch], size: int, percent: int, counters) -> Iterator[pa.RecordBatch]:
    """(token, signature) for every prefix shingle of every distinct set."""
    for found in _each_set(batches, size, counters.value):
        if found:
            lengths = [_prefix_length(len(s), percent) for _, s, _ in found]
            tokens = np.concatenate([keys[:k] for (_, _, keys), k in zip(found, lengths)]).view(np.int64)
            owners = np.repeat(np.array([x[0] for x in found], np.int64), lengths)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(owners)], names=["token", "signature"])


def slot_of(values: np.ndarray, n_bits: int = FILTER_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Where a filter keeps each value: the byte, and the bit in it."""
    slot = mix(values.view(np.uint64)) & np.uint64(n_bits - 1)
    return (slot >> np.uint64(3)).view(np.int64), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8)


def filter_bits(batches: Iterator[pa.RecordBatch], n_bits: int = FILTER_BITS) -> Iterator[pa.RecordBatch]:
    """One task's part of a filter of fixed size over all values of the first column."""
    bits = np.zeros(n_bits >> 3, np.uint8)
    for batch in batches:
        np.bitwise_or.at(bits, *slot_of(batch.column(0).drop_null().to_numpy(), n_bits))
    yield pa.RecordBatch.from_arrays([pa.array([bits.tobytes()])], names=["bits"])


def _places(batches, size: int, percent: int, counters, shared) -> Iterator[pa.RecordBatch]:
    """Prefix shingles that other sets may have too, with the set they are from, its size and their position."""
    for found in _each_set(batches, size, counters.value):
        parts = []
        for signature, s, keys in found:
            prefix = keys[: _prefix_length(len(s), percent)]
            byte, bit = slot_of(prefix)
            at = np.flatnonzero(shared.value[byte] & bit)
            parts.append((np.full(len(at), signature), np.full(len(at), len(s)), prefix[at].view(np.int64), at))
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)],
                                             names=["signature", "n", "token", "i"])


def _sets(batches, size: int, wanted) -> Iterator[pa.RecordBatch]:
    """The whole shingle sets of the texts whose id may be wanted (or is null)."""
    for batch in batches:
        byte, bit = slot_of(batch.column(0).fill_null(0).to_numpy())
        keep = pa.array((wanted.value[byte] & bit) > 0)
        batch = batch.filter(pc.or_(keep, batch.column(0).is_null()))
        for rows in shingle_sets(batch.column(1), size):
            yield pa.RecordBatch.from_arrays(
                [pa.array([_signature(s) for _, s in rows], pa.int64()), pa.array([s.tobytes() for _, s in rows], pa.binary())],
                names=["signature", "shingles"])


def merged_arrays(rows: DataFrame, dtype, combine, size: int) -> np.ndarray:
    """Combine equally long binary arrays, one per row, in a tree of tasks; the result has a fixed size."""
    def fold(part):
        total = None
        for row in part:
            one = np.frombuffer(row[0], dtype)
            total = one.copy() if total is None else combine(total, one)
        return [] if total is None else [total]
    parts = rows.rdd.mapPartitions(fold)
    return parts.treeReduce(combine) if not parts.isEmpty() else np.zeros(size, dtype)


def _verify(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets overlap enough; a bound on parts of the hash range settles most others early."""
    edges = (np.arange(1, SUFFIX_PARTS, dtype=np.uint64) << np.uint64(59))
    for batch in batches:
        keep = np.zeros(batch.num_rows, bool)
        for row, (a, b) in enumerate(zip(batch.column(2), batch.column(3))):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(a) + len(b)
            needed = -(-both * percent // (100 + percent))
            parts = np.diff(np.searchsorted(a, edges), prepend=0, append=len(a)) - np.diff(
                np.searchsorted(b, edges), prepend=0, append=len(b))
            if np.abs(parts).sum() > both - 2 * needed:
                continue
            merged = np.sort(np.concatenate((a, b)), kind="stable")
            shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
            keep[row] = 100 * shared >= percent * (both - shared)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(pa.array(keep)), batch.column(1).filter(pa.array(keep))], names=["a", "b"])


def _within_bounds(percent: int):
    """Can sets of ``n`` and ``m`` shingles that meet at positions ``i`` and ``j`` still link?"""
    needed = F.ceil((F.col("n") + F.col("m")) * percent / F.lit(100.0 + percent) - F.lit(1e-9))
    return ((F.least("n", "m") * 100 >= F.greatest("n", "m") * percent)
            & (F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) >= needed))


def _comparison(docs: DataFrame, id_col: str, text_col: str, size: int,
                percent: int) -> tuple[DataFrame, DataFrame, DataFrame, str, Callable[[DataFrame, str], DataFrame]]:
    """What every join of the texts starts from.

    The texts' sizes and signatures, the classes of equal sets, the places of shared prefix
    shingles, the run's folder, and the check that keeps the pairs of classes that link.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "ngram-join")
    limit_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = write_and_read(texts.mapInArrow(
        partial(_summaries, size=size), "id long, n long, signature long, counters binary"), f"{folder}/summaries")
    per_text = found.where("counters is null").select("id", "n", "signature")
    counters = spark.sparkContext.broadcast(
        merged_arrays(found.where("counters is not null").select("counters"), np.uint32, np.add, COUNTERS))

    def filter_of(values: DataFrame, name: str):
        """A broadcast filter of fixed size; it lets through every value, and some others that joins drop later."""
        bits = write_and_read(values.coalesce(FILTER_TASKS).mapInArrow(filter_bits, "bits binary"), f"{folder}/{name}-filter")
        return spark.sparkContext.broadcast(merged_arrays(bits, np.uint8, np.bitwise_or, FILTER_BITS >> 3))

    prefixes = texts.mapInArrow(partial(_prefixes, size=size, percent=percent, counters=counters),
                                "token long, signature long")
    shared = prefixes.groupBy("token").agg(F.min("signature").alias("a"), F.max("signature").alias("b"))
    shared = write_and_read(shared.where("a != b").select("token"), f"{folder}/shared")
    places = texts.mapInArrow(
        partial(_places, size=size, percent=percent, counters=counters, shared=filter_of(shared, "shared")),
        "signature long, n long, token long, i long")
    places = write_and_read(places.join(shared, "token").distinct(), f"{folder}/places")

    classes = per_text.where("n > 0").groupBy("signature").agg(F.min("id").alias("least"), F.count("*").alias("rows"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that overlap enough. Only the texts that they name are read for their whole sets."""
        pairs = write_and_read(pairs, f"{folder}/{name}-pairs")
        wanted = classes.join(pairs.select(F.explode(F.array("a", "b")).alias("signature")).distinct(), "signature")
        whole = texts.mapInArrow(partial(_sets, size=size, wanted=filter_of(wanted.select("least"), name)),
                                 "signature long, shingles binary")
        whole = whole.repartition("signature").dropDuplicates(["signature"])  # one exchange by signature, which both joins read
        both = pairs.join(whole.toDF("a", "set_a"), "a").join(whole.toDF("b", "set_b"), "b")
        both = both.select("a", "b", "set_a", "set_b").mapInArrow(partial(_verify, percent=percent), "a long, b long")
        return write_and_read(both, f"{folder}/{name}-links")

    return per_text, classes, places, folder, linked


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """Per input row (id, n_shingles, component_id): its set size and the smallest id it is linked to.

    ``id_col`` holds integers. A null or wordless text has no shingles and links
    with nothing; its component is its own id. A text of fewer than ``size`` words has one
    shingle, the whole sequence. Repeated rows are returned as often as they
    occur and equal texts share a component. A row with a null id belongs to the component
    of its text but names none; alone, its component is null. An empty
    table gives an empty result. Other columns are ignored. Sets are identified by 64-bit signatures.
    """
    per_text, classes, places, folder, linked = _comparison(docs, id_col, text_col, size, percent)

    # One comparison per class: the class that has most of its prefix shingles furthest in front.
    centre = places.groupBy("token").agg(F.min(F.struct("i", "signature", "n")).alias("c"), F.count("*").alias("k"))
    centre = centre.where("k > 1").select("token", F.col("c.i").alias("j"), F.col("c.signature").alias("b"), F.col("c.n").alias("m"))
    central = (places.join(centre, "token").where((F.col("signature") != F.col("b")) & _within_bounds(percent))
               .groupBy(F.col("signature").alias("a"), "b").count()
               .groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b"))
    central = linked(central, "central")
    merged = connected_components(central, "a", "b")

    # Whatever may still join two groups: per shingle, classes outside the central group against all classes.
    grouped = places.join(merged.withColumnRenamed("node", "signature"), "signature", "left").withColumn(
        "component", F.coalesce("component", "signature"))
    grouped = write_and_read(grouped, f"{folder}/grouped")
    spread = grouped.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("i", "signature", "component")).alias("c"))
    spread = spread.where("low != high").select("token", F.col("c.component").alias("main"))
    open_places = grouped.join(spread, "token")
    outside = open_places.where("component != main").select(
        "token", F.col("signature").alias("a"), "n", "i", F.col("component").alias("ca"))
    every = open_places.select("token", F.col("signature").alias("b"), F.col("n").alias("m"), F.col("i").alias("j"),
                               F.col("component").alias("cb"), "main")
    rest = (outside.join(every, "token")
            .where((F.col("ca") != F.col("cb")) & ((F.col("cb") == F.col("main")) | (F.col("a") < F.col("b")))
                   & _within_bounds(percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = central.union(linked(rest, "rest"))

    grouped_classes = classes.join(connected_components(links, "a", "b").withColumnRenamed("node", "signature"), "signature", "left")
    named = grouped_classes.withColumn("component", F.coalesce("component", "signature"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_class = named.join(smallest, "component").select("signature", "component_id")
    return (per_text.join(by_class, "signature", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def ngram_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(a, b, n_a, n_b): every two different shingle sets that link, each named by the smallest id that has it.

    ``n_a`` and ``n_b`` are the numbers of rows with either set, so that a link stands for ``n_a * n_b`` pairs of
    rows; rows with equal sets link as well and are not listed. A set that only rows without an id have
    is named null. All links are found, also those within one component, so the result can grow with the square of
    a group's different texts; ``ngram_components`` does without most of them.
    """
    _, classes, places, _, linked = _comparison(docs, id_col, text_col, size, percent)
    other = places.select("token", F.col("signature").alias("b"), F.col("n").alias("m"), F.col("i").alias("j"))
    pairs = places.join(other, "token").where((F.col("signature") < F.col("b")) & _within_bounds(percent))
    links = linked(pairs.select(F.col("signature").alias("a"), "b").distinct(), "all")
    first, second = (classes.select(F.col("signature").alias(k), F.col("least").alias(f"id_{k}"), F.col("rows").alias(f"n_{k}")) for k in "ab")
    swap = F.col("id_a") > F.col("id_b")
    return links.join(first, "a").join(second, "b").select(
        F.when(swap, F.col("id_b")).otherwise(F.col("id_a")).alias("a"), F.when(swap, F.col("id_a")).otherwise(F.col("id_b")).alias("b"),
        F.when(swap, F.col("n_b")).otherwise(F.col("n_a")).alias("n_a"), F.when(swap, F.col("n_a")).otherwise(F.col("n_b")).alias("n_b"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row, that of the smallest id, of each group of near-duplicate texts, with all its columns.

    Rows that repeat both id and text count once. Rows without an id cannot stand for a group and stay, once for each text.
    """
    groups = ngram_components(docs, id_col, text_col, size, percent).where(F.col(id_col) == F.col("component_id"))
    kept = groups.groupBy(id_col).count()
    once, again = (docs.join(kept.where(rows).select(id_col), id_col, "left_semi") for rows in ("count = 1", "count > 1"))
    # Only texts whose id occurs more than once move to be compared.
    return once.union(again.union(docs.where(F.col(id_col).isNull())).dropDuplicates([id_col, text_col]))
