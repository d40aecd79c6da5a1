"""Pack tokenised texts into few training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of
squared piece lengths). Longest pieces go first, each into the open sequence that
it leaves fullest under every capacity.

Only piece lengths matter for that, and there are no more of them than a
sequence has tokens. So the plan is made once for the counted lengths, many equal
sequences at a time, and covers any number of texts; Spark then hands every
piece its place by its number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.pretokens import encode_block, read_ranks
from depotflow.llm.text_arrays import blocks
from depotflow.session import run_folder, write_and_read


def _pieces(batches: Iterator[pa.RecordBatch], shared, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Per text its pieces: number, start, length and the checksum of their ids."""
    encoder = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=shared.value, special_tokens={})
    known: dict[int, bytes] = {}  # of this task only: the next one may use another vocabulary
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = encode_block(block, encoder._encode_single_piece, known)
            rows = []
            for row, (a, b) in enumerate(zip(found.bounds.tolist(), found.bounds[1:].tolist())):
                ids = np.append(found.ids[a:b], np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for k, (x, y) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((row, k, x, y - x, zlib.crc32(ids[x:y].tobytes())))
            row, *columns = (np.array(x, np.int64) for x in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + block.first)), *map(pa.array, columns)],
                                             names=["id", "piece", "start", "length", "ids_crc32"])


def plan_sequences(counts: dict[int, int], capacity: int, max_documents: int, max_attention: int,
                   weights: tuple[float, float, float]) -> list[tuple[int, int, int, int, int]]:
    """Places for counted piece lengths: (length, first number, count, first sequence, offset).

    The pieces of a length that are numbered from ``first number`` on go to as many sequences in a row, at
    ``offset``. Open sequences with equal residual capacities are one row of ``bins``; a length is
    added to the row whose weighted residual is then smallest.
    """
    scale = np.array(weights) / np.array([capacity, max_documents, max_attention])
    bins = np.zeros((0, 5), np.int64)  # residual tokens, documents and attention; first sequence; how many
    places, used = [], 0
    for length in sorted(counts, reverse=True):
        left, number = counts[length], 0
        need = np.array([length, 1, length * length])
        while left:
            residual = bins[:, :3] - need
            fits = np.flatnonzero((residual >= 0).all(axis=1))
            if not len(fits):
                each = min(capacity // length, max_documents, max_attention // (length * length))
                bins = np.vstack((bins, [[capacity, max_documents, max_attention, used, max(1, left // each)]]))
                used += int(bins[-1, 4])
                continue
            best = fits[np.linalg.norm(residual[fits] * scale, axis=1).argmin()]
            n = min(left, int(bins[best, 4]))
            places.append((length, number, n, int(bins[best, 3]), capacity - int(bins[best, 0])))
            if n < bins[best, 4]:
                bins = np.vstack((bins, bins[best] + [0, 0, 0, n, -n]))
            bins[best, 4] = n
            bins[best, :3] -= need
            left, number = left - n, number + n
        bins = bins[(bins[:, 0] > 0) & (bins[:, 1] > 0)]
    return places


def pack_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
               end_id: int = 2, max_documents: int | None = None, max_attention: int | None = None,
               weights: tuple[float, float, float] = (1.0, 0.01, 0.01)) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32, sequence_id and offset.

    A text's ids (byte-level BPE by ``rank_file``) end with ``end_id``. Texts longer than
    ``capacity`` are cut into pieces of that length, of which the first may be shorter; no
    other is cut. Null and empty texts are the end id alone. By default only the tokens
    limit a sequence. Repeated rows are packed as often as they occur; an
    empty table gives an empty result. Other columns are ignored.
    """
    spark = docs.sparkSession
    max_documents = max_documents or capacity
    max_attention = max_attention or capacity * capacity
    if max_attention < capacity * capacity:
        raise ValueError("max_attention must allow a sequence that is one whole piece")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]
    folder = run_folder(spark, "packing")
    shared = spark.sparkContext.broadcast(read_ranks(rank_file))
    pieces = texts.mapInArrow(partial(_pieces, shared=shared, capacity=capacity, end_id=end_id),
                              f"id {kind}, piece long, start long, length long, ids_crc32 long")
    pieces = write_and_read(pieces, f"{folder}/pieces")

    # Number the pieces of each length: within small groups first, then by the sizes of the groups before.
    groups = max(1, pieces.count() // 50_000)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    by_length = "PARTITION BY length ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    before = sizes.select("length", "part", F.coalesce(F.expr(f"sum(n) OVER ({by_length})"), F.lit(0)).alias("before"))
    numbered = pieces.withColumn("number", F.expr(
        "row_number() OVER (PARTITION BY length, part ORDER BY id, piece, ids_crc32) - 1"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity, max_documents, max_attention, weights)
    table = spark.createDataFrame(
        [(length, [(a, n, s, o) for x, a, n, s, o in plan if x == length]) for length in counts],
        "length long, places array<struct<a: long, n: long, sequence: long, offset: long>>")
    place = F.filter("places", lambda p: (p["a"] <= F.col("number")) & (F.col("number") < p["a"] + p["n"]))[0]
    return (numbered.join(before, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
            .join(F.broadcast(table), "length").withColumn("place", place)
            .select(F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
                    (F.col("place.sequence") + F.col("number") - F.col("place.a")).alias("sequence_id"),
                    F.col("place.offset").alias("offset")))
