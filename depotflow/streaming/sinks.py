"""Exactly-once sinks for streaming views, built on ``foreachBatch``.

Each micro-batch is written to its own folder ``<root>/epoch=<n>`` with
overwrite, so a batch replayed after a restart replaces its own earlier
output instead of adding to it; together with the query's checkpoint this
gives exactly-once results across restarts.

Two ways of reading the log back:

* ``read_appended``: every row of every batch (append-only outputs such as
  parsed replies);
* ``read_latest``: per key, the rows of the latest batch that emitted that
  key (running aggregates and per-key state that is re-emitted whole).

``compact`` folds the log up to its newest committed batch into one
snapshot under ``<root>/_compacted/upto=<n>``; readers then take that
snapshot plus only the batches after ``n`` (pruned by the batch column), so
reading a long-running view no longer reads every batch ever written. The
batch folders themselves are kept: retention is the owner's decision.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.sources import files

BATCH = "epoch"


def batch_log(root: str):
    """``foreachBatch`` function writing each micro-batch to ``root/epoch=<n>``, replacing a replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")

    return write


COMPACTED = "_compacted"


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])


def _numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Sorted numbers ``n`` of the sub-folders ``<prefix>=<n>`` of ``folder``, committed or not."""
    found = []
    for name in files.list_names(spark, folder):
        head, _, tail = name.partition("=")
        if head == prefix and tail.isdigit():
            found.append(int(tail))
    return sorted(found)


def _newest_committed(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """The highest ``n`` whose folder ``<prefix>=<n>`` holds a committed write, checked from the top down."""
    for n in reversed(_numbers(spark, folder, prefix)):
        if files.committed(spark, f"{folder}/{prefix}={n}"):
            return n
    return None


def _snapshot(spark: SparkSession, root: str) -> int | None:
    """Last batch folded into the newest committed compaction of ``root``, if any."""
    return _newest_committed(spark, f"{root}/{COMPACTED}", "upto")


def _read(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The log's rows with their batch number: the newest snapshot, if any, plus the batches after it.

    Batch folders already folded into the snapshot may have been removed
    by the table's owner; only the newer ones are needed.
    """
    full = _with_batch(schema)
    upto = _snapshot(spark, root)
    if upto is None:
        return spark.read.schema(full).option("basePath", root).parquet(f"{root}/{BATCH}=*")
    snapshot = spark.read.schema(full).parquet(f"{root}/{COMPACTED}/upto={upto}")
    newer = [n for n in _numbers(spark, root, BATCH) if n > upto]
    if not newer:
        return snapshot
    batches = spark.read.schema(full).option("basePath", root).parquet(f"{root}/{BATCH}=*")
    return snapshot.unionByName(batches.where(F.col(BATCH) > F.lit(upto)))


def _latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch per key, by a grouped maximum joined back (null keys form one group)."""
    renamed = [f"_k{i}" for i in range(len(keys))]
    last = df.groupBy(*keys).agg(F.max(BATCH).alias("_last")).toDF(*renamed, "_last")
    cond = [df[k].eqNullSafe(last[r]) for k, r in zip(keys, renamed)] + [df[BATCH] == last["_last"]]
    return df.join(last, cond, "inner").select(*df.columns)


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written to the log at ``root``."""
    return _read(spark, root, schema).select(*schema.names)


def read_latest(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """For each key, the rows of the latest micro-batch that emitted it (null keys form one group)."""
    return _latest_rows(_read(spark, root, schema), keys).select(*schema.names)


def compact(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str] | None = None,
            keep: Callable[[DataFrame], DataFrame] | None = None) -> int | None:
    """Fold the log at ``root`` up to its newest committed batch into one snapshot; return that batch.

    With ``keys`` only the latest rows per key are kept (for logs read with
    ``read_latest``); without, every row is (for ``read_appended``), or those
    that ``keep`` selects because readers will still need them. Rows
    keep their batch number, so later batches still override them. A
    compaction stopped halfway leaves no ``_SUCCESS`` marker and is ignored
    by readers; rerunning it rewrites the same folder. Returns ``None`` when
    the log has neither a committed batch nor a snapshot.
    """
    upto = _newest_committed(spark, root, BATCH)
    done = _snapshot(spark, root)
    if upto is None or (done is not None and upto <= done):
        return done
    rows = _read(spark, root, schema).where(F.col(BATCH) <= F.lit(upto))
    if keys is not None:
        rows = _latest_rows(rows, keys)
    if keep is not None:
        rows = keep(rows)
    rows.write.mode("overwrite").parquet(f"{root}/{COMPACTED}/upto={upto}")
    return upto


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything available, then raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
