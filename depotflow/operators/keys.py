"""Lookup keys of the supplier enrichment: selection, deduplication, counting and batching.

``batch_keys`` numbers the keys 1..n in a fixed order without a global sort
and without an extra pass: keys are hashed into ``buckets`` buckets and
ranked inside each bucket by an ordered window; the bucket sizes give each
bucket's offset by a running sum over at most ``buckets`` rows, which is
broadcast (its size is bounded by ``buckets``, not by the data). A key's
batch is ``(offset + rank - 1) // size``, so every batch but the last holds
exactly ``size`` keys and the split depends only on the key values, the
same on every run whatever the partitioning of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions.columns import key_to_string

BUCKETS = 1024


def drop_null_keys(report: DataFrame) -> DataFrame:
    """Product and serial of report rows that have a serial (empty and blank serials stay)."""
    return report.select("nomenclatureguid", "serialnumber").where(F.col("serialnumber").isNotNull())


def distinct_keys(report: DataFrame) -> DataFrame:
    """One lookup key per distinct (product, serial) pair of rows with a serial.

    The product GUID becomes text; a null product stays null.
    """
    return (
        drop_null_keys(report)
        .select(key_to_string("nomenclatureguid").alias("nomenclature_guid"),
                F.col("serialnumber").alias("serial_number"))
        .distinct()
    )


def row_count(keys: DataFrame, batch_size: int = 100) -> DataFrame:
    """One row: ``n`` keys and ``min_batches`` = ceil(n / batch_size), both 0 when empty."""
    return keys.agg(F.count(F.lit(1)).alias("n")).select(
        F.col("n").cast("bigint"),
        F.ceil(F.col("n") / F.lit(batch_size)).cast("bigint").alias("min_batches"),
    )


def batch_keys(keys: DataFrame, size: int = 100, buckets: int = BUCKETS) -> DataFrame:
    """Each distinct key with a ``batch_id``; every batch holds 1 to ``size`` keys."""
    cols = keys.columns
    order = [F.col(c).asc_nulls_first() for c in cols]
    ranked = (
        keys.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy("_bucket").agg(F.max("_rank").alias("_n"))
        .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .select(*cols, F.floor((F.col("_offset") + F.col("_rank") - 1) / F.lit(size)).cast("bigint").alias("batch_id"))
    )
