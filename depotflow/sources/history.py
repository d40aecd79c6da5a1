"""A table that keeps earlier versions of its rows.

Every row is one version of a key, valid from one snapshot's day to the day
of the first snapshot that no longer shows it so (null while it holds).
Merging writes a new table version beside the live one and switches a
pointer file, so a failed merge leaves the history as it was.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.operators.conform import ValidationError, duplicate_keys
from depotflow.sources.published import PublishedTable

VALIDITY = T.StructType().add("valid_from", T.DateType()).add("valid_to", T.DateType())


class VersionedTable:
    """The history at ``root`` of rows with columns ``schema``, one current version per ``key``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str):
        self.spark = spark
        self.columns = schema.names
        self.key = key
        self.table = PublishedTable(spark, root, T.StructType(schema.fields + VALIDITY.fields))

    def read(self) -> DataFrame:
        """All versions."""
        self.table.create_if_absent(self.table.schema)
        return self.table.read()

    def as_of(self, day: datetime.date) -> DataFrame:
        """The rows as they stood on ``day``."""
        holds = (F.col("valid_from") <= F.lit(day)) & F.coalesce(F.col("valid_to") > F.lit(day), F.lit(True))
        return self.read().where(holds).select(*self.columns)

    def merge(self, snapshot: DataFrame, day: datetime.date) -> bool:
        """Bring the history up to ``snapshot``, the complete rows of ``day``; True if anything changed.

        Two nulls count as the same value; text differs by case and white
        space. Keys that the snapshot no longer has are closed, and a key
        that comes back starts a new version. Merging a snapshot again
        changes nothing. A snapshot older than the newest version must equal
        the rows of its day, otherwise it is refused.
        """
        history, snapshot = self.read(), snapshot.select(*self.columns)
        bad = duplicate_keys(snapshot, self.key).limit(5).collect()
        if bad:
            raise ValidationError(f"{self.key} is null or repeated, for example: {[tuple(r) for r in bad]}")
        newest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
        if newest is not None and day <= newest:
            before = self.as_of(day)
            if before.exceptAll(snapshot).isEmpty() and snapshot.exceptAll(before).isEmpty():
                return False
            raise ValidationError(f"another snapshot of {day} or a later day is already merged")

        old = history.where("valid_to IS NULL").select(self.key, F.struct(*self.columns).alias("old"), "valid_from")
        new = snapshot.select(self.key, F.struct(*self.columns).alias("new"))
        pairs = old.join(new, self.key, "full").withColumn("same", F.col("old").eqNullSafe(F.col("new")))
        if pairs.where(~F.col("same")).isEmpty():
            return False
        today, none = F.lit(day), F.lit(None).cast("date")
        versions = F.array_compact(F.array(
            F.when(F.col("old").isNotNull(), F.struct(F.col("old").alias("row"), "valid_from", F.when(~F.col("same"), today).alias("valid_to"))),
            F.when(~F.col("same") & F.col("new").isNotNull(), F.struct(F.col("new").alias("row"), today.alias("valid_from"), none.alias("valid_to")))))
        current = pairs.select(F.inline(versions)).select("row.*", "valid_from", "valid_to")
        merged = history.where("valid_to IS NOT NULL").unionByName(current)
        self.table.make_live(self.table.write_snapshot(merged, f"{day}-{uuid.uuid4().hex}"))
        return True
