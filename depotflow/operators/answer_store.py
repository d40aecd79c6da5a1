"""Answers of the supplier lookup service, kept so that a run need not ask again for keys already answered.

The store holds one row per product, serial and supplier: when that supplier
was first and last named, and its newest answer's place among all answers.
Each of these is a minimum or maximum, so replies can be merged in any order,
late or twice, and give the same store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.messages import answers
from depotflow.sources.published import PublishedTable

KEY = ["nomenclature_id", "serial"]


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY, "supplier_id").agg(F.min("first_answered_at").alias("first_answered_at"), F.max("newest").alias("newest"))


class AnswerStore:
    """The answers kept at ``root``; a merge is published as a whole or not at all."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = PublishedTable(spark, root)

    def merge(self, replies: DataFrame) -> None:
        """Add the complete answers of ``replies`` (reply_id, sent_at, http_status, body).

        Serials are kept in lower case, as the report writes them. Answers
        without a product, serial or supplier are left out.
        """
        found = answers(replies, keep=("reply_id", "sent_at")).dropna(subset=["nomenclature_id", "sn", "supplier_id"])
        rows = _newest(found.select("nomenclature_id", F.lower("sn").alias("serial"), "supplier_id", F.col("sent_at").alias("first_answered_at"),
                                    F.struct("sent_at", "reply_id", "element_index").alias("newest")))
        if self.table.exists():
            rows = _newest(self.table.read().unionByName(rows))
        self.table.make_live(self.table.write_snapshot(rows, uuid.uuid4().hex))

    def read(self) -> DataFrame:
        """One row per product and serial: the newest answer's supplier, first and last answer, number of different suppliers."""
        return self.table.read().groupBy(*KEY).agg(
            F.max_by("supplier_id", "newest").alias("supplier_uuid"), F.min("first_answered_at").alias("first_answered_at"),
            F.max("newest.sent_at").alias("last_answered_at"), F.count("*").alias("suppliers"))
