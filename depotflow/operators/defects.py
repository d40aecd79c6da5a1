"""Defect-document operators: header/line pairing, documents after intake,
latest documents per item and operation, and the side-by-side role join.

``latest_documents`` finds, per (item, operation), the latest posted
document strictly after the item's intake, and returns every line at that
time (ties and unposted documents at that time included). It never
windows over an item: the maximum is a partial-then-final aggregate, and
the winning rows are fetched by an equi-join on (item, operation, time).
A hot item therefore never lands whole in one task.

Because the intake time depends on the item alone, "latest document after
intake" equals "latest document overall, if it is after intake": the
aggregate runs over the posted lines first and the intake test is applied
to one row per (item, operation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import document_label

LATEST_COLUMNS = ["doc_id", "doc_label", "operation", "doc_ts", "batch_id", "item_key", "serial"]


def header_lines(defect_docs: DataFrame, defect_lines: DataFrame) -> DataFrame:
    """Every defect line paired with its header; lines without a header are dropped."""
    h = defect_docs.select(F.col("doc_id").alias("_hid"), "number", "doc_ts", "operation", "posted", "changed_at")
    return (
        defect_lines.join(h, defect_lines["doc_id"] == h["_hid"], "inner")
        .select("doc_id", "line_no", "item_key", "batch_id", "serial", "number", "doc_ts", "operation", "posted",
                "changed_at")
    )


def documents_after_intake(defect_docs: DataFrame, defect_lines: DataFrame, balances: DataFrame,
                           operations: Sequence[str]) -> DataFrame:
    """Posted lines of ``operations`` paired with every balance group of the same item
    whose intake time is strictly earlier than the document.

    A null intake time or item matches nothing. An item in several groups
    pairs once per group.
    """
    h = header_lines(defect_docs.where(F.col("operation").isin(list(operations)) & F.col("posted")), defect_lines)
    g = balances.select(F.col("item_key").alias("_gk"), "intake_ts")
    return (
        h.join(g, (h["item_key"] == g["_gk"]) & (h["doc_ts"] > g["intake_ts"]), "inner")
        .select("item_key", "doc_id", "operation", "doc_ts", "intake_ts")
    )


def latest_documents(defect_docs: DataFrame, defect_lines: DataFrame, items: DataFrame,
                     operations: Sequence[str], materialize=None) -> DataFrame:
    """Lines at the latest qualifying document time per (item, operation), ties kept.

    ``items`` holds ``item_key, intake_ts`` with one row per item. A
    qualifying document is posted, of one of ``operations`` and strictly
    after the item's intake. Every line of that item in a document of that
    operation at that time is returned, whether or not it is posted.

    The lines of the items paired with their headers feed both the maximum
    and the fetch of the winning lines; ``materialize`` (e.g.
    ``session.materialize``) computes that pairing once, so the line table
    is scanned and joined once instead of twice.
    """
    docs = defect_docs.where(F.col("operation").isin(list(operations))).select(
        F.col("doc_id").alias("_hid"), "number", "doc_ts", "operation", "posted")
    lines = defect_lines.select("doc_id", "item_key", "batch_id", "serial").join(
        items.select("item_key"), "item_key", "left_semi")
    paired = lines.join(docs, lines["doc_id"] == docs["_hid"], "inner").drop("_hid")
    if materialize is not None:
        paired = materialize(paired)
    newest = (
        paired.where(F.col("posted"))
        .groupBy("item_key", "operation").agg(F.max("doc_ts").alias("_latest"))
        .join(items.select(F.col("item_key").alias("_ik"), "intake_ts"), F.col("item_key") == F.col("_ik"), "inner")
        .where(F.col("_latest") > F.col("intake_ts"))
        .select(F.col("item_key").alias("_mk"), F.col("operation").alias("_mop"), "_latest")
    )
    return (
        paired.join(newest, (paired["item_key"] == newest["_mk"]) & (paired["operation"] == newest["_mop"])
                    & (paired["doc_ts"] == newest["_latest"]), "inner")
        .select("doc_id", document_label("number", "doc_ts").alias("doc_label"), "operation", "doc_ts",
                "batch_id", "item_key", "serial")
    )


def role_join(groups: DataFrame, latest: DataFrame, op_operation: str, sog_operation: str) -> DataFrame:
    """Each group with its latest op and latest sog documents side by side.

    Left joins on the item: a group without a document of a kind keeps one
    row with nulls for it; ties multiply (two op rows and three sog rows
    give six rows).
    """
    def role(operation: str, prefix: str, label: str, ts: str) -> DataFrame:
        return latest.where(F.col("operation") == F.lit(operation)).select(
            F.col("item_key").alias(f"_{prefix}_key"),
            F.col("doc_id").alias(f"{prefix}_doc_id"),
            F.col("doc_label").alias(label),
            F.col("doc_ts").alias(ts),
            F.col("serial").alias(f"{prefix}_serial"),
        )

    a = role(op_operation, "op", "doc_op", "date_doc_op")
    b = role(sog_operation, "sog", "doc_sog", "date_doc_sog")
    return (
        groups.join(a, groups["item_key"] == a["_op_key"], "left")
        .join(b, groups["item_key"] == b["_sog_key"], "left")
        .drop("_op_key", "_sog_key")
    )
