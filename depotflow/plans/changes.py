"""What changed in the items' latest defect documents from one run to the next.

A run sees the documents captured by its time, so a document dated before the
last run but captured after it is news if it is, or ties with, the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import ntz_literal
from depotflow.operators.defects import latest_documents
from depotflow.operators.stock import current_stock, item_intake
from depotflow.params import ReportParams
from depotflow.session import run_folder, write_and_read


def changed_documents(sources, params: ReportParams, last_run: str, this_run: str) -> DataFrame:
    """One row per item and operation whose set of latest documents differs between the runs.

    Covers the current defective items of every branch. Lines that repeat a
    document count once.
    """
    folder = run_folder(sources.stock_register.sparkSession, "document-changes")
    items = current_stock(sources.stock_register, params.period, None, params.status_id).select("item_key").dropna().distinct()
    items = item_intake(sources.intake_lines, sources.intake_docs, params.intake_operation, items).select("item_key", "intake_ts").dropna()
    items = write_and_read(items, f"{folder}/items")

    def winners(run: str, name: str) -> DataFrame:
        seen = sources.defect_docs.where(F.col("changed_at") <= ntz_literal(run))
        found = latest_documents(seen, sources.defect_lines, items, [params.op_operation, params.sog_operation])
        return found.select("item_key", "operation", "doc_id", F.col("doc_ts").alias(name)).distinct()

    both = winners(last_run, "previous_doc_ts").join(winners(this_run, "doc_ts"), ["item_key", "operation", "doc_id"], "full")
    counted = both.groupBy("item_key", "operation").agg(
        F.max("previous_doc_ts").alias("previous_doc_ts"), F.max("doc_ts").alias("doc_ts"), F.count("doc_ts").alias("documents"),
        F.count(F.when(F.col("previous_doc_ts").isNull(), 1)).alias("new_documents"), F.count(F.when(F.col("doc_ts").isNull(), 1)).alias("gone"))
    return counted.where("new_documents + gone > 0").drop("gone")
