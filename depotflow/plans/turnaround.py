"""How long defective items wait for their op and sog documents, by month of intake."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.quantiles import exact_quantiles
from depotflow.params import ReportParams
from depotflow.session import run_folder, write_and_read

HOUR, DAY = 3_600_000_000, 86_400_000_000.0


def intake_cases(sources, params: ReportParams) -> DataFrame:
    """One row per item and distinct intake time, with its first op and first sog document's time.

    A document belongs to the item's last intake before it. Times are deduplicated
    before they meet by item, so repeated lines change nothing.
    """
    lines = sources.intake_lines.select("doc_id", "item_key")
    intake = lines.join(sources.intake_docs.where(F.col("operation") == params.intake_operation).select("doc_id", "doc_ts"), "doc_id")
    docs = sources.defect_docs.where(F.col("posted") & F.col("operation").isin(params.op_operation, params.sog_operation))
    later = sources.defect_lines.select("doc_id", "item_key").join(docs.select("doc_id", "doc_ts", "operation"), "doc_id")
    events = intake.select("item_key", "doc_ts", F.lit("").alias("operation")).union(later.select("item_key", "doc_ts", "operation"))
    is_intake = F.col("operation") == ""
    # At equal times a document comes first: it belongs to the earlier intake.
    so_far = Window.partitionBy("item_key").orderBy("doc_ts", is_intake)
    events = events.where("item_key IS NOT NULL").distinct().withColumn("intake_ts", F.last(F.when(is_intake, F.col("doc_ts")), True).over(so_far))
    return events.where("intake_ts IS NOT NULL").groupBy("item_key", "intake_ts").agg(
        F.min(F.when(F.col("operation") == params.op_operation, F.col("doc_ts"))).alias("op_ts"),
        F.min(F.when(F.col("operation") == params.sog_operation, F.col("doc_ts"))).alias("sog_ts"))


def _micros(start: str, end: str):
    """Microseconds between two wall-clock times, whatever the session's time zone."""
    return ((F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")


def defect_turnaround(sources, params: ReportParams) -> DataFrame:
    """Per month of intake: cases, those still waiting, and median and 90th percentile of days to the first op and sog document."""
    cases = intake_cases(sources, params).select(
        F.trunc("intake_ts", "month").alias("intake_month"), _micros("intake_ts", "op_ts").alias("op"), _micros("intake_ts", "sog_ts").alias("sog"))
    cases = write_and_read(cases, f"{run_folder(cases.sparkSession, 'turnaround')}/cases")
    months = cases.groupBy("intake_month").agg(
        F.count("*").alias("cases"), F.count(F.when(F.col("op").isNull() & F.col("sog").isNull(), 1)).alias("waiting_cases"),
        F.count("op").alias("op_cases"), F.count("sog").alias("sog_cases"))
    for kind in ("op", "sog"):
        months = months.join(exact_quantiles(cases, ["intake_month"], kind, {f"{kind}_median": 0.5, f"{kind}_p90": 0.9}, HOUR), "intake_month", "left")
    return months.select("intake_month", "cases", "waiting_cases", *[
        c for kind in ("op", "sog") for c in (f"{kind}_cases", *((F.col(f"{kind}_{q}") / DAY).alias(f"{kind}_{q}_days") for q in ("median", "p90")))])
