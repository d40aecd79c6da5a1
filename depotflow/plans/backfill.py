"""The defective-stock report of every branch for each past month, as it stood when the month ended.

All months are computed in one plan. Documents are first summed up per item
and month of the document; a running sum or maximum over an item's months
then tells what was known at each month's end. So no document is copied to
the months after it, and an item has at most one row per month, however many
documents it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depotflow.functions import columns as C
from depotflow.operators import defects, stock
from depotflow.params import ReportParams
from depotflow.plans.defective_stock import REPORT_COLUMNS
from depotflow.session import run_folder, write_and_read


def month_of(ts: str) -> Column:
    """The first day of a time's month."""
    return F.trunc(F.col(ts), "month")


def month_end(period: str) -> Column:
    """00:00 on the first day of the month after ``period``."""
    return F.add_months(month_of(period), 1).cast("timestamp_ntz")


def known_by_month(events: DataFrame, points: DataFrame, keys: Sequence[str], known: dict[str, Column]) -> DataFrame:
    """For each point (``keys``, period) what its events up to the end of that month add up to.

    ``events`` has one row per key and ``month`` (null: always known). ``known`` names aggregates over them.
    """
    asked = points.select(*keys, "period").withColumn("month", month_of("period"))
    rows = events.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("month")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = rows.select(*keys, "period", *(value.over(so_far).alias(name) for name, value in known.items()))
    return found.where(F.col("period").isNotNull())


def monthly_reports(sources, params: ReportParams) -> DataFrame:
    """The report's rows of all branches for every period but the current one, led by ``period``.

    Documents dated at or after a month's end count as not yet written,
    together with their lines; lines without any header always count.
    """
    folder = run_folder(sources.stock_register.sparkSession, "monthly-reports")
    register = sources.stock_register.where((F.col("period") != C.ntz_literal(params.period)) & (F.col("status_id") == params.status_id))
    points = write_and_read(register.select("item_key", "period").where("item_key IS NOT NULL").distinct(), f"{folder}/points")
    items = points.select("item_key").distinct()

    headers = sources.intake_docs.select("doc_id", "doc_ts", "operation")
    per_document = sources.intake_lines.join(items, "item_key", "left_semi").groupBy("item_key", "doc_id").agg(F.count("*").alias("n"))
    intake = per_document.join(headers, "doc_id", "left").groupBy("item_key", month_of("doc_ts").alias("month")).agg(
        F.sum("n").alias("n"), F.max(F.when(F.col("operation") == params.intake_operation, F.col("doc_ts"))).alias("ts"))
    intake = write_and_read(known_by_month(intake, points, ["item_key"], {"n_lines": F.sum("n"), "intake_ts": F.max("ts")}), f"{folder}/intake")
    balances = stock.balances_with_intake(register, sources.products, sources.storehouses, intake, ("item_key", "period"), ("period", "branch_id"))
    groups = write_and_read(stock.positive_balances(balances), f"{folder}/groups")

    operations = [params.op_operation, params.sog_operation]
    lines = defects.header_lines(sources.defect_docs.where(F.col("operation").isin(operations)),
                                 sources.defect_lines.join(items, "item_key", "left_semi"))
    lines = write_and_read(lines.withColumn("doc_label", C.document_label("number", "doc_ts")), f"{folder}/lines")
    posted = lines.where("posted").groupBy("item_key", "operation", month_of("doc_ts").alias("month")).agg(F.max("doc_ts").alias("ts"))
    asked = points.withColumn("operation", F.explode(F.array(*map(F.lit, operations))))
    newest = known_by_month(posted, asked, ["item_key", "operation"], {"doc_ts": F.max("ts")})
    newest = newest.join(intake, ["item_key", "period"]).where(F.col("doc_ts") > F.col("intake_ts")).select("item_key", "operation", "period", "doc_ts")
    latest = write_and_read(lines.join(newest, ["item_key", "operation", "doc_ts"]), f"{folder}/latest")

    def role(operation: str, kind: str) -> DataFrame:
        return latest.where(F.col("operation") == operation).select(
            "item_key", "period", F.col("doc_label").alias(f"doc_{kind}"), F.col("doc_ts").alias(f"date_doc_{kind}"), F.col("serial").alias(f"{kind}_serial"))

    rows = groups.join(role(params.op_operation, "op"), ["item_key", "period"], "left").join(role(params.sog_operation, "sog"), ["item_key", "period"], "left")
    rows = rows.withColumn("load_date", month_end("period"))
    derived = {
        "serialnumber": C.first_serial_lower("op_serial", "sog_serial"),
        "time_since_last_status": C.status_age("date_doc_sog", "date_doc_op", "intake_ts", F.col("load_date")),
        "sum_with_out_vat": F.col("amount"), "date_osnt": F.col("intake_ts"),
    }
    return rows.select("period", "branch_id", *(derived.get(c, F.col(c)).alias(c) for c in REPORT_COLUMNS))
