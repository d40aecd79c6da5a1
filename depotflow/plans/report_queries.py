"""Queries over the defective-stock report and its parts.

Each function takes a Spark session and the folder holding the source
tables and returns a lazy DataFrame; ``as_of`` and the filter values come
from ``params.DEFAULT_REPORT`` unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions import columns as C
from depotflow.functions.messages import request_bodies
from depotflow.operators import defects, keys, stock
from depotflow.params import DEFAULT_REPORT, LOOKUP_BATCH_SIZE, ReportParams
from depotflow.plans.backfill import monthly_reports
from depotflow.plans.changes import changed_documents
from depotflow.plans.defective_stock import StockReport
from depotflow.sources.tables import Sources


def _report(spark: SparkSession, data_dir: str, params: ReportParams | None = None, by_branch: bool = False):
    return StockReport(Sources(spark, data_dir), params or DEFAULT_REPORT, by_branch=by_branch)


def current_stock_rows(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Current-period register rows of one branch and one status."""
    return _report(spark, data_dir, params).stock


def stock_with_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register row with product name and code and storehouse name."""
    s = Sources(spark, data_dir)
    return stock.attach_catalogue(s.stock_register, s.products, s.storehouses)


def stock_with_intake_lines(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Current defective register rows, once per intake line of their item, with the intake time."""
    s = Sources(spark, data_dir)
    return stock.attach_intake_lines(_report(spark, data_dir, params).stock, s.intake_lines, s.intake_docs,
                                     params.intake_operation)


def balance_groups(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Balance groups of current defective stock, all quantities."""
    return _report(spark, data_dir, params).balances


def positive_balance_groups(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Balance groups whose summed quantity is above zero."""
    return _report(spark, data_dir, params).positive


def latest_intake_times(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Latest intake time of every item with an intake-operation line."""
    s = Sources(spark, data_dir)
    return stock.latest_intake(s.intake_lines, s.intake_docs, params.intake_operation)


def defect_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every defect line with its header."""
    s = Sources(spark, data_dir)
    return defects.header_lines(s.defect_docs, s.defect_lines)


def documents_after_intake(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Posted op and sog lines paired with balance groups whose intake is strictly earlier."""
    r = _report(spark, data_dir, params)
    s = Sources(spark, data_dir)
    return defects.documents_after_intake(s.defect_docs, s.defect_lines, r.balances,
                                          [params.op_operation, params.sog_operation])


def latest_document_lines(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Lines at the latest qualifying document time per balance item and operation."""
    return _report(spark, data_dir, params).latest().select(*defects.LATEST_COLUMNS)


def latest_documents_side_by_side(spark: SparkSession, data_dir: str,
                                  params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Each balance group with its latest op and sog documents."""
    return _report(spark, data_dir, params).roles().select(
        "nomenclatureguid", "item_key", "storehouse", "quantity", "intake_ts", "op_doc_id", "date_doc_op",
        "op_serial", "sog_doc_id", "date_doc_sog", "sog_serial")


def status_ages(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Days since each group's last status, by sog, then op, then intake priority."""
    r = _report(spark, data_dir, params)
    return r.roles().select(
        "item_key", "date_doc_op", "date_doc_sog", "intake_ts",
        C.status_age("date_doc_sog", "date_doc_op", "intake_ts", r.as_of_col).alias("time_since_last_status"))


def report_serials(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Each group's serial: the op document's, else the sog document's, lower-cased."""
    return _report(spark, data_dir, params).roles().select(
        "item_key", "op_serial", "sog_serial", C.first_serial_lower("op_serial", "sog_serial").alias("serialnumber"))


def defective_stock_report(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """The defective-stock report of one branch."""
    return _report(spark, data_dir, params).report


def defective_stock_report_all_branches(spark: SparkSession, data_dir: str,
                                        params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """The defective-stock report of every branch, ``branch_id`` first."""
    return _report(spark, data_dir, params, by_branch=True).report


def report_product_keys(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """The report's product GUIDs as text, one per report row."""
    return _report(spark, data_dir, params).report.select(
        C.key_to_string("nomenclatureguid").alias("nomenclatureguid_text"))


def rows_with_serial(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Report rows with a serial number (product and serial only)."""
    return keys.drop_null_keys(_report(spark, data_dir, params).report)


def lookup_keys(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Distinct (product, serial) lookup keys of the report."""
    return keys.distinct_keys(_report(spark, data_dir, params).report)


def lookup_key_count(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Number of lookup keys and the fewest calls needed at 100 keys per call."""
    return keys.row_count(lookup_keys(spark, data_dir, params), LOOKUP_BATCH_SIZE)


def lookup_batches(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Lookup keys with a batch id; each batch holds 1 to 100 keys."""
    return keys.batch_keys(lookup_keys(spark, data_dir, params), LOOKUP_BATCH_SIZE)


def lookup_request_bodies(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """One JSON request body per lookup batch."""
    return request_bodies(lookup_batches(spark, data_dir, params)).select("batch_id", "body")


def defect_document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Human-readable label of each defect document."""
    return Sources(spark, data_dir).defect_docs.select(
        "doc_id", C.document_label("number", "doc_ts").alias("doc_label"))


def defect_document_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-first 24-hour text of each defect document's time."""
    return Sources(spark, data_dir).defect_docs.select("doc_id", C.format_day_first("doc_ts").alias("doc_ts_text"))


def defect_document_ages(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Calendar days from each defect document's date to the run date."""
    as_of = params.as_of if params.as_of is not None else C.local_now()
    return Sources(spark, data_dir).defect_docs.select("doc_id", C.days_since("doc_ts", as_of).alias("days"))


def distinct_serial_estimate(spark: SparkSession, data_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Estimated number of distinct lower-cased serials in the defect lines (HyperLogLog++).

    One pass with a fixed-size sketch per task; the 1 % standard error keeps
    the estimate well inside 3 % of the exact count.
    """
    lines = Sources(spark, data_dir).defect_lines
    return lines.where(F.col("serial").isNotNull()).agg(
        F.approx_count_distinct(F.lower("serial"), relative_sd).cast("double").alias("n_estimate"))


def defective_stock_by_period(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Register totals of the defective status per period and branch: amount, quantity and row count.

    Tracks defective stock month over month (the current-balance period
    included); one partial-then-final aggregate over the register.
    """
    reg = Sources(spark, data_dir).stock_register.where(F.col("status_id") == F.lit(params.status_id))
    return reg.groupBy("period", "branch_id").agg(
        F.sum("amount").cast(stock.AMOUNT).alias("amount"),
        F.sum("quantity").cast(stock.QUANTITY).alias("quantity"),
        F.count(F.lit(1)).alias("rows"))


def defect_document_ages_now(spark: SparkSession, data_dir: str, zone: str = "Europe/Moscow") -> DataFrame:
    """Each defect document's age in days at the current wall-clock time of ``zone``.

    The clock is read once on the Spark driver and used as one literal for
    every row, so the whole run sees the same ``load_date``.
    """
    now = C.local_now(zone)
    return Sources(spark, data_dir).defect_docs.select(
        "doc_id", C.ntz_literal(now).alias("load_date"), C.days_since("doc_ts", now).alias("days"))


def monthly_stock_reports(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """The report of every branch for each past month, as it stood when the month ended."""
    return monthly_reports(Sources(spark, data_dir), params)


def defect_status_changes(spark: SparkSession, data_dir: str, last_run: str = "2024-07-01 00:00:00",
                          params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Items whose latest defect documents changed between ``last_run`` and the report's run time."""
    return changed_documents(Sources(spark, data_dir), params, last_run, params.as_of)
