"""Queries that explain the defective stock: its flow, delays, amounts and missing suppliers.

Each function takes a Spark session and the folder holding the source tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from depotflow.params import DEFAULT_REPORT, ReportParams
from depotflow.plans import reconciliation, stock_flow, suggestions, turnaround
from depotflow.sources.tables import Sources


def defective_stock_flow(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Defective items that were new, moved or gone, per branch and period."""
    return stock_flow.defective_stock_flow(Sources(spark, data_dir).stock_register, params.status_id)


def defect_turnaround(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """Days from intake to the first op and sog documents, per month of intake."""
    return turnaround.defect_turnaround(Sources(spark, data_dir), params)


def fact_amount_reconciliation(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """The supplier fact's rows and amounts beside the stock register's, per branch."""
    return reconciliation.amount_reconciliation(Sources(spark, data_dir), params)


def missing_supplier_suggestions(spark: SparkSession, data_dir: str, params: ReportParams = DEFAULT_REPORT) -> DataFrame:
    """A likely supplier for each defective item on hand that no answer covers."""
    return suggestions.missing_suppliers(Sources(spark, data_dir), params)
