"""How far the supplier fact's amounts exceed the stock register's, per branch, and at which step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import first_serial_lower
from depotflow.functions.messages import answers
from depotflow.operators.stock import AMOUNT, ONCE
from depotflow.params import ReportParams
from depotflow.plans.claims import GROUP
from depotflow.plans.defective_stock import StockReport
from depotflow.plans.supplier_fact import usable_answers


def amount_reconciliation(sources, params: ReportParams) -> DataFrame:
    """Per branch: balances, report rows and fact rows with their amounts, beside the register's own amount.

    Intake lines inflate ``balance_amount``, documents of the same time
    ``report_amount``, and repeated answers ``fact_amount``. The fact's rows are
    counted, not made: each report row weighs as much as it has answers.
    """
    once = StockReport(sources, params, by_branch=True, amounts=ONCE).positive.groupBy("branch_id").agg(F.sum("amount").cast(AMOUNT).alias("register_amount"))
    report = StockReport(sources, params, by_branch=True)
    rows = report.roles(report.positive).withColumn("serial", first_serial_lower("op_serial", "sog_serial"))
    answered = usable_answers(answers(sources.supplier_replies)).groupBy(
        F.col("nomenclature_id").alias("nomenclatureguid"), F.col("sn").alias("serial")).agg(F.count("*").alias("n"))
    groups = rows.join(answered, ["nomenclatureguid", "serial"], "left").groupBy(*GROUP).agg(
        F.max("amount").alias("amount"), F.count("*").alias("rows"), F.sum(F.coalesce("n", F.lit(1))).alias("facts"))

    def total(times=None):
        return F.sum("amount" if times is None else F.col("amount") * F.col(times)).cast(AMOUNT)

    branches = groups.groupBy("branch_id").agg(
        F.count("*").alias("balances"), F.sum("rows").alias("report_rows"), F.sum("facts").alias("fact_rows"),
        total().alias("balance_amount"), total("rows").alias("report_amount"), total("facts").alias("fact_amount"))
    return branches.join(once, "branch_id").select(
        "branch_id", "balances", "report_rows", "fact_rows", "register_amount", "balance_amount", "report_amount", "fact_amount")
