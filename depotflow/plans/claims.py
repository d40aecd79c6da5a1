"""What each supplier has to take back: defective stock on hand, totalled per supplier over all branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.columns import first_serial_lower
from depotflow.functions.messages import answers
from depotflow.operators.stock import AMOUNT, ONCE, QUANTITY
from depotflow.params import ReportParams
from depotflow.plans.defective_stock import StockReport
from depotflow.session import run_folder, write_and_read

GROUP = ["branch_id", "product", "nomenclatureguid", "code", "item_key", "storehouse"]


def return_claims(sources, params: ReportParams) -> DataFrame:
    """Per supplier: balance groups, those that other suppliers are named for too, quantity, amount and oldest intake.

    A balance group counts once for every supplier that the recorded answers
    name for one of its serials, and once under null if they name none.
    Every register row counts once. Suppliers are attached to the groups'
    keys only, so repeated answers, documents or intake lines change no total.
    """
    folder = run_folder(sources.stock_register.sparkSession, "return-claims")
    report = StockReport(sources, params, by_branch=True, amounts=ONCE)
    rows = report.roles(report.positive).withColumn("serial", first_serial_lower("op_serial", "sog_serial"))
    groups = write_and_read(rows.select(*GROUP, "quantity", "amount", "intake_ts", "serial").distinct(), f"{folder}/groups")
    named = answers(sources.supplier_replies).where("supplier_id IS NOT NULL").select(
        F.col("nomenclature_id").alias("nomenclatureguid"), F.col("sn").alias("serial"), "supplier_id").distinct()
    matched = groups.join(named, ["nomenclatureguid", "serial"], "left")
    # A group's suppliers are few: those that answered for its latest serials.
    per_group = matched.groupBy(*GROUP, "quantity", "amount", "intake_ts").agg(F.collect_set("supplier_id").alias("suppliers"))
    claims = per_group.select("quantity", "amount", "intake_ts", F.size("suppliers").alias("n"), F.explode_outer("suppliers").alias("supplier_uuid"))
    return claims.groupBy("supplier_uuid").agg(
        F.count("*").alias("balances"), F.count(F.when(F.col("n") > 1, 1)).alias("disputed_balances"), F.sum("quantity").cast(QUANTITY).alias("quantity"),
        F.sum("amount").cast(AMOUNT).alias("amount"), F.min("intake_ts").alias("oldest_intake"))
