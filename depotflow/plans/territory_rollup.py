"""Defective stock on hand rolled up the branch dimension's territories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.stock import AMOUNT, ONCE, QUANTITY
from depotflow.params import ReportParams
from depotflow.plans.defective_stock import StockReport

LEVELS = [("fk_division", "division_name"), ("fk_rrs_lvl_1", "rrs_lvl_1_name"), ("fk_rrs_lvl_2", "rrs_lvl_2_name")]


def stock_by_territory(sources, params: ReportParams, dimension: DataFrame, branch_links: DataFrame) -> DataFrame:
    """Totals for the chain (level 0), each division (1) and the two levels of territories below (2, 3).

    ``branch_links`` says which ``id_branch`` of the dimension a register's
    ``branch_id`` is. Balances of a branch without exactly one row in the
    dimension count in the chain's row and, on each other level, in one row
    without territories. Every register row counts once.
    """
    territory = [c for level in LEVELS for c in level]
    single = dimension.groupBy("id_branch").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in territory]).where("n = 1")
    places = branch_links.join(single, "id_branch").select("branch_id", *territory)
    held = StockReport(sources, params, by_branch=True, amounts=ONCE).positive.groupBy("branch_id", "item_key").agg(
        F.count("*").alias("balances"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"), F.min("intake_ts").alias("intake_ts"))
    rows = held.join(places, "branch_id", "left").withColumn("level", F.explode(F.array(*map(F.lit, range(len(LEVELS) + 1)))))
    known = [F.when(F.col("level") > depth, F.col(c)).alias(c) for depth, level in enumerate(LEVELS) for c in level]
    return rows.select("level", *known, *held.columns).groupBy("level", *territory).agg(
        F.count_distinct("branch_id").alias("branches"), F.sum("balances").alias("balances"), F.count_distinct("item_key").alias("items"),
        F.sum("quantity").cast(QUANTITY).alias("quantity"), F.sum("amount").cast(AMOUNT).alias("amount"), F.min("intake_ts").alias("oldest_intake"))
