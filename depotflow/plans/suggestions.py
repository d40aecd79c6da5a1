"""Likely suppliers of defective stock that no lookup answer covers, from answered items of the same batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.messages import answers
from depotflow.operators.stock import ONCE
from depotflow.params import ReportParams
from depotflow.plans.defective_stock import StockReport
from depotflow.plans.supplier_fact import usable_answers
from depotflow.session import run_folder, write_and_read


def item_suppliers(sources) -> DataFrame:
    """Distinct (item, supplier): an answer names a product and a serial of the item, in any letter case."""
    named = usable_answers(answers(sources.supplier_replies)).select(
        F.col("nomenclature_id").alias("product_id"), F.lower("sn").alias("serial"), "supplier_id").distinct()
    products = sources.stock_register.select("item_key", "product_id").distinct()
    serials = sources.defect_lines.select("item_key", F.lower("serial").alias("serial")).distinct()
    # By item first: a common product or serial alone would pair too many rows.
    return products.join(serials, "item_key").join(named, ["product_id", "serial"]).select("item_key", "supplier_id").distinct()


def missing_suppliers(sources, params: ReportParams) -> DataFrame:
    """Per item on hand without a supplier: the one that most answered items of its batches have, with its votes and all votes.

    Each batch that an item shares with an answered one gives a vote. Among
    equals the smallest supplier id wins; without votes the supplier is null.
    """
    spark = sources.stock_register.sparkSession
    known = write_and_read(item_suppliers(sources), f"{run_folder(spark, 'suggestions')}/known")
    on_hand = StockReport(sources, params, by_branch=True, amounts=ONCE).positive.where("item_key IS NOT NULL").select("item_key").distinct()
    missing = on_hand.join(known, "item_key", "left_anti")
    batches = sources.defect_lines.select("item_key", "batch_id").distinct()
    per_batch = batches.join(known, "item_key").groupBy("batch_id", "supplier_id").agg(F.count("*").alias("votes"))
    votes = missing.join(batches, "item_key", "left").join(per_batch, "batch_id", "left").groupBy("item_key", "supplier_id").agg(
        F.coalesce(F.sum("votes"), F.lit(0)).alias("votes"))
    # An item's row without supplier (a batch without answers) has no votes and comes last.
    best = F.min(F.struct((-F.col("votes")).alias("less"), F.col("supplier_id")))
    return votes.groupBy("item_key").agg(best.alias("best"), F.sum("votes").alias("all_votes")).select(
        "item_key", F.col("best.supplier_id").alias("supplier_uuid"), (-F.col("best.less")).alias("votes"), "all_votes")
