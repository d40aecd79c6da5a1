"""Where defective items come from and go to between periods and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def defective_stock_flow(register: DataFrame, status_id: str) -> DataFrame:
    """Per branch and period: items at its start and end, and how many were new, moved in, moved out or gone.

    An item is at a branch if its quantities there add up to more than zero.
    Periods follow each other as the register's own periods do. Items without
    a key are left out.
    """
    periods = register.select("period").distinct()  # one a month
    following = periods.select("period", F.lead("period").over(Window.orderBy("period")).alias("next"))
    held = register.where((F.col("status_id") == status_id) & F.col("item_key").isNotNull()).groupBy("item_key", "branch_id", "period").agg(
        F.sum("quantity").alias("quantity")).where("quantity > 0").join(following, "period")
    # Each stay is seen twice: at the end of its own period and at the start of the next.
    seen = F.explode(F.array(F.struct(F.col("period").alias("at"), F.lit(True).alias("end")), F.struct(F.col("next").alias("at"), F.lit(False).alias("end"))))
    places = held.select("item_key", "branch_id", seen.alias("s")).where("s.at IS NOT NULL").groupBy("item_key", F.col("s.at").alias("period"), "branch_id").agg(
        F.max(~F.col("s.end")).alias("before"), F.max("s.end").alias("after"))
    item = Window.partitionBy("item_key", "period")
    places = places.withColumns({"any_before": F.max("before").over(item), "any_after": F.max("after").over(item)})
    counts = {
        "opening_items": "before", "new_items": "after AND NOT any_before", "moved_in": "after AND NOT before AND any_before",
        "moved_out": "before AND NOT after AND any_after", "gone_items": "before AND NOT any_after", "closing_items": "after"}
    return places.groupBy("branch_id", "period").agg(*[F.count(F.when(F.expr(test), 1)).alias(name) for name, test in counts.items()])
