"""Stock-balance operators: current stock, catalogue lookups, intake and balances.

The balance of a group counts each register row once per intake line of its
item (of any operation), and once when the item has none. Joining register
rows to intake lines would materialise that product row by row; instead
``balance_sum`` aggregates the register per (product, item, storehouse) and
the intake lines per item first, then multiplies the partial sums by the
item's line count. The result is identical and every shuffle carries
pre-aggregated rows, so a hot product, item or branch costs one row per
task instead of one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.columns import ntz_literal

AMOUNT = T.DecimalType(38, 2)
QUANTITY = T.DecimalType(38, 3)


def current_stock(register: DataFrame, period, branch_id: str | None, status_id: str) -> DataFrame:
    """Register rows of one period, branch and status (exact text match).

    With ``branch_id=None`` all branches are kept. The predicates are plain
    comparisons with literals, so they reach the Parquet scan.
    """
    cond = (F.col("period") == ntz_literal(period)) & (F.col("status_id") == F.lit(status_id))
    if branch_id is not None:
        cond = cond & (F.col("branch_id") == F.lit(branch_id))
    return register.where(cond)


def attach_catalogue(register: DataFrame, products: DataFrame, storehouses: DataFrame) -> DataFrame:
    """Every register row with product name and code and storehouse name; unmatched rows survive."""
    p = products.select(F.col("product_id").alias("_pid"), F.col("name").alias("product_name"),
                        F.col("code").alias("product_code"))
    s = storehouses.select(F.col("storehouse_id").alias("_sid"), F.col("name").alias("storehouse_name"))
    return (
        register.join(p, register["product_id"] == p["_pid"], "left")
        .join(s, register["storehouse_id"] == s["_sid"], "left")
        .drop("_pid", "_sid")
    )


def intake_line_times(intake_lines: DataFrame, intake_docs: DataFrame, intake_operation: str) -> DataFrame:
    """Intake lines with ``intake_ts`` from a header of the intake operation, else null.

    Lines of other operations and lines without a header keep a null time.
    """
    docs = intake_docs.where(F.col("operation") == F.lit(intake_operation)).select(
        F.col("doc_id").alias("_hid"), F.col("doc_ts").alias("intake_ts"))
    return intake_lines.join(docs, intake_lines["doc_id"] == docs["_hid"], "left").drop("_hid")


def attach_intake_lines(stock: DataFrame, intake_lines: DataFrame, intake_docs: DataFrame,
                        intake_operation: str) -> DataFrame:
    """Each stock row once per intake line of its item, with that line's intake time.

    A row with no line, or a null item, appears once with null line columns.
    """
    lines = intake_line_times(intake_lines, intake_docs, intake_operation).select(
        F.col("item_key").alias("_ik"), F.col("doc_id").alias("intake_doc_id"), "intake_ts")
    return stock.join(lines, stock["item_key"] == lines["_ik"], "left").drop("_ik")


def item_intake(intake_lines: DataFrame, intake_docs: DataFrame, intake_operation: str,
                items: DataFrame | None = None) -> DataFrame:
    """Per item: number of intake lines of any operation and latest intake time.

    ``items`` (one ``item_key`` column) restricts the lines to items of
    interest first. Lines are counted per (item, document) before the
    header join, so repeated lines and a hot item collapse map-side and the
    join and the final grouping carry one row per item and document.
    """
    lines = intake_lines.select("doc_id", "item_key")
    if items is not None:
        lines = lines.join(items, "item_key", "left_semi")
    per_doc = lines.groupBy("item_key", "doc_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        intake_line_times(per_doc, intake_docs, intake_operation)
        .groupBy("item_key")
        .agg(F.sum("_lines").alias("n_lines"), F.max("intake_ts").alias("intake_ts"))
    )


def latest_intake(intake_lines: DataFrame, intake_docs: DataFrame, intake_operation: str) -> DataFrame:
    """Latest intake time of every item that has a line of the intake operation."""
    docs = intake_docs.where(F.col("operation") == F.lit(intake_operation)).select("doc_id", "doc_ts")
    return (
        intake_lines.select("doc_id", "item_key").join(docs, "doc_id", "inner")
        .groupBy("item_key").agg(F.max("doc_ts").alias("intake_ts"))
    )


PER_INTAKE_LINE = "per_intake_line"
ONCE = "once"


def balance_sum(stock: DataFrame, products: DataFrame, storehouses: DataFrame,
                intake_lines: DataFrame, intake_docs: DataFrame, intake_operation: str,
                extra_keys: tuple[str, ...] = (), amounts: str = PER_INTAKE_LINE) -> DataFrame:
    """Balances by product name, product id, code, item and storehouse name.

    ``stock`` is the filtered register. With ``amounts="per_intake_line"``
    (the warehouse's established figures) each register row counts once per
    intake line of its item, and once when there is none; ``amounts="once"``
    counts every register row once, the plain balance. ``intake_ts`` is the
    item's latest intake time. Storehouses sharing a name merge; null is a
    group value of its own. ``extra_keys`` (e.g. ``branch_id``) are kept as
    leading group columns.
    """
    items = stock.select("item_key").where(F.col("item_key").isNotNull()).distinct()
    intake = item_intake(intake_lines, intake_docs, intake_operation, items)
    return balances_with_intake(stock, products, storehouses, intake, ("item_key",), extra_keys, amounts)


def balances_with_intake(stock: DataFrame, products: DataFrame, storehouses: DataFrame, intake: DataFrame,
                         intake_keys: tuple[str, ...], extra_keys: tuple[str, ...] = (), amounts: str = PER_INTAKE_LINE) -> DataFrame:
    """``balance_sum`` with the intake (``n_lines``, ``intake_ts``) already found, one row per ``intake_keys``."""
    if amounts not in (PER_INTAKE_LINE, ONCE):
        raise ValueError(f"amounts must be {PER_INTAKE_LINE!r} or {ONCE!r}")
    keys = list(extra_keys)
    partial = stock.groupBy(*keys, "product_id", "item_key", "storehouse_id").agg(
        F.sum("amount").alias("_amount"), F.sum("quantity").alias("_quantity"))
    p = products.select(F.col("product_id").alias("_pid"), F.col("name").alias("product"), F.col("code"))
    s = storehouses.select(F.col("storehouse_id").alias("_sid"), F.col("name").alias("storehouse"))
    lines = F.col("n_lines") if amounts == PER_INTAKE_LINE else F.lit(1)
    mult = F.coalesce(lines, F.lit(1)).cast(T.DecimalType(20, 0))
    joined = (
        partial.join(intake, list(intake_keys), "left")
        .join(p, partial["product_id"] == p["_pid"], "left")
        .join(s, partial["storehouse_id"] == s["_sid"], "left")
    )
    return (
        joined.groupBy(*keys, "product", F.col("product_id").alias("nomenclatureguid"), "code", "item_key", "storehouse")
        .agg(
            F.sum(F.col("_amount") * mult).cast(AMOUNT).alias("amount"),
            F.sum(F.col("_quantity") * mult).cast(QUANTITY).alias("quantity"),
            F.max("intake_ts").alias("intake_ts"),
        )
    )


def positive_balances(balances: DataFrame) -> DataFrame:
    """Balance groups whose summed quantity is above zero (null is dropped)."""
    return balances.where(F.col("quantity") > 0)
