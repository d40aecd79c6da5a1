"""Defective-stock report: balances on hand, intake time, latest op and sog
documents after intake, serial and days since the last status.

``StockReport`` builds the report and exposes its intermediate relations
(balances, latest documents, role join) so each can be inspected or reused.

The role join refers to the balance groups three times (as the report's
base and, through their items, for each kind of document) and to the
latest documents twice. With ``materialize=True`` (the default) the groups
and the latest documents are each computed once and written under the
report's work folder before the role join, instead of being recomputed for
every reference; both are aggregates, far smaller than the register and
document tables they come from. The work folder lives under the session's
checkpoint folder; ``release()`` removes it once the report's rows are no
longer needed.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions import columns as C
from depotflow.operators import defects, stock
from depotflow.params import ReportParams
from depotflow.session import run_folder, write_and_read
from depotflow.sources import files

REPORT_COLUMNS = [
    "load_date", "product", "nomenclatureguid", "serialnumber", "code", "doc_op", "date_doc_op", "doc_sog",
    "date_doc_sog", "time_since_last_status", "sum_with_out_vat", "storehouse", "date_osnt",
]


class StockReport:
    """The defective-stock report over a set of source tables.

    ``sources`` exposes the tables as attributes (``sources.stock_register``
    and so on), e.g. ``depotflow.sources.tables.Sources``. With
    ``by_branch=True`` the report covers every branch at once and carries
    ``branch_id`` as its first column; branches are computed independently
    while the document lookups, which do not depend on the branch, run once.
    ``amounts`` chooses how balances count intake lines (see
    ``operators.stock.balance_sum``). Materialised parts go to
    ``work_dir``, by default a fresh folder of this report under the
    session's checkpoint folder.
    """

    def __init__(self, sources, params: ReportParams, by_branch: bool = False, materialize: bool = True,
                 amounts: str = stock.PER_INTAKE_LINE, work_dir: str | None = None):
        self.src = sources
        self._work_dir = work_dir
        self._written: list[str] = []
        self.params = params
        self.by_branch = by_branch
        self.materialize = materialize
        self.amounts = amounts
        as_of = params.as_of if params.as_of is not None else C.local_now()
        self.as_of = as_of
        self.as_of_col = C.ntz_literal(as_of)

    @property
    def _keys(self) -> tuple[str, ...]:
        return ("branch_id",) if self.by_branch else ()

    @cached_property
    def stock(self) -> DataFrame:
        p = self.params
        return stock.current_stock(self.src.stock_register, p.period, None if self.by_branch else p.branch_id,
                                   p.status_id)

    @cached_property
    def balances(self) -> DataFrame:
        """All balance groups, positive or not."""
        return stock.balance_sum(self.stock, self.src.products, self.src.storehouses, self.src.intake_lines,
                                 self.src.intake_docs, self.params.intake_operation, self._keys, self.amounts)

    @cached_property
    def positive(self) -> DataFrame:
        return stock.positive_balances(self.balances)

    def latest(self, groups: DataFrame | None = None, materialize_items: bool = True) -> DataFrame:
        """Latest op and sog document lines for the items of ``groups`` (default: all balance groups).

        The item set is used twice (to restrict the lines and to test the
        intake time); it is materialised unless ``groups`` already is.
        """
        groups = self.balances if groups is None else groups
        items = groups.select("item_key", "intake_ts").where(F.col("item_key").isNotNull()).distinct()
        if materialize_items:
            items = self._once(items)
        p = self.params
        return defects.latest_documents(self.src.defect_docs, self.src.defect_lines, items,
                                        [p.op_operation, p.sog_operation],
                                        materialize=self._write if self.materialize else None)

    def _write(self, df: DataFrame) -> DataFrame:
        if self._work_dir is None:
            self._work_dir = run_folder(df.sparkSession, "report")
        path = f"{self._work_dir.rstrip('/')}/part-{uuid.uuid4().hex}"
        self._written.append(path)
        return write_and_read(df, path)

    def _once(self, df: DataFrame) -> DataFrame:
        return self._write(df) if self.materialize else df

    def release(self) -> None:
        """Remove the parts this report wrote; its DataFrames must not be read afterwards."""
        if not self._written:
            return
        spark = self.src.stock_register.sparkSession
        for path in self._written:
            files.delete(spark, path)
        self._written.clear()

    def roles(self, groups: DataFrame | None = None) -> DataFrame:
        """Groups (default: all balances) with their latest op and sog documents side by side."""
        groups = self._once(self.balances if groups is None else groups)
        p = self.params
        latest = self._once(self.latest(groups, materialize_items=False))
        return defects.role_join(groups, latest, p.op_operation, p.sog_operation)

    @cached_property
    def report(self) -> DataFrame:
        """The 13-column report (14 with ``branch_id`` first when by branch)."""
        r = self.roles(self.positive)
        cols = [
            self.as_of_col.alias("load_date"),
            F.col("product"),
            F.col("nomenclatureguid"),
            C.first_serial_lower("op_serial", "sog_serial").alias("serialnumber"),
            F.col("code"),
            F.col("doc_op"),
            F.col("date_doc_op"),
            F.col("doc_sog"),
            F.col("date_doc_sog"),
            C.status_age("date_doc_sog", "date_doc_op", "intake_ts", self.as_of_col).alias("time_since_last_status"),
            F.col("amount").alias("sum_with_out_vat"),
            F.col("storehouse"),
            F.col("intake_ts").alias("date_osnt"),
        ]
        if self.by_branch:
            cols = [F.col("branch_id")] + cols
        return r.select(*cols)


def defective_stock_status(sources, params: ReportParams) -> DataFrame:
    """The defective-stock report of one branch (``params.branch_id``)."""
    return StockReport(sources, params).report


def defective_stock_status_all_branches(sources, params: ReportParams) -> DataFrame:
    """The defective-stock report of every branch, with ``branch_id`` as the first column."""
    return StockReport(sources, params, by_branch=True).report
