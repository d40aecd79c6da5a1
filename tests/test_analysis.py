"""Exact quantiles, stock flow, turnaround and the territory rollup on small rows built here."""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from depotflow.operators.quantiles import exact_quantiles
from depotflow.params import DEFAULT_DIVISIONS, DEFAULT_REPORT
from depotflow.plans.dim_branch import build
from depotflow.plans.stock_flow import defective_stock_flow
from depotflow.plans.territory_rollup import stock_by_territory
from depotflow.plans.turnaround import defect_turnaround
from depotflow.sources.tables import Sources

P = DEFAULT_REPORT


def test_quantiles_equal_numpy_for_groups_of_any_size(spark):
    made = np.random.default_rng(5)
    groups = {"one": [7], "two": [3, 9], "same": [4] * 50, "below zero": [-5, -1, -1, 0], "many": made.integers(0, 90, 400).tolist()}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("many", None), ("none", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", {"low": 0.0, "half": 0.5, "high": 0.9, "top": 1.0}, 10).collect()
    assert {r["k"] for r in got} == set(groups)
    for r in got:
        assert np.allclose(tuple(r)[1:], np.percentile(groups[r["k"]], [0, 50, 90, 100]))


def test_flow_tells_moved_items_from_new_and_gone_ones(spark):
    may, june = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)
    stays = [("stays", "a", may, 1), ("stays", "a", june, 1), ("moves", "a", may, 1), ("moves", "b", june, 1), ("leaves", "a", may, 1), ("comes", "b", june, 1),
             ("balanced", "a", may, 2), ("balanced", "a", may, -2), (None, "a", may, 1)]
    register = spark.createDataFrame([(*s, P.status_id) for s in stays] + [("other", "a", may, 1, "another status")],
                                     "item_key string, branch_id string, period timestamp_ntz, quantity int, status_id string")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in defective_stock_flow(register, P.status_id).collect()}
    # opening, new, moved in, moved out, gone, closing
    assert rows == {("a", may): (0, 3, 0, 0, 0, 3), ("a", june): (3, 0, 0, 1, 1, 1), ("b", june): (0, 1, 1, 0, 0, 2)}


def test_documents_belong_to_the_intake_before_them(spark):
    def day(n):
        return dt.datetime(2024, 1, n)

    tables = SimpleNamespace(
        intake_docs=spark.createDataFrame([("i1", day(1), P.intake_operation), ("i2", day(11), P.intake_operation), ("i3", day(2), "another")],
                                          "doc_id string, doc_ts timestamp_ntz, operation string"),
        intake_lines=spark.createDataFrame([("i1", "x"), ("i1", "x"), ("i2", "x"), ("i3", "x"), ("i1", "y")], "doc_id string, item_key string"),
        # The first is as old as the first intake, the second as old as the next one; the last is not posted.
        defect_docs=spark.createDataFrame([("d0", day(1), P.op_operation, True), ("d1", day(11), P.op_operation, True), ("d2", day(14), P.sog_operation, True),
                                           ("d3", day(12), P.sog_operation, False)], "doc_id string, doc_ts timestamp_ntz, operation string, posted boolean"),
        defect_lines=spark.createDataFrame([(d, "x") for d in ("d0", "d1", "d2", "d3", "d3")], "doc_id string, item_key string"))
    assert [tuple(r) for r in defect_turnaround(tables, P).collect()] == [(dt.date(2024, 1, 1), 3, 1, 1, 10.0, 10.0, 1, 3.0, 3.0)]


def test_each_level_of_territories_adds_up_to_the_chain(spark, sf0001):
    sources = Sources(spark, sf0001)
    dimension = build(sources, DEFAULT_DIVISIONS)
    branches = [r[0] for r in sources.stock_register.select("branch_id").distinct().orderBy("branch_id").collect()]
    known = [r[0] for r in dimension.select("id_branch").orderBy("id_branch").limit(3).collect()]
    links = spark.createDataFrame(list(zip(branches, known)), "branch_id string, id_branch long")
    rows = stock_by_territory(sources, P, dimension, links).collect()
    chain = next(r for r in rows if r["level"] == 0)
    for level in (1, 2, 3):
        own = [r for r in rows if r["level"] == level]
        assert sum(r["balances"] for r in own) == chain["balances"] and sum(r["quantity"] for r in own) == chain["quantity"] > Decimal(0)
        assert sum(r["fk_division"] is None for r in own) == 1 and all((r["fk_rrs_lvl_2"] is None) == (level < 3 or r["fk_division"] is None) for r in own)
    alone = stock_by_territory(sources, P, dimension.where(F.lit(False)), links)
    assert alone.where("fk_division IS NOT NULL").isEmpty() and alone.count() == 4
