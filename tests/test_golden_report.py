"""Hand-worked cases of the defective-stock report on small rows built here.

Each item has amount 100 and quantity 1 unless stated; ``as_of`` is
2023-03-10 12:00 and documents are posted unless stated.
"""

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from depotflow.params import ReportParams
from depotflow.plans.defective_stock import StockReport
from depotflow.sources.tables import SCHEMAS

INTAKE, OP, SOG, OTHER = "intake-op", "op-op", "sog-op", "other-op"
PERIOD = dt.datetime(3999, 11, 1)
PARAMS = ReportParams(period="3999-11-01 00:00:00", branch_id="b1", status_id="s1", intake_operation=INTAKE,
                      op_operation=OP, sog_operation=SOG, as_of="2023-03-10 12:00:00")


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def sources(spark):
    reg = []
    for item in "ABCDEFH":
        reg.append((PERIOD, "b1", "s1", f"p{item}", item, "w1", Decimal("100.00"), Decimal("1.000")))
    reg.append((PERIOD, "b1", "s1", "pG", "G", "w1", Decimal("100.00"), Decimal("1.000")))
    reg.append((PERIOD, "b1", "s1", "pG", "G", "w1", Decimal("100.00"), Decimal("-1.000")))
    reg.append((PERIOD, "b2", "s1", "pA", "A", "w1", Decimal("5.00"), Decimal("1.000")))  # other branch
    intake_docs = [
        ("iA", "1", ts("2023-03-01 00:00:00"), INTAKE, True, False),
        ("iB", "2", ts("2023-02-01 00:00:00"), INTAKE, True, False),
        ("iB2", "3", ts("2023-02-20 00:00:00"), OTHER, True, False),
        ("iD", "4", ts("2023-03-01 10:00:00"), INTAKE, True, False),
        ("iE", "5", ts("2023-03-01 00:00:00"), INTAKE, True, False),
        ("iF", "6", ts("2023-03-01 00:00:00"), INTAKE, True, False),
        ("iH", "7", ts("2023-03-01 00:00:00"), INTAKE, True, False),
    ]
    intake_lines = [("iA", 1, "A"), ("iB", 1, "B"), ("iB2", 1, "B"), ("iD", 1, "D"), ("iE", 1, "E"),
                    ("iF", 1, "F"), ("iH", 1, "H")]
    t0 = ts("2023-03-10 00:00:00")
    defect_docs = [
        ("dA1", "N1", ts("2023-03-03 00:00:00"), OP, True, t0),
        ("dA2", "N2", ts("2023-03-05 00:00:00"), SOG, True, t0),
        ("dC", "N3", ts("2023-03-03 00:00:00"), OP, True, t0),
        ("dD", "N4", ts("2023-03-01 10:00:00"), OP, True, t0),
        ("dE1", "N5", ts("2023-03-02 00:00:00"), SOG, True, t0),
        ("dE2", "N6", ts("2023-03-08 00:00:00"), OP, True, t0),
        ("dF1", "N7", ts("2023-03-04 09:00:00"), OP, True, t0),
        ("dF2", "N8", ts("2023-03-04 09:00:00"), OP, False, t0),
        ("dH", "N9", ts("2023-03-04 00:00:00"), OP, False, t0),
    ]
    defect_lines = [
        ("dA1", 1, "A", "x", "AB1"), ("dA2", 1, "A", "x", "ZZ9"), ("dC", 1, "C", "x", "C1"),
        ("dD", 1, "D", "x", "D1"), ("dE1", 1, "E", "x", "S1"), ("dE2", 1, "E", "x", None),
        ("dF1", 1, "F", "x", "F1"), ("dF2", 1, "F", "x", "F2"), ("dH", 1, "H", "x", "H1"),
    ]
    products = [(f"p{i}", f"Product {i}", f"000000{i}"[-7:], False) for i in "ABCDEFGH"]
    storehouses = [("w1", "Склад брака", "b1")]
    src = SimpleNamespace(
        stock_register=spark.createDataFrame(reg, SCHEMAS["stock_register"]),
        intake_docs=spark.createDataFrame(intake_docs, SCHEMAS["intake_docs"]),
        intake_lines=spark.createDataFrame(intake_lines, SCHEMAS["intake_lines"]),
        defect_docs=spark.createDataFrame(defect_docs, SCHEMAS["defect_docs"]),
        defect_lines=spark.createDataFrame(defect_lines, SCHEMAS["defect_lines"]),
        products=spark.createDataFrame(products, SCHEMAS["products"]),
        storehouses=spark.createDataFrame(storehouses, SCHEMAS["storehouses"]),
    )
    return src


def by_item(rows):
    out = {}
    for r in rows:
        out.setdefault(r.product[-1], []).append(r)
    return out


@pytest.fixture(scope="module")
def report(sources):
    return by_item(StockReport(sources, PARAMS).report.collect())


def test_amounts_once_counts_each_register_row_once(sources):
    once = by_item(StockReport(sources, PARAMS, amounts="once").report.collect())
    assert once["B"][0].sum_with_out_vat == Decimal("100.00") and once["A"][0].sum_with_out_vat == Decimal("100.00")


def test_op_serial_wins_and_sog_sets_age(report):
    (a,) = report["A"]
    assert a.serialnumber == "ab1" and a.time_since_last_status == 5 and a.sum_with_out_vat == Decimal("100.00")
    assert a.doc_op == "Работа с браком N1 от 03.03.2023 00:00:00"


def test_amount_counts_every_intake_line(report):
    (b,) = report["B"]
    assert b.date_osnt == ts("2023-02-01 00:00:00") and b.time_since_last_status == 37
    assert b.sum_with_out_vat == Decimal("200.00")


def test_item_without_intake_gets_no_documents(report):
    (c,) = report["C"]
    assert c.doc_op is None and c.serialnumber is None and c.time_since_last_status is None


def test_document_at_intake_time_does_not_count(report):
    (d,) = report["D"]
    assert d.doc_op is None and d.time_since_last_status == 9


def test_null_op_serial_falls_back_to_sog(report):
    (e,) = report["E"]
    assert e.serialnumber == "s1" and e.time_since_last_status == 8


def test_unposted_tie_at_winning_time_is_kept(report):
    f = report["F"]
    assert len(f) == 2 and {r.time_since_last_status for r in f} == {6}
    assert {r.serialnumber for r in f} == {"f1", "f2"}


def test_group_summing_to_zero_is_dropped(report):
    assert "G" not in report


def test_only_unposted_document_is_ignored(report):
    (h,) = report["H"]
    assert h.doc_op is None and h.time_since_last_status == 9
