"""Scheduled jobs end to end: supplier fact through the lookup, branch dimension, run clock."""

import datetime as dt
import os
import sys
from collections import Counter
from zoneinfo import ZoneInfo

import pytest
from pyspark import cloudpickle

from depotflow.functions.columns import local_now
from depotflow.params import DEFAULT_REPORT
from depotflow.plans.defective_stock import StockReport
from depotflow.sources.tables import Sources


# The stand-in services below run inside Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def as_set(df):
    return Counter(tuple(r) for r in df.collect())


class AlwaysDown:
    """Stand-in service that fails every call."""

    def __call__(self, body, timeout_s=None):
        return 500, "down"


def test_run_clock_is_local_wall_time():
    now = local_now("Europe/Moscow")
    ref = dt.datetime.now(ZoneInfo("Europe/Moscow")).replace(tzinfo=None)
    assert abs((ref - now).total_seconds()) < 5 and now.tzinfo is None


def test_ages_now_use_one_clock(spark, sf0001):
    from depotflow.plans.report_queries import defect_document_ages_now
    rows = defect_document_ages_now(spark, sf0001).collect()
    assert len({r.load_date for r in rows}) == 1
    ref = dt.datetime.now(ZoneInfo("Europe/Moscow")).replace(tzinfo=None)
    assert abs((rows[0].load_date - ref).total_seconds()) < 60


def test_report_release_removes_only_its_own_parts(spark, sf001, scratch_dir):
    import os
    from collections import Counter
    from depotflow.params import DEFAULT_REPORT
    from depotflow.plans.defective_stock import StockReport
    from depotflow.sources.tables import Sources
    work = os.path.join(scratch_dir, "report-work")
    os.makedirs(work)
    keep = os.path.join(work, "kept.txt")
    open(keep, "w").close()
    report = StockReport(Sources(spark, sf001), DEFAULT_REPORT, work_dir=work)
    rows = Counter(tuple(r) for r in report.report.collect())
    parts = [n for n in os.listdir(work) if n.startswith("part-")]
    assert len(parts) == 3
    report.release()
    assert os.listdir(work) == ["kept.txt"]
    again = StockReport(Sources(spark, sf001), DEFAULT_REPORT)
    assert Counter(tuple(r) for r in again.report.collect()) == rows
    again.release()
    assert not os.path.exists(again._work_dir) or os.listdir(again._work_dir) == []
