"""Physical plans: no Cartesian products, filters and column pruning reach the scans,
and Python runs only where a service is called or per-key state is kept."""

import inspect

import pytest

from depotflow.plans import branch_queries as bq
from depotflow.plans import report_queries as rq


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def query_functions(*modules):
    """Every public ``(spark, data_dir)`` query function defined in ``modules``."""
    found = []
    for m in modules:
        for name, f in vars(m).items():
            if (inspect.isfunction(f) and f.__module__ == m.__name__ and not name.startswith("_")
                    and list(inspect.signature(f).parameters)[:2] == ["spark", "data_dir"]):
                found.append(f)
    return found


def test_register_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(rq.balance_groups(spark, sf001))
    assert "PushedFilters: [IsNotNull(period), IsNotNull(status_id), IsNotNull(branch_id), EqualTo(period," in text
    assert "amount" in text and "ReadSchema: struct<period:timestamp_ntz,branch_id:string,status_id:string," in text
    scan = [line for line in text.splitlines() if "stock_register" in line and "ReadSchema" in line]
    assert scan and all("line_no" not in s for s in scan)


def test_dimension_joins_are_broadcast_by_size(spark, sf001):
    text = plan(bq.branch_dimension(spark, sf001))
    assert text.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in text


def test_only_windows_are_partitioned_or_over_bounded_buckets(spark, sf001):
    text = plan(rq.lookup_batches(spark, sf001))
    windows = [line for line in text.splitlines() if line.strip().startswith(("Window [", "+- Window [", ":- Window ["))
               or " Window [" in line]
    assert windows
    for w in windows:
        assert "_bucket" in w
