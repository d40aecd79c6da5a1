"""Lookup calls: retries, timeouts, empty answers, throttling and the no-keys case."""

import json
import sys
import time

import pandas as pd
from pyspark import cloudpickle

from depotflow.operators.lookup import HttpTransport, StandInSupplierService, batched_lookup, call_batches

# The scripted services below run inside Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Scripted:
    """A service answering from a fixed script of (status, text) or exceptions, one entry per call."""

    def __init__(self, script):
        self.script = list(script)
        self.calls = 0

    def __call__(self, body, timeout_s=None):
        step = self.script[min(self.calls, len(self.script) - 1)]
        self.calls += 1
        if isinstance(step, Exception):
            raise step
        return step


def run(transport, n=1, **kw):
    args = dict(interval_s=0.0, lanes=1, timeout_s=1.0, max_attempts=3, backoff_s=0.0)
    args.update(kw)
    frame = pd.DataFrame({"batch_id": list(range(n)), "n_keys": [1] * n, "_lane": [0] * n,
                          "body": ['{"requested_products": []}'] * n})
    return pd.concat(list(call_batches(transport, **args)(iter([frame]))))


def test_server_error_is_retried_until_success():
    out = run(Scripted([(500, "down"), (200, "[]")]))
    assert out.loc[0, "http_status"] == 200 and out.loc[0, "attempts"] == 2


def test_timeout_is_retried_and_reported_when_budget_ends():
    out = run(Scripted([TimeoutError("slow")]), max_attempts=2)
    assert out.loc[0, "http_status"] is None or pd.isna(out.loc[0, "http_status"])
    assert out.loc[0, "attempts"] == 2 and "TimeoutError" in out.loc[0, "error"]


def test_no_content_counts_as_empty_answer():
    out = run(Scripted([(204, None)]))
    assert out.loc[0, "body"] == "[]" and out.loc[0, "attempts"] == 1


def test_client_error_is_not_retried():
    out = run(Scripted([(400, "bad request")]))
    assert out.loc[0, "http_status"] == 400 and out.loc[0, "attempts"] == 1


class Recording:
    """A service recording the start time of every call."""

    def __init__(self):
        self.starts = []

    def __call__(self, body, timeout_s=None):
        self.starts.append(time.time())
        return 200, "[]"


def test_calls_are_paced_by_the_interval():
    service = Recording()
    run(service, n=4, interval_s=0.05)
    gaps = [b - a for a, b in zip(service.starts, service.starts[1:])]
    assert len(gaps) == 3 and min(gaps) >= 0.045


def test_lanes_share_one_global_schedule():
    service = Recording()
    t0 = time.time()
    frames = [pd.DataFrame({"batch_id": [2 * k + lane for k in range(3)], "n_keys": [1] * 3, "_lane": [lane] * 3,
                            "body": ["{}"] * 3}) for lane in (0, 1)]
    for f in frames:
        list(call_batches(service, 0.05, 2, 1.0, 1, 0.0, t0)(iter([f])))
    starts = sorted(service.starts)
    gaps = [b - a for a, b in zip(starts, starts[1:])]
    assert min(gaps) >= 0.045


def test_request_body_is_kept_for_retries():
    out = run(Scripted([(200, "[]")]))
    assert json.loads(out.loc[0, "request"]) == {"requested_products": []}


def test_stand_in_answers_and_omits_serials_ending_in_zero():
    # Keys made up for the test.
    body = json.dumps({"requested_products": [{"nomenclatureGuid": "p", "serialNumber": "s1"},
                                              {"nomenclatureGuid": None, "serialNumber": "s10"}]})
    status, text = StandInSupplierService()(body)
    answers = json.loads(text)
    assert status == 200 and [a["SN"] for a in answers] == ["s1"]
    assert answers[0]["SupplierID"].count("-") == 4


def test_transport_keeps_credentials_out_of_its_text():
    # Credentials made up for the test.
    t = HttpTransport("http://lookup.invalid/api", "user", "secret-password")
    assert "secret-password" not in repr(t)


class MustNotBeCalled:
    def __call__(self, body, timeout_s=None):
        raise AssertionError("no call expected")


def test_no_keys_means_no_call(spark, scratch_dir):
    keys = spark.createDataFrame([], "nomenclature_guid string, serial_number string")
    result = batched_lookup(spark, keys, MustNotBeCalled(), f"{scratch_dir}/answers", interval_s=0.0)
    assert result.calls.count() == 0 and result.answers.count() == 0


def test_stored_replies_are_reused_without_calling_again(spark, scratch_dir):
    keys = spark.createDataFrame([("p", "s1"), ("p", "s2")], "nomenclature_guid string, serial_number string")
    first = batched_lookup(spark, keys, StandInSupplierService(), f"{scratch_dir}/answers", interval_s=0.0)
    again = batched_lookup(spark, keys, MustNotBeCalled(), f"{scratch_dir}/answers", interval_s=0.0)
    assert sorted(map(tuple, first.answers.collect())) == sorted(map(tuple, again.answers.collect()))
    assert again.answers.count() == 2


def test_call_status_of_failed_batches(spark, scratch_dir):
    keys = spark.createDataFrame([(f"g{i % 3}", f"s{i}") for i in range(250)],
                                 "nomenclature_guid string, serial_number string")
    result = batched_lookup(spark, keys, Scripted([(503, "busy")]), f"{scratch_dir}/answers", interval_s=0.0,
                            max_attempts=2, backoff_s=0.0)
    status = result.call_status().collect()
    assert sorted(r.n_keys for r in status) == [50, 100, 100]
    assert all(r.http_status == 503 and r.attempts == 2 and r.answered == 0 and not r.ok for r in status)


def test_cut_off_reply_is_retried_and_reported(spark, scratch_dir):
    # A reply made up for the test: its JSON ends in the middle.
    out = run(Scripted([(200, '[{"SN": "s'), (200, "[]")]))
    assert out.loc[0, "attempts"] == 2 and out.loc[0, "error"] is None
    keys = spark.createDataFrame([("p", "s1")], "nomenclature_guid string, serial_number string")
    result = batched_lookup(spark, keys, Scripted([(200, '[{"SN": "s')]), f"{scratch_dir}/answers", interval_s=0.0, backoff_s=0.0)
    assert [(r.ok, r.attempts) for r in result.call_status().collect()] == [(False, 3)] and result.failed_batches().count() == 1


def test_each_lane_is_one_task_with_an_equal_share(spark):
    from pyspark.sql import functions as F
    from depotflow.operators.lookup import _send

    class SaysItsTask:
        def __call__(self, body, timeout_s=None):
            from pyspark import TaskContext
            return 200, f"[{TaskContext.get().partitionId()}]"

    bodies = spark.range(20).select(F.col("id").alias("batch_id"), F.lit(1).alias("n_keys"), F.lit("{}").alias("body"))
    for lanes in (1, 2, 4, 8):
        shares = [r["count"] for r in _send(bodies, SaysItsTask(), 0.0, lanes, 1.0, 1, 0.0).groupBy("body").count().collect()]
        assert len(shares) == lanes and max(shares) - min(shares) <= 1


def test_replies_must_be_exactly_one_array(spark):
    from depotflow.functions.messages import answers, reply_failures
    # Replies made up for the test.
    good = '[{"NomenclatureID": "p", "SN": "s", "SupplierID": "x"}]'
    bodies = [good, "\n " + good, good + " more", good + "]", good + "," + good, good[:-3], '{"SN": "s"}', "[]", "[5, " + good[1:], None, good + ",0] x"]
    replies = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "reply_id int, http_status int, body string")
    assert sorted((r.reply_id, r.element_index, r.sn) for r in answers(replies).collect() if r.sn) == [(0, 0, "s"), (1, 0, "s"), (8, 1, "s")]
    failed = {(r.reply_id, r.reason) for r in reply_failures(replies).collect()}
    assert failed == {(i, "bad_json") for i in (2, 3, 4, 5, 6, 10)} | {(8, "missing_field"), (9, "empty")}
