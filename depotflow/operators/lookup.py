"""Batched, throttled calls to the supplier lookup service.

Keys are split into batches (``keys.batch_keys``), one JSON body is built per
batch (``messages.request_bodies``), and the bodies are spread over
``lanes`` tasks. Each lane sends its batches one at a time through a
*transport*: a picklable callable ``body -> (status, text)``.

Calls are paced on a global schedule fixed once on the Spark driver: lane
``i`` may start calls only at ``t0 + (m * lanes + i) * interval_s`` for whole
``m``. The lanes use disjoint slots, so two calls anywhere in the cluster
start at least ``interval_s`` apart (given synchronised clocks), whatever
the number of lanes; a lane that falls behind skips to its next free slot.

Spark may run a task again (executor loss, a second action). The replies
are therefore written once to the run's staging folder and read back; later
steps reuse them and the service is not called again. The service itself
must tolerate a repeated call of one batch.

Transports hold credentials inside the Python object, so they never appear
in rows, column expressions or the query plan.
"""

from __future__ import annotations

import base64
import hashlib
import json
import sys
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.messages import answers, is_usable, request_bodies
from depotflow.operators.keys import batch_keys
from depotflow.params import LOOKUP_LANES
from depotflow.sources.files import committed

# Python workers may not have this package installed: ship this module's
# functions and transports with the task instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_keys", T.IntegerType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("request", T.StringType()),
])


class StandInSupplierService:
    """Deterministic in-process stand-in for the supplier service.

    Answers each requested key with ``SupplierID`` = MD5 of the serial's
    UTF-8 bytes as GUID text, and omits keys whose serial ends in ``0``.
    """

    def __call__(self, body: str, timeout_s: float | None = None) -> tuple[int, str]:
        req = json.loads(body)["requested_products"]
        out = []
        for item in req:
            sn = item.get("serialNumber")
            if sn is None or sn.endswith("0"):
                continue
            h = hashlib.md5(sn.encode("utf-8")).hexdigest()
            out.append({"NomenclatureID": item.get("nomenclatureGuid"), "SN": sn,
                        "SupplierID": f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"})
        return 200, json.dumps(out, ensure_ascii=False)


@dataclass
class HttpTransport:
    """HTTP transport: a GET with the JSON body and Basic authentication.

    ``user`` and ``password`` stay inside this object (shipped to the tasks
    with the function), never in data.
    """

    url: str
    user: str
    password: str

    def __repr__(self) -> str:
        return f"HttpTransport(url={self.url!r}, user=***)"

    def __call__(self, body: str, timeout_s: float | None = None) -> tuple[int, str]:
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        req = urllib.request.Request(self.url, data=body.encode("utf-8"), method="GET",
                                     headers={"Content-Type": "application/json", "Authorization": f"Basic {token}"})
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", "replace")


def _retryable(status: int | None) -> bool:
    return status is None or status == 429 or status >= 500


def _is_array(text: str | None) -> bool:
    try:
        return isinstance(json.loads(text or ""), list)
    except ValueError:
        return False


class _Pacer:
    """Waits for lane ``lane``'s next free slot on the global schedule starting at ``t0``."""

    def __init__(self, t0: float, interval_s: float, lanes: int, lane: int):
        self.t0, self.step, self.offset, self.m = t0, interval_s * lanes, interval_s * lane, 0

    def wait(self) -> None:
        if self.step <= 0:
            return
        now = time.time()
        behind = (now - self.t0 - self.offset) / self.step
        self.m = max(self.m, int(behind) + (1 if behind > int(behind) else 0))
        slot = self.t0 + self.offset + self.m * self.step
        if slot > now:
            time.sleep(slot - now)
        self.m += 1


def call_batches(transport, interval_s: float, lanes: int, timeout_s: float, max_attempts: int,
                 backoff_s: float, t0: float | None = None):
    """``mapInPandas`` function that sends each row's body and records the outcome."""
    start = time.time() if t0 is None else t0

    def run(frames):
        pacer = None
        for pdf in frames:
            out = []
            for batch_id, n_keys, lane, body in zip(pdf["batch_id"], pdf["n_keys"], pdf["_lane"], pdf["body"]):
                if pacer is None:
                    pacer = _Pacer(start, interval_s, lanes, int(lane))
                status, text, error, attempts = None, None, None, 0
                while attempts < max_attempts:
                    attempts += 1
                    if attempts > 1 and backoff_s > 0:
                        time.sleep(backoff_s * (attempts - 1))
                    pacer.wait()
                    try:
                        status, text = transport(body, timeout_s)
                        error = None
                    except Exception as e:
                        status, text, error = None, None, f"{type(e).__name__}: {e}"
                    if status == 204:
                        text = "[]"
                    cut_off = status is not None and 200 <= status <= 299 and not _is_array(text)
                    if cut_off:
                        error = "the reply is not a JSON array"
                    if not cut_off and not _retryable(status):
                        break
                out.append((int(batch_id), int(n_keys), status, attempts, error, text, body))
            yield pd.DataFrame(out, columns=[f.name for f in CALL_SCHEMA.fields])

    return run


@dataclass
class LookupResult:
    """Outcome of a lookup run: one row per batch (``calls``) and the parsed ``answers``."""

    calls: DataFrame
    answers: DataFrame

    def call_status(self) -> DataFrame:
        """One row per batch: ``batch_id, n_keys, http_status, attempts, error, answered, ok``.

        ``answered`` counts the answer elements of the batch's reply (0 when
        it has none or is unusable); ``ok`` is true for a usable reply.
        """
        per_batch = answers(self.calls, keep=("batch_id",)).groupBy("batch_id").agg(
            F.count(F.lit(1)).cast("int").alias("answered"))
        return (
            self.calls.join(per_batch, "batch_id", "left")
            .select("batch_id", "n_keys", "http_status", "attempts", "error",
                    F.coalesce(F.col("answered"), F.lit(0)).alias("answered"), is_usable("http_status", "body").alias("ok"))
        )

    def failed_batches(self) -> DataFrame:
        """Batches without a usable answer: transport error, non-2xx status, or a body that is no JSON array."""
        return self.calls.where(~is_usable("http_status", "body"))


def batched_lookup(spark: SparkSession, keys: DataFrame, transport, staging_path: str, batch_size: int = 100,
                   interval_s: float = 6.0, lanes: int = LOOKUP_LANES, timeout_s: float = 30.0, max_attempts: int = 3,
                   backoff_s: float = 1.0, on_error: str = "skip") -> LookupResult:
    """Look up ``keys`` (``nomenclature_guid``, ``serial_number``) in batches of at most ``batch_size``.

    Replies are stored at ``staging_path``; when a complete store is already
    there (a resumed run), it is reused and no call is made. With no keys
    nothing is sent. ``on_error="raise"`` fails when any batch has no
    usable reply; ``"skip"`` keeps going and reports it in ``calls``.
    """
    if not _complete(spark, staging_path):
        batched = batch_keys(keys, batch_size)
        _send(request_bodies(batched), transport, interval_s, lanes, timeout_s, max_attempts, backoff_s).write.mode(
            "overwrite").parquet(staging_path)
    calls = spark.read.schema(CALL_SCHEMA).parquet(staging_path)
    result = LookupResult(calls, answers(calls, keep=("batch_id",)).select("nomenclature_id", "sn", "supplier_id"))
    if on_error == "raise":
        bad = result.failed_batches().limit(3).collect()
        if bad:
            raise RuntimeError(f"lookup batches failed: {[(r.batch_id, r.http_status, r.error) for r in bad]}")
    return result


def _send(bodies: DataFrame, transport, interval_s: float, lanes: int, timeout_s: float, max_attempts: int,
          backoff_s: float) -> DataFrame:
    """Call the service for every body; batches are dealt in turn to the lanes, and each lane is one task."""
    lane = F.pmod("batch_id", F.lit(lanes)).cast("int")
    t0 = time.time()
    return (
        bodies.withColumn("_lane", lane).repartitionById(lanes, "_lane").sortWithinPartitions("batch_id")
        .mapInPandas(call_batches(transport, interval_s, lanes, timeout_s, max_attempts, backoff_s, t0), CALL_SCHEMA)
    )


def retry_failed_batches(spark: SparkSession, result: LookupResult, transport, staging_path: str,
                         max_rounds: int = 3, interval_s: float = 6.0, lanes: int = LOOKUP_LANES, timeout_s: float = 30.0,
                         max_attempts: int = 1, backoff_s: float = 0.0) -> LookupResult:
    """Send the failed batches of ``result`` again, round by round, until all are answered or the budget ends.

    Each round's replies are stored under ``staging_path/round=<n>`` and
    replace the earlier reply of the same batch; a resumed run reuses the
    stored rounds. Batches still failing after ``max_rounds`` stay reported
    by ``failed_batches()``.
    """
    calls = result.calls
    for n in range(1, max_rounds + 1):
        path = f"{staging_path}/round={n}"
        if not _complete(spark, path):
            failed = LookupResult(calls, result.answers).failed_batches()
            if failed.isEmpty():
                break
            _send(failed.select("batch_id", "n_keys", F.col("request").alias("body")), transport, interval_s, lanes,
                  timeout_s, max_attempts, backoff_s).write.mode("overwrite").parquet(path)
        again = spark.read.schema(CALL_SCHEMA).parquet(path)
        calls = calls.join(again.select("batch_id"), "batch_id", "left_anti").unionByName(again)
    return LookupResult(calls, answers(calls, keep=("batch_id",)).select("nomenclature_id", "sn", "supplier_id"))


def _complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return committed(spark, path)
