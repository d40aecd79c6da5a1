"""Where jobs keep intermediate data: the cluster's shared checkpoint folder.

Staged extracts, lookup answers and published-table versions live under
``spark.checkpoint.dir``, which a cluster points at shared storage. When
the setting is absent on a local session (tests, a laptop), a fresh local
folder is created and registered; on a cluster its absence is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import gc
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def staging_root(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate data (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for staged data")
    root = tempfile.mkdtemp(prefix="depotflow-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str, run_id: str | None = None, *inputs) -> str:
    """A folder for one run of ``job``; a repeated ``run_id`` with equal ``inputs`` names the same folder (resume).

    ``inputs`` are what the run works on (target, source folder, parameters), so
    that runs for different inputs never share staged data.
    """
    name = run_id or uuid.uuid4().hex
    if inputs:
        name += "-" + hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
    return f"{staging_root(spark)}/depotflow/{job}/{name}"


def write_and_read(df, path: str):
    """Compute ``df`` once, write it as Parquet at ``path`` and read it back.

    Later plans read the written rows instead of recomputing the lineage;
    under the checkpoint folder the rows live on the cluster's shared
    storage, so the loss of an executor does not lose them. One job computes
    and writes (a reliable RDD checkpoint would compute its input a second
    time to write it).
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished steps now.

    Spark removes them once nothing refers to their plan, which it otherwise
    notices only when the JVM next collects garbage; until then they fill disks.
    """
    gc.collect()
    spark._jvm.System.gc()


def limit_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand Python tasks at most ``rows`` rows at once from now on; a smaller limit of the session stays.

    Spark's own limit of 10,000 is meant for short rows. With whole texts it takes a large part of an executor's memory,
    in the JVM and in Python.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)
