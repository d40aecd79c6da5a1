"""Small file operations on any Hadoop-compatible store (local, HDFS, object stores).

They go through the session's Hadoop ``FileSystem``, so a path works the
same on a laptop and on a cluster. Only markers and pointers are written
here; table data is always written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        data = spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to ``path`` so that readers see the old or the new content, never a part.

    The text goes to a sibling temporary file that is then renamed over
    ``path``. Renaming over a file is atomic on local and HDFS stores; on
    stores whose rename refuses an existing target the old file is removed
    first, which leaves a short window without the file.
    """
    p, fs = _fs(spark, path)
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(p, False)
        if not fs.rename(tmp, p):
            raise OSError(f"could not publish {path}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove ``path`` recursively. Callers pass only paths their own run created."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark write (its ``_SUCCESS`` marker)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")
