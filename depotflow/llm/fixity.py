"""Find records that differ between two replicas of an archive by comparing hash trees.

Every record is hashed; ranges of record offsets are hashed over their records, and wider
ranges over the ranges in them, up to one root for each file. Where the roots differ, only the
children of differing ranges are looked at, level by level, down to single records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import run_folder, write_and_read

FANOUT = 64


def _combined(digests: DataFrame, *keys: str) -> DataFrame:
    """One digest for each key over the digests that have it, in whatever order they come."""
    return digests.groupBy(*keys).agg(F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), ","), 256).alias("digest"))


def hash_tree(records: DataFrame, offset_col: str, columns: list[str], levels: int, folder: str,
              file_col: str | None = None) -> list[DataFrame]:
    """Nodes (file, at, digest) of every level, single offsets first; each node covers ``FANOUT`` of the level below.

    Records that share an offset are first hashed in groups by the start of their own hash, so no task has to hold them all.
    """
    binary = {c for c, kind in records.dtypes if kind == "binary"}  # as text, different bytes could look the same
    content = F.to_json(F.struct(*((F.hex(c) if c in binary else F.col(c).cast("string")).alias(f"c{k}") for k, c in enumerate(columns))),
                        {"ignoreNullFields": "false"})
    file = F.struct((F.col(file_col) if file_col else F.lit(0)).alias("name"))  # a struct, so that null names meet in joins
    hashed = records.select(file.alias("file"), F.coalesce(F.col(offset_col).cast("long"), F.lit(-1)).alias("at"), F.sha2(content, 256).alias("h"))
    counted = hashed.groupBy("file", "at", "h").agg(F.count("*").alias("n"))  # repeated records are one entry with a count
    level = counted.select("file", "at", F.substring("h", 1, 3).alias("part"), F.concat_ws(":", "h", "n").alias("digest"))
    level = _combined(level, "file", "at", "part")
    tree = []
    for k in range(levels + 1):
        nodes = write_and_read(_combined(level, "file", "at"), f"{folder}/{k}")
        tree.append(nodes)
        level = nodes.select("file", F.floor(F.col("at") / FANOUT).alias("at"), F.concat_ws(":", "at", "digest").alias("digest"))
    return tree


def differing_records(first: DataFrame, second: DataFrame, offset_col: str, columns: list[str],
                      file_col: str | None = None) -> DataFrame:
    """(offset, status): the offsets whose records are ``changed``, or ``missing`` from the second or the first replica.

    In an archive of many files ``file_col`` names the file of each record; offsets then count within their file, and
    the result has that column in front. Offsets are integers from 0; records with a null offset count as offset -1. Records that share an offset are compared together, with how
    often each occurs. Two empty or equal replicas give an empty result. Other columns than ``columns`` are ignored.
    """
    spark = first.sparkSession
    folder = run_folder(spark, "fixity")
    top = max((x.agg(F.max(F.col(offset_col).cast("long"))).first()[0] or 0) for x in (first, second))
    levels = 1
    while top >= FANOUT ** levels:
        levels += 1
    trees = [hash_tree(x, offset_col, columns, levels, f"{folder}/{name}", file_col) for x, name in ((first, "first"), (second, "second"))]
    open_ranges = None
    for k in range(levels, -1, -1):
        a, b = (tree[k].withColumn("up", F.floor(F.col("at") / FANOUT)) for tree in trees)
        if open_ranges is not None:
            a, b = (x.join(open_ranges, ["file", "up"], "left_semi") for x in (a, b))
        both = a.select("file", "at", F.col("digest").alias("a")).join(
            b.select("file", "at", F.col("digest").alias("b")), ["file", "at"], "full_outer")
        differ = write_and_read(both.where(~F.col("a").eqNullSafe(F.col("b"))), f"{folder}/differ-{k}")
        open_ranges = differ.select("file", F.col("at").alias("up"))
    status = F.when(F.col("b").isNull(), "missing from second").when(F.col("a").isNull(), "missing from first").otherwise("changed")
    return differ.select(*([F.col("file.name").alias(file_col)] if file_col else []), F.col("at").alias("offset"), status.alias("status"))
