"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import run_folder, write_and_read


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Every pass points each node's larger neighbours, then its smaller ones, at
    the smallest node it knows, until nothing changes: a number of passes that
    grows with the logarithm of the longest chain. Each pass is written to the
    shared checkpoint folder, so a lost executor costs one pass at most. Null
    ends and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    high, low = F.greatest(a, b), F.least(a, b)
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    edges = write_and_read(edges.select(high.alias("u"), low.alias("v")).distinct(), f"{folder}/0")
    step = 0
    while True:
        step += 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u != v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), "m").where("u != m")
        new = write_and_read(smaller.select("u", F.col("m").alias("v")).distinct(), f"{folder}/{step}")
        # A star forest, where every node has one link and no centre has one, is final.
        centres = new.select("v").distinct()
        counts = new.agg(F.count("*"), F.countDistinct("u")).first()
        if counts[0] == counts[1] and new.join(centres.withColumnRenamed("v", "u"), "u", "left_semi").isEmpty():
            return new.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                centres.select("v", "v"))
        edges = new
