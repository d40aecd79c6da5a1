"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, at: dict[str, float], width: int) -> DataFrame:
    """Per group of ``keys`` one double column for each name in ``at``: that quantile of the whole numbers in ``value``.

    The quantile p of n sorted values lies at rank 1 + p(n - 1), interpolated
    linearly. Values are first counted in slices of ``width``; only the slices
    that hold a wanted rank are then sorted, so no group meets in one task.
    Nulls are ignored, and a group without values has no row. ``values`` is
    read twice: pass written rows.
    """
    keys = list(keys)
    counted = values.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_v")).agg(F.count("*").alias("_n"))
    counted = counted.withColumn("_slice", F.floor(F.col("_v") / width))
    group, upwards = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("_slice")
    slices = counted.groupBy(*keys, "_slice").agg(F.sum("_n").alias("_held")).select(
        *keys, "_slice", "_held", (F.sum("_held").over(upwards) - F.col("_held")).alias("_below"), F.sum("_held").over(group).alias("_all"))

    def ranks(name: str, p: float):
        rank = 1 + F.lit(float(p)) * (F.col("_all") - 1)
        part = rank - F.floor(rank)
        return [F.struct(F.lit(name).alias("name"), (F.floor(rank) + k).alias("rank"), share.alias("share")) for k, share in ((0, 1 - part), (1, part))]

    wanted = slices.withColumn("_w", F.explode(F.array(*[r for name, p in at.items() for r in ranks(name, p)]))).where(
        "_w.share > 0 AND _w.rank > _below AND _w.rank <= _below + _held")
    wanted = wanted.groupBy(*keys, "_slice", "_below").agg(F.collect_list("_w").alias("_wanted"))  # two for each quantile at most
    running = Window.partitionBy(*keys, "_slice").orderBy("_v")
    placed = counted.join(wanted, [*keys, "_slice"]).withColumn("_to", F.col("_below") + F.sum("_n").over(running))
    found = placed.select(*keys, "_v", "_n", "_to", F.explode("_wanted").alias("_w")).where("_w.rank <= _to AND _w.rank > _to - _n")
    return found.groupBy(*keys).agg(*[F.sum(F.when(F.col("_w.name") == name, F.col("_v") * F.col("_w.share"))).alias(name) for name in at])
