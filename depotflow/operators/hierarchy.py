"""Branch hierarchy: division filter, star join and dimension columns.

The hierarchy tables (territories, cities, regions) are small catalogues;
branches grow with the chain. All joins are inner equi-joins, so Spark
broadcasts whichever side its size statistics show to be small and falls
back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions import columns as C


def filter_divisions(territories: DataFrame, divisions: Iterable[int]) -> DataFrame:
    """Territory rows whose division (``id2``) is in ``divisions``; repeats are kept."""
    return territories.where(F.col("id2").isin([int(d) for d in divisions]))


def hierarchy_star_join(territories: DataFrame, branches: DataFrame, cities: DataFrame,
                        regions: DataFrame) -> DataFrame:
    """Join each branch to its level-4 territory, its city and the city's region.

    A branch with a null or dangling parent is dropped; a repeated ``id4``
    repeats the branch. Columns of each side are prefixed ``t_``, ``b_``,
    ``c_`` and ``r_``.
    """
    t = territories.select([F.col(c).alias(f"t_{c}") for c in territories.columns])
    b = branches.select([F.col(c).alias(f"b_{c}") for c in branches.columns])
    c = cities.select([F.col(x).alias(f"c_{x}") for x in cities.columns])
    r = regions.select([F.col(x).alias(f"r_{x}") for x in regions.columns])
    return (
        b.join(t, F.col("b_territory_id") == F.col("t_id4"), "inner")
        .join(c, F.col("b_city_id") == F.col("c_id"), "inner")
        .join(r, F.col("c_region_id") == F.col("r_id"), "inner")
    )


def hierarchy_keys(joined: DataFrame) -> DataFrame:
    """Key columns of a star-joined branch row."""
    return joined.select(
        F.col("b_id").alias("id_branch"),
        F.col("t_id2").alias("fk_division"),
        F.col("t_id3").alias("fk_rrs_lvl_1"),
        F.col("t_id4").alias("fk_rrs_lvl_2"),
        F.col("c_id").alias("fk_city"),
        F.col("r_id").alias("fk_region"),
    )


def branch_columns(branches: DataFrame) -> DataFrame:
    """Pick, rename and order branch columns into the dimension's naming."""
    return branches.select(
        F.col("id").alias("id_branch"),
        F.col("name").alias("branch_name"),
        F.col("type").alias("branch_type"),
        F.col("code").alias("code_branch"),
        F.col("format").alias("format"),
    )


def dimension_columns(joined: DataFrame, guid_layout: str = "mixed") -> DataFrame:
    """The 26 dimension columns of a star-joined branch row, in target order."""
    return joined.select(
        F.col("b_id").alias("id_branch"),
        F.col("b_name").alias("branch_name"),
        F.col("t_id2").alias("fk_division"),
        F.col("t_name2").alias("division_name"),
        F.col("t_id3").alias("fk_rrs_lvl_1"),
        F.col("t_name3").alias("rrs_lvl_1_name"),
        F.col("t_id4").alias("fk_rrs_lvl_2"),
        F.col("t_name4").alias("rrs_lvl_2_name"),
        C.date_from_int_key("b_date_open_id").alias("date_open"),
        C.date_from_int_key("b_date_close_id").alias("date_close"),
        F.col("b_type").alias("branch_type"),
        F.col("c_id").alias("fk_city"),
        F.col("c_name").alias("city_name"),
        F.col("r_id").alias("fk_region"),
        F.col("r_name").alias("region_name"),
        C.open_closed_flag("b_date_close_id").alias("is_open"),
        F.col("b_total_area").alias("total_area"),
        F.col("b_sales_area").alias("sales_area"),
        F.col("b_rental_rate").alias("rental_rate"),
        F.col("b_code").alias("code_branch"),
        C.guid_from_binary("b_source_id", guid_layout).alias("source_id"),
        C.guid_from_binary("c_source_id", guid_layout).alias("city_source_id"),
        F.col("t_code2").alias("code_division"),
        F.col("t_code3").alias("rrs_lvl_1_code"),
        F.col("t_code4").alias("rrs_lvl_2_code"),
        F.col("b_format").alias("format"),
    )


def branch_dimension(territories: DataFrame, branches: DataFrame, cities: DataFrame,
                     regions: DataFrame, divisions: Iterable[int], guid_layout: str = "mixed") -> DataFrame:
    """Flatten hierarchy, branches, cities and regions of ``divisions`` into the 26-column dimension."""
    joined = hierarchy_star_join(filter_divisions(territories, divisions), branches, cities, regions)
    return dimension_columns(joined, guid_layout)
