"""Queries over the branch hierarchy and the branch dimension.

Each function takes a Spark session and the folder holding the source
tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from depotflow.functions import columns as C
from depotflow.operators import hierarchy
from depotflow.params import DEFAULT_DIVISIONS
from depotflow.plans import dim_branch
from depotflow.sources.tables import Sources


def branch_dimension(spark: SparkSession, data_dir: str, divisions: Iterable[int] = DEFAULT_DIVISIONS) -> DataFrame:
    """The 26-column branch dimension of ``divisions``."""
    return dim_branch.build(Sources(spark, data_dir), divisions)


def branch_dimension_limits(spark: SparkSession, data_dir: str,
                            divisions: Iterable[int] = DEFAULT_DIVISIONS) -> DataFrame:
    """Breaches of the dimension's declared column limits, one row per limited column."""
    return dim_branch.limit_violations(branch_dimension(spark, data_dir, divisions))


def branch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id_branch`` values null or repeated over the hierarchy join of all divisions."""
    return dim_branch.key_violations(Sources(spark, data_dir))


def branch_hierarchy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of every branch joined to its territory, city and region (all divisions)."""
    s = Sources(spark, data_dir)
    return hierarchy.hierarchy_keys(hierarchy.hierarchy_star_join(s.territories, s.branches, s.cities,
                                                                  s.branch_regions))


def division_territories(spark: SparkSession, data_dir: str, divisions: Iterable[int] = DEFAULT_DIVISIONS) -> DataFrame:
    """Territory rows of the listed divisions."""
    return hierarchy.filter_divisions(Sources(spark, data_dir).territories, divisions)


def branch_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch columns picked and renamed into the dimension's naming."""
    return hierarchy.branch_columns(Sources(spark, data_dir).branches)


def branch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and close dates parsed from the branches' integer date keys."""
    return Sources(spark, data_dir).branches.select(
        "id", C.date_from_int_key("date_open_id").alias("date_open"),
        C.date_from_int_key("date_close_id").alias("date_close"))


def branch_open_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active or closed state of each branch."""
    return Sources(spark, data_dir).branches.select("id", C.open_closed_flag("date_close_id").alias("is_open"))


def branch_source_guids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch binary ids as GUID text in the straight and mixed-endian layouts."""
    return Sources(spark, data_dir).branches.select(
        "id", C.guid_from_binary("source_id", "straight").alias("source_id_straight"),
        C.guid_from_binary("source_id", "mixed").alias("source_id_mixed"))

