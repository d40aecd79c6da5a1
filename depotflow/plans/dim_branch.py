"""Weekly branch dimension: hierarchy, branches, cities and regions of the
listed divisions flattened into one 26-column table, published by full
refresh.

``run_dim_branch`` stages the extract as Parquet under the run's folder,
skips an empty extract (the previous table stays), checks the declared
limits and the ``id_branch`` key, then makes the new snapshot live in one
pointer rewrite. A failed attempt is retried once after a short wait; the
retry reuses the staged extract, and the folder is removed only after the
table is published.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.operators.conform import ColumnSpec, TableSpec, duplicate_keys, violations
from depotflow.operators.hierarchy import branch_dimension, hierarchy_keys, hierarchy_star_join
from depotflow.sources import files
from depotflow.sources.loads import FULL_REFRESH, LoadResult, load
from depotflow.session import run_folder

S = T.StringType()

# Declared columns of the branch dimension, in target order, with their
# character limits and GUID columns; the key is id_branch.
DIM_BRANCH_SPEC = TableSpec((
    ColumnSpec("id_branch", T.LongType(), sql_type="BIGINT"),
    ColumnSpec("branch_name", S, max_chars=50, sql_type="VARCHAR(50)"),
    ColumnSpec("fk_division", T.IntegerType(), sql_type="INTEGER"),
    ColumnSpec("division_name", S, max_chars=25, sql_type="VARCHAR(25)"),
    ColumnSpec("fk_rrs_lvl_1", T.IntegerType(), sql_type="INTEGER"),
    ColumnSpec("rrs_lvl_1_name", S, max_chars=35, sql_type="VARCHAR(35)"),
    ColumnSpec("fk_rrs_lvl_2", T.IntegerType(), sql_type="INTEGER"),
    ColumnSpec("rrs_lvl_2_name", S, max_chars=50, sql_type="VARCHAR(50)"),
    ColumnSpec("date_open", T.DateType(), sql_type="DATE"),
    ColumnSpec("date_close", T.DateType(), sql_type="DATE"),
    ColumnSpec("branch_type", S, max_chars=35, sql_type="VARCHAR(35)"),
    ColumnSpec("fk_city", T.IntegerType(), sql_type="INTEGER"),
    ColumnSpec("city_name", S, max_chars=50, sql_type="VARCHAR(50)"),
    ColumnSpec("fk_region", T.IntegerType(), sql_type="INTEGER"),
    ColumnSpec("region_name", S, max_chars=50, sql_type="VARCHAR(50)"),
    ColumnSpec("is_open", S, max_chars=12, sql_type="VARCHAR(12)"),
    ColumnSpec("total_area", T.DoubleType(), sql_type="DOUBLE"),
    ColumnSpec("sales_area", T.DoubleType(), sql_type="DOUBLE"),
    ColumnSpec("rental_rate", T.DoubleType(), sql_type="DOUBLE"),
    ColumnSpec("code_branch", T.DecimalType(38, 0), sql_type="DECIMAL(31,0)"),
    ColumnSpec("source_id", S, guid=True, sql_type="VARCHAR(36)"),
    ColumnSpec("city_source_id", S, guid=True, sql_type="VARCHAR(36)"),
    ColumnSpec("code_division", S, max_chars=7, sql_type="VARCHAR(7)"),
    ColumnSpec("rrs_lvl_1_code", S, max_chars=7, sql_type="VARCHAR(7)"),
    ColumnSpec("rrs_lvl_2_code", S, max_chars=7, sql_type="VARCHAR(7)"),
    ColumnSpec("format", S, max_chars=50, sql_type="VARCHAR(50)"),
), primary_key=("id_branch",))


def build(sources, divisions: Iterable[int]) -> DataFrame:
    """The dimension rows of ``divisions`` (no validation, no I/O)."""
    return branch_dimension(sources.territories, sources.branches, sources.cities, sources.branch_regions, divisions)


def key_violations(sources) -> DataFrame:
    """``id_branch`` values that are null or repeated over the hierarchy join of all divisions."""
    keys = hierarchy_keys(hierarchy_star_join(sources.territories, sources.branches, sources.cities,
                                              sources.branch_regions))
    return duplicate_keys(keys, "id_branch")


def limit_violations(dimension: DataFrame) -> DataFrame:
    """One row per limited column: ``column_name, limit_chars, bad_rows``.

    Text columns count values longer than their limit in characters; the two
    GUID columns (limit 36) count values that are not lower-case GUID text.
    """
    return violations(dimension, DIM_BRANCH_SPEC).select("column_name", "limit_chars", "bad_rows")


def run_dim_branch(spark: SparkSession, sources, target, divisions: Iterable[int], *, run_id: str,
                   retries: int = 1, retry_wait_s: float = 60.0, on_step=None) -> LoadResult:
    """Stage, validate and publish the dimension by full refresh; retry a failed attempt once."""
    attempt, divisions = 0, list(divisions)
    while True:
        try:
            return _attempt(spark, sources, target, divisions, run_id, on_step)
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
            time.sleep(retry_wait_s)


def _attempt(spark, sources, target, divisions, run_id, on_step) -> LoadResult:
    folder = run_folder(spark, "dim_branch", run_id, target.name, sources.data_dir, sorted(divisions))
    extract_path = f"{folder}/extract"
    if not files.committed(spark, extract_path):
        build(sources, divisions).write.mode("overwrite").parquet(extract_path)
    if on_step:
        on_step("extract")
    extract = spark.read.schema(DIM_BRANCH_SPEC.schema).parquet(extract_path)
    result = load(target, extract, mode=FULL_REFRESH, run_id=run_id, on_step=on_step)
    files.delete(spark, folder)
    return result
