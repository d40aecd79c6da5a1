"""Target-table specifications and the checks a load runs before publishing.

A ``TableSpec`` lists a target's columns with the limits its database
declares (``varchar(n)``, ``uuid``, ``int``). ``violations`` counts breaches
of every rule in a single aggregation pass, so validation costs one scan of
the staged rows however many rules there are.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.columns import is_guid_text


@dataclass(frozen=True)
class ColumnSpec:
    """One declared target column.

    ``max_chars`` limits text length in characters (not bytes); ``guid``
    requires lower-case 8-4-4-4-12 text; ``integral`` rejects values with a
    fractional part. Nulls break no rule.
    """

    name: str
    dtype: T.DataType
    max_chars: int | None = None
    guid: bool = False
    integral: bool = False
    sql_type: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """Declared columns of a target table, in target order, and its primary key."""

    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype) for c in self.columns])

    def ddl(self) -> str:
        """Column list for ``CREATE TABLE``, using each column's SQL type when given."""
        parts = []
        for c in self.columns:
            sql = c.sql_type or c.dtype.simpleString()
            parts.append(f"`{c.name}` {sql}")
        return ", ".join(parts)


def rules(spec: TableSpec) -> list[tuple[str, str, int | None, object]]:
    """(column, rule, limit, breach expression) for every rule in ``spec``."""
    out = []
    for c in spec.columns:
        col = F.col(c.name)
        if c.max_chars is not None:
            out.append((c.name, f"max_length_{c.max_chars}", c.max_chars, F.char_length(col) > c.max_chars))
        if c.guid:
            out.append((c.name, "guid", 36, col.isNotNull() & ~is_guid_text(col)))
        if c.integral:
            v = col.cast("double")
            out.append((c.name, "integer", None, col.isNotNull() & (v != F.floor(v))))
    return out


def violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per rule of ``spec``: ``column_name, rule, limit_chars, bad_rows``.

    All counts come from one global aggregation (partial sums per task, one
    tiny final merge), then are unpivoted with ``stack``.
    """
    rs = rules(spec)
    if not rs:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, limit_chars int, bad_rows bigint")
    aggs = [F.sum(F.when(breach, 1).otherwise(0)).cast("bigint").alias(f"r{i}") for i, (_, _, _, breach) in enumerate(rs)]
    counted = df.agg(*aggs)
    stack_args = ", ".join(
        f"'{name}', '{rule}', {('CAST(' + str(limit) + ' AS INT)') if limit is not None else 'CAST(NULL AS INT)'}, coalesce(r{i}, 0L)"
        for i, (name, rule, limit, _) in enumerate(rs)
    )
    return counted.selectExpr(f"stack({len(rs)}, {stack_args}) AS (column_name, rule, limit_chars, bad_rows)")


def duplicate_keys(df: DataFrame, *key: str) -> DataFrame:
    """Values of the whole key that have a null or occur more than once, with their row count ``n``.

    A partial count per task precedes the shuffle, so a hot key costs one
    row per task, not one row per occurrence.
    """
    return (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") > 1) | reduce(or_, (F.col(k).isNull() for k in key)))
    )


class ValidationError(Exception):
    """Raised when staged rows break a declared rule; the target is left unchanged."""
