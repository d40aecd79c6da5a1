"""Link audits, column accounts, even slices of a database table, and loads without transactions, on small made-up rows."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from depotflow.operators.conform import ColumnSpec, TableSpec
from depotflow.sources import jdbc

SPEC = TableSpec((ColumnSpec("k", T.StringType(), max_chars=5), ColumnSpec("n", T.IntegerType())))


def database():
    return jdbc.derby_memory(f"copies_{uuid.uuid4().hex[:10]}")


def test_even_slices_of_text_and_repeated_keys(spark):
    db = database()
    rows = [("it's", k % 50) for k in range(600)] + [(f"k{k:04}", k) for k in range(200)] + [(None, 1), ("late", None)]
    jdbc.write_table(spark.createDataFrame(rows, "k string, n int").coalesce(1).where("k IS NOT NULL"), db, '"t"', column_types="k VARCHAR(9)")
    query = 'SELECT "k", "n" FROM "t"'
    slices = jdbc.even_slices(spark, db, query, ["k", "n"], 4)
    read = jdbc.read_query(spark, db, query, slices=slices)
    sizes = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 230 and sum(sizes) == 801
    assert sorted(map(str, map(tuple, read.collect()))) == sorted(str(r) for r in rows if r[0])
    assert jdbc.read_query(spark, db, query + " WHERE \"n\" < 0", slices=jdbc.even_slices(spark, db, query + " WHERE \"n\" < 0", ["k"], 3)).count() == 0
