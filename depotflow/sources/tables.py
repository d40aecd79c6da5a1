"""Declared schemas of the warehouse source tables and a typed reader.

Every source is read with an explicit ``StructType`` so that a drifted or
mistyped file fails at the scan instead of being re-inferred downstream.
Timestamps are wall-clock values (``timestamp_ntz``); ids are GUID text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "stock_register": T.StructType([
        T.StructField("period", NTZ),
        T.StructField("branch_id", S),
        T.StructField("status_id", S),
        T.StructField("product_id", S),
        T.StructField("item_key", S),
        T.StructField("storehouse_id", S),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("quantity", T.DecimalType(18, 3)),
    ]),
    "products": T.StructType([
        T.StructField("product_id", S),
        T.StructField("name", S),
        T.StructField("code", S),
        T.StructField("deletion_mark", T.BooleanType()),
    ]),
    "storehouses": T.StructType([
        T.StructField("storehouse_id", S),
        T.StructField("name", S),
        T.StructField("branch_id", S),
    ]),
    "intake_docs": T.StructType([
        T.StructField("doc_id", S),
        T.StructField("number", S),
        T.StructField("doc_ts", NTZ),
        T.StructField("operation", S),
        T.StructField("posted", T.BooleanType()),
        T.StructField("deletion_mark", T.BooleanType()),
    ]),
    "intake_lines": T.StructType([
        T.StructField("doc_id", S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("item_key", S),
    ]),
    "defect_docs": T.StructType([
        T.StructField("doc_id", S),
        T.StructField("number", S),
        T.StructField("doc_ts", NTZ),
        T.StructField("operation", S),
        T.StructField("posted", T.BooleanType()),
        T.StructField("changed_at", NTZ),
    ]),
    "defect_lines": T.StructType([
        T.StructField("doc_id", S),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("item_key", S),
        T.StructField("batch_id", S),
        T.StructField("serial", S),
    ]),
    "supplier_replies": T.StructType([
        T.StructField("reply_id", T.LongType()),
        T.StructField("sent_at", NTZ),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]),
    "territories": T.StructType([
        T.StructField("id2", T.IntegerType()),
        T.StructField("name2", S),
        T.StructField("code2", S),
        T.StructField("id3", T.IntegerType()),
        T.StructField("name3", S),
        T.StructField("code3", S),
        T.StructField("id4", T.IntegerType()),
        T.StructField("name4", S),
        T.StructField("code4", S),
    ]),
    "cities": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", S),
        T.StructField("region_id", T.IntegerType()),
        T.StructField("source_id", T.BinaryType()),
    ]),
    "branch_regions": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("name", S),
    ]),
    "branches": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", S),
        T.StructField("type", S),
        T.StructField("format", S),
        T.StructField("code", T.DecimalType(38, 0)),
        T.StructField("territory_id", T.IntegerType()),
        T.StructField("city_id", T.IntegerType()),
        T.StructField("date_open_id", T.LongType()),
        T.StructField("date_close_id", T.LongType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("sales_area", T.DoubleType()),
        T.StructField("rental_rate", T.DoubleType()),
        T.StructField("source_id", T.BinaryType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Sources:
    """Lazy accessor for the source tables of one data folder.

    ``Sources(spark, data_dir).stock_register`` reads that table with its
    declared schema; nothing is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
