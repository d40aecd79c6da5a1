"""Incremental versions of the warehouse views as Structured Streaming queries.

* ``intake_times``: each item's latest intake time while intake lines arrive.
* ``stock_balances``: current defective balances while register rows arrive.
* ``reply_answers``: supplier replies parsed into answers and failures as
  they arrive, append-only.
* ``latest_defect_documents``: each balance item's latest op and sog
  documents while defect documents and lines arrive as change streams.

Static tables (catalogues, intake documents) are joined to the stream as
batch DataFrames. Every query keeps its progress and state under its own
checkpoint folder and writes through ``sinks.batch_log``, so a stopped
query restarted on the same folders neither loses nor doubles rows.
Queries run with ``availableNow``: they process what has arrived and stop,
which is how a scheduled incremental job runs; a continuously running
deployment uses a processing-time trigger instead. The ``compact_*``
functions fold a view's batches into one snapshot so that reads stay cheap
as batches accumulate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depotflow.functions.columns import document_label
from depotflow.functions.messages import answers, reply_failures
from depotflow.operators import stock
from depotflow.params import ReportParams
from depotflow.sources.tables import SCHEMAS
from depotflow.streaming.sinks import batch_log, compact, read_appended, read_latest, run_to_end

INTAKE_TIME_SCHEMA = T.StructType([T.StructField("item_key", T.StringType()),
                                   T.StructField("intake_ts", T.TimestampNTZType())])
BALANCE_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()), T.StructField("nomenclatureguid", T.StringType()),
    T.StructField("code", T.StringType()), T.StructField("item_key", T.StringType()),
    T.StructField("storehouse", T.StringType()), T.StructField("amount", stock.AMOUNT),
    T.StructField("quantity", stock.QUANTITY), T.StructField("intake_ts", T.TimestampNTZType()),
])
INTAKE_TIME_KEYS = ["item_key"]
BALANCE_KEYS = ["product", "nomenclatureguid", "code", "item_key", "storehouse"]
ANSWER_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()), T.StructField("nomenclature_id", T.StringType()),
    T.StructField("sn", T.StringType()), T.StructField("supplier_id", T.StringType()),
])
FAILURE_SCHEMA = T.StructType([
    T.StructField("reply_id", T.LongType()), T.StructField("element_index", T.IntegerType()),
    T.StructField("field", T.StringType()), T.StructField("reason", T.StringType()),
])


def _stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def _start(df: DataFrame, out_root: str, checkpoint: str, mode: str) -> None:
    q = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_log(out_root)).trigger(availableNow=True).start())
    run_to_end(q)


# ---- latest intake time per item ------------------------------------------------------------

def intake_time_updates(lines: DataFrame, intake_docs: DataFrame, intake_operation: str) -> DataFrame:
    """Streaming running maximum of intake time per item (lines stream joined to static headers)."""
    docs = intake_docs.where(F.col("operation") == F.lit(intake_operation)).select("doc_id", "doc_ts")
    return (lines.select("doc_id", "item_key").join(docs, "doc_id", "inner")
            .groupBy("item_key").agg(F.max("doc_ts").alias("intake_ts")))


def run_intake_times(spark: SparkSession, lines_path: str, intake_docs: DataFrame, intake_operation: str,
                     out_root: str, checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Process the intake lines that have arrived at ``lines_path`` and update the view at ``out_root``."""
    updates = intake_time_updates(_stream(spark, lines_path, "intake_lines", files_per_batch), intake_docs,
                                  intake_operation)
    _start(updates, out_root, checkpoint, "update")


def read_intake_times(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, out_root, INTAKE_TIME_SCHEMA, INTAKE_TIME_KEYS)


def compact_intake_times(spark: SparkSession, out_root: str) -> int | None:
    """Fold the intake-time view's batches into one snapshot (see ``sinks.compact``)."""
    return compact(spark, out_root, INTAKE_TIME_SCHEMA, INTAKE_TIME_KEYS)


# ---- current defective balances ---------------------------------------------------------------

def balance_updates(register: DataFrame, products: DataFrame, storehouses: DataFrame, intake_lines: DataFrame,
                    intake_docs: DataFrame, params: ReportParams) -> DataFrame:
    """Streaming running balances per group; each register row counts once per intake line of its item."""
    current = stock.current_stock(register, params.period, params.branch_id, params.status_id)
    intake = stock.item_intake(intake_lines, intake_docs, params.intake_operation)
    p = products.select(F.col("product_id").alias("_pid"), F.col("name").alias("product"), "code")
    s = storehouses.select(F.col("storehouse_id").alias("_sid"), F.col("name").alias("storehouse"))
    mult = F.coalesce(F.col("n_lines"), F.lit(1)).cast(T.DecimalType(20, 0))
    joined = (current.join(intake, "item_key", "left")
              .join(p, current["product_id"] == p["_pid"], "left")
              .join(s, current["storehouse_id"] == s["_sid"], "left"))
    return joined.groupBy("product", F.col("product_id").alias("nomenclatureguid"), "code", "item_key",
                          "storehouse").agg(
        F.sum(F.col("amount") * mult).cast(stock.AMOUNT).alias("amount"),
        F.sum(F.col("quantity") * mult).cast(stock.QUANTITY).alias("quantity"),
        F.max("intake_ts").alias("intake_ts"))


def run_stock_balances(spark: SparkSession, register_path: str, sources, params: ReportParams, out_root: str,
                       checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Process the register rows that have arrived at ``register_path`` and update the balances view."""
    updates = balance_updates(_stream(spark, register_path, "stock_register", files_per_batch), sources.products,
                              sources.storehouses, sources.intake_lines, sources.intake_docs, params)
    _start(updates, out_root, checkpoint, "update")


def read_stock_balances(spark: SparkSession, out_root: str) -> DataFrame:
    return read_latest(spark, out_root, BALANCE_SCHEMA, BALANCE_KEYS)


def compact_stock_balances(spark: SparkSession, out_root: str) -> int | None:
    """Fold the balances view's batches into one snapshot (see ``sinks.compact``)."""
    return compact(spark, out_root, BALANCE_SCHEMA, BALANCE_KEYS)


# ---- supplier replies -------------------------------------------------------------------------

def run_reply_answers(spark: SparkSession, replies_path: str, answers_root: str, failures_root: str,
                      checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Parse the replies that have arrived into the append-only answers and failures tables."""
    write_answers, write_failures = batch_log(answers_root), batch_log(failures_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_answers(answers(batch).select(*ANSWER_SCHEMA.names), batch_id)
        write_failures(reply_failures(batch), batch_id)

    q = (_stream(spark, replies_path, "supplier_replies", files_per_batch).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(each_batch).trigger(availableNow=True).start())
    run_to_end(q)


def read_reply_answers(spark: SparkSession, answers_root: str) -> DataFrame:
    return read_appended(spark, answers_root, ANSWER_SCHEMA)


def read_reply_failures(spark: SparkSession, failures_root: str) -> DataFrame:
    return read_appended(spark, failures_root, FAILURE_SCHEMA)


def compact_reply_tables(spark: SparkSession, answers_root: str, failures_root: str) -> None:
    """Fold the answers and failures tables' batches into one snapshot each (see ``sinks.compact``)."""
    compact(spark, answers_root, ANSWER_SCHEMA)
    compact(spark, failures_root, FAILURE_SCHEMA)


# ---- latest defect documents ------------------------------------------------------------------

_LINE_SCHEMA = T.StructType([
    T.StructField("item_key", T.StringType()), T.StructField("operation", T.StringType()), T.StructField("doc_id", T.StringType()),
    T.StructField("number", T.StringType()), T.StructField("doc_ts", T.TimestampNTZType()), T.StructField("posted", T.BooleanType()),
    T.StructField("batch_id", T.StringType()), T.StructField("serial", T.StringType()),
])


def latest_document_updates(docs: DataFrame, lines: DataFrame, items: DataFrame, operations) -> DataFrame:
    """Each line of a balance item with its header, once both have arrived, if the document is later than the item's intake.

    ``items`` is static ``item_key, intake_ts``. Lines of other items are
    dropped before they wait for their header, so the kept state holds only
    the lines that can count.
    """
    d = docs.where(F.col("operation").isin(list(operations))).select(
        F.col("doc_id").alias("_hid"), "number", "doc_ts", "operation", "posted")
    line_rows = (lines.select("doc_id", "item_key", "batch_id", "serial")
                 .join(items.where(F.col("intake_ts").isNotNull()).select("item_key", "intake_ts"), "item_key", "inner"))
    return (line_rows.join(d, (line_rows["doc_id"] == d["_hid"]) & (d["doc_ts"] > line_rows["intake_ts"]), "inner")
            .select(*_LINE_SCHEMA.names))


def _with_latest_time(lines: DataFrame) -> DataFrame:
    """Lines with ``_latest``, the time of the latest posted document of their item and operation (null: none yet)."""
    keys = ["item_key", "operation"]
    latest = lines.where("posted").groupBy(*keys).agg(F.max("doc_ts").alias("_latest"))
    return lines.join(latest, keys, "left")


def _not_overtaken(lines: DataFrame) -> DataFrame:
    """The lines that are the latest or can still be, when a posted document of the same time arrives."""
    return _with_latest_time(lines).where(F.col("_latest").isNull() | (F.col("doc_ts") >= F.col("_latest"))).select(*lines.columns)


def run_latest_defect_documents(spark: SparkSession, docs_path: str, lines_path: str, items: DataFrame,
                                operations, out_root: str, checkpoint: str, files_per_batch: int | None = 1) -> None:
    """Process the documents and lines that have arrived and update the latest-documents view.

    ``items`` is read again for every micro-batch and should be a written table.
    """
    updates = latest_document_updates(_stream(spark, docs_path, "defect_docs", files_per_batch),
                                      _stream(spark, lines_path, "defect_lines", files_per_batch), items,
                                      operations)
    _start(updates, out_root, checkpoint, "append")


def read_latest_defect_documents(spark: SparkSession, out_root: str) -> DataFrame:
    """Every line at the latest posted time of its item and operation, as of the last micro-batch."""
    rows = _with_latest_time(read_appended(spark, out_root, _LINE_SCHEMA)).where(F.col("doc_ts") == F.col("_latest"))
    return rows.select("doc_id", document_label("number", "doc_ts").alias("doc_label"), "operation", "doc_ts",
                       "batch_id", "item_key", "serial")


def compact_latest_defect_documents(spark: SparkSession, out_root: str) -> int | None:
    """Fold the latest-documents view's batches into one snapshot without overtaken lines (see ``sinks.compact``)."""
    return compact(spark, out_root, _LINE_SCHEMA, keep=_not_overtaken)


def balance_items(sources, params: ReportParams) -> DataFrame:
    """Static ``item_key, intake_ts`` of every balance item, the input of the latest-documents view."""
    current = stock.current_stock(sources.stock_register, params.period, params.branch_id, params.status_id)
    items = current.select("item_key").where(F.col("item_key").isNotNull()).distinct()
    intake = stock.item_intake(sources.intake_lines, sources.intake_docs, params.intake_operation, items)
    return items.join(intake.select("item_key", "intake_ts"), "item_key", "left")
