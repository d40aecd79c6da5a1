"""JSON messages of the supplier lookup service.

Request:  ``{"requested_products": [{"nomenclatureGuid": ..., "serialNumber": ...}, ...]}``
Response: a JSON array of objects carrying ``NomenclatureID``, ``SN`` and
``SupplierID`` (other fields are ignored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ANSWER_FIELDS = ["NomenclatureID", "SN", "SupplierID"]
ANSWER_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ANSWER_FIELDS])


def request_bodies(batched: DataFrame, guid_col: str = "nomenclature_guid", serial_col: str = "serial_number") -> DataFrame:
    """One JSON request body per ``batch_id``; keys sorted by product then serial, nulls written as null.

    A batch holds at most the batch size of keys, so each collected list is bounded.
    ``n_keys`` counts the keys of the batch.
    """
    item = F.struct(F.col(guid_col).alias("nomenclatureGuid"), F.col(serial_col).alias("serialNumber"))
    return batched.groupBy("batch_id").agg(
        F.to_json(F.struct(F.sort_array(F.collect_list(item)).alias("requested_products")),
                  {"ignoreNullFields": "false"}).alias("body"),
        F.count(F.lit(1)).cast("int").alias("n_keys"),
    )


def is_success(status) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return (s >= 200) & (s <= 299)


def is_json_array(body) -> Column:
    """True for exactly one complete, valid JSON array, false for anything else, null included.

    Spark's parser stops at the end of the first value. The body is therefore
    read as the element of an outer array, with and without another element
    after it: only a body that is one whole value gives lengths 2 and 1.
    """
    b = F.col(body) if isinstance(body, str) else body
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), b, F.lit(",0]")))
    return F.coalesce(b.rlike(r"\A[ \t\r\n]*\[") & (alone == 1) & (followed == 2), F.lit(False))


def is_usable(status, body) -> Column:
    """True for a successful reply whose body is a JSON array."""
    return F.coalesce(is_success(status), F.lit(False)) & is_json_array(body)


def answers(replies: DataFrame, status: str = "http_status", body: str = "body",
            keep: tuple[str, ...] = ("reply_id",)) -> DataFrame:
    """One row per element of every successful reply whose body is a valid JSON array.

    Columns: ``keep`` columns, ``element_index``, ``nomenclature_id``, ``sn``
    and ``supplier_id``, exactly as sent; a missing or null field is null,
    and so are all fields of an element that is not an object.
    """
    ok = replies.where(is_usable(status, body))
    return (
        ok.select(*keep, F.posexplode(F.from_json(F.col(body), T.ArrayType(T.StringType()))).alias("element_index", "element"))
        .select(*keep, "element_index", F.from_json("element", ANSWER_SCHEMA).alias("a"))
        .select(*keep, F.col("element_index").cast("int"),
                F.col("a.NomenclatureID").alias("nomenclature_id"),
                F.col("a.SN").alias("sn"),
                F.col("a.SupplierID").alias("supplier_id"))
    )


def reply_failures(replies: DataFrame, status: str = "http_status", body: str = "body",
                   key: str = "reply_id") -> DataFrame:
    """Replies and answer elements that give no usable answer, with the reason.

    Reply level (``element_index`` and ``field`` null): ``http_status`` for a
    status outside 200-299, ``empty`` for a null or empty body, ``bad_json``
    for a body that is not a complete JSON array. Element level: one row per
    element and missing or null field, reason ``missing_field``.
    """
    b = F.col(body)
    reason = (
        F.when(~F.coalesce(is_success(status), F.lit(False)), "http_status")
        .when(b.isNull() | (b == ""), "empty")
        .when(~is_json_array(body), "bad_json")
    )
    reply_level = replies.select(
        F.col(key), F.lit(None).cast("int").alias("element_index"), F.lit(None).cast("string").alias("field"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())
    elements = answers(replies, status, body, keep=(key,))
    missing = F.array(*[
        F.when(F.col(c).isNull(), F.lit(f)) for c, f in zip(["nomenclature_id", "sn", "supplier_id"], ANSWER_FIELDS)
    ])
    element_level = (
        elements.select(key, "element_index", F.explode(F.array_compact(missing)).alias("field"))
        .select(key, "element_index", "field", F.lit("missing_field").alias("reason"))
    )
    return reply_level.unionByName(element_level)
