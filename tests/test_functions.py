"""Column helpers, key batching, request bodies and reply parsing on small rows built here."""

import datetime as dt
import json
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depotflow.functions import columns as C
from depotflow.functions.messages import answers, reply_failures, request_bodies
from depotflow.operators.keys import batch_keys, row_count
from depotflow.plans.report_queries import distinct_serial_estimate, lookup_batches, lookup_keys


def test_guid_layouts(spark):
    b = bytes(range(16))
    df = spark.createDataFrame([(bytearray(b),), (bytearray(b"short"),), (None,)], "b binary")
    got = df.select(C.guid_from_binary("b", "straight").alias("s"), C.guid_from_binary("b", "mixed").alias("m")).collect()
    assert got[0].s == "00010203-0405-0607-0809-0a0b0c0d0e0f"
    assert got[0].m == "03020100-0504-0706-0809-0a0b0c0d0e0f"
    assert got[1].s is None and got[2].m is None


def test_date_keys_use_first_eight_digits(spark):
    df = spark.createDataFrame([(20230213,), (2023021399,), (None,)], "k bigint")
    got = [r.d for r in df.select(C.date_from_int_key("k").alias("d")).collect()]
    assert got == [dt.date(2023, 2, 13), dt.date(2023, 2, 13), None]


def test_invalid_date_key_fails(spark):
    df = spark.createDataFrame([(20231399,)], "k bigint")
    with pytest.raises(Exception):
        df.select(C.date_from_int_key("k")).collect()


def test_open_flag_ignores_future_close(spark):
    df = spark.createDataFrame([(None,), (29990101,)], "k bigint")
    got = [r.f for r in df.select(C.open_closed_flag("k").alias("f")).collect()]
    assert got == ["Действующий", "Закрытый"]
    assert all(len(v) <= 12 for v in got)


def test_label_skips_null_parts(spark):
    df = spark.createDataFrame([("РСБ-000123", dt.datetime(2023, 3, 5, 14, 7, 9, 800000)), (None, None)],
                               "n string, t timestamp_ntz")
    got = [r.l for r in df.select(C.document_label("n", "t").alias("l")).collect()]
    assert got == ["Работа с браком РСБ-000123 от 05.03.2023 14:07:09", "Работа с браком  от "]


def test_days_since_ignores_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 14, 23, 59, 59),), (dt.datetime(2025, 2, 1),)],
                               "t timestamp_ntz")
    got = [r.d for r in df.select(C.days_since("t", "2025-01-15 12:00:00").alias("d")).collect()]
    assert got == [1, -17]


def test_serial_priority_and_unicode_lower(spark):
    df = spark.createDataFrame([("", "X"), (None, " ЁЖ "), (None, None)], "a string, b string")
    got = [r.s for r in df.select(C.first_serial_lower("a", "b").alias("s")).collect()]
    assert got == ["", " ёж ", None]


def keys_frame(spark, n):
    rows = [(f"{i % 7:08d}-0000-0000-0000-000000000000" if i % 11 else None, f"sn{i}") for i in range(n)]
    return spark.createDataFrame(rows, "nomenclature_guid string, serial_number string")


@pytest.mark.parametrize("n", [0, 1, 100, 101, 250])
def test_batches_hold_each_key_once_and_at_most_100(spark, n):
    keys = keys_frame(spark, n)
    batched = batch_keys(keys, 100, buckets=7).collect()
    assert Counter((r.nomenclature_guid, r.serial_number) for r in batched) == Counter(
        (r.nomenclature_guid, r.serial_number) for r in keys.collect())
    sizes = Counter(r.batch_id for r in batched)
    assert all(1 <= s <= 100 for s in sizes.values())
    assert len(sizes) == math.ceil(n / 100)
    assert row_count(keys).first().min_batches == math.ceil(n / 100)


def test_batches_do_not_depend_on_partitioning(spark):
    keys = keys_frame(spark, 250)
    a = {(r.nomenclature_guid, r.serial_number): r.batch_id for r in batch_keys(keys, 100, 7).collect()}
    b = {(r.nomenclature_guid, r.serial_number): r.batch_id
         for r in batch_keys(keys.repartition(7), 100, 7).collect()}
    assert a == b


def test_request_bodies_cover_every_key_once(spark):
    keys = keys_frame(spark, 250)
    bodies = request_bodies(batch_keys(keys, 100, 7)).collect()
    seen = Counter()
    for r in bodies:
        items = json.loads(r.body)["requested_products"]
        assert 1 <= len(items) <= 100
        assert items == sorted(items, key=lambda i: (i["nomenclatureGuid"] or "", i["serialNumber"]))
        seen.update((i["nomenclatureGuid"], i["serialNumber"]) for i in items)
    assert seen == Counter((r.nomenclature_guid, r.serial_number) for r in keys.collect())
    assert any('"nomenclatureGuid":null' in r.body for r in bodies)


def test_reply_parsing_and_failures(spark):
    # Replies made up for the test: good, truncated, object, server error, empty and partial answers.
    rows = [
        (1, 200, '[{"NomenclatureID":"a","SN":"s","SupplierID":"x","Source":"r"},{"SN":"t"}]'),
        (2, 200, '[{"NomenclatureID":"a","SN":"s"'),
        (3, 200, '{"NomenclatureID":"a","SN":"s","SupplierID":"x"}'),
        (4, 500, "upstream error"),
        (5, 204, None),
        (6, 200, ""),
        (7, 200, '[{"NomenclatureID":"a","SN":"S","SupplierID":"x"},{"NomenclatureID":"a","SN":"S","SupplierID":"x"}]'),
    ]
    df = spark.createDataFrame(rows, "reply_id bigint, http_status int, body string")
    got = Counter((r.reply_id, r.nomenclature_id, r.sn, r.supplier_id) for r in answers(df).collect())
    assert got == Counter([(1, None, "t", None), (1, "a", "s", "x"), (7, "a", "S", "x"), (7, "a", "S", "x")])
    fails = Counter((r.reply_id, r.element_index, r.field, r.reason) for r in reply_failures(df).collect())
    assert fails == Counter([
        (1, 1, "NomenclatureID", "missing_field"), (1, 1, "SupplierID", "missing_field"),
        (2, None, None, "bad_json"), (3, None, None, "bad_json"), (4, None, None, "http_status"),
        (5, None, None, "empty"), (6, None, None, "empty"),
    ])


def test_serial_estimate_within_three_percent(spark, sf001):
    from depotflow.sources.tables import read_table
    exact = read_table(spark, sf001, "defect_lines").where(F.col("serial").isNotNull()).select(
        F.lower("serial")).distinct().count()
    est = distinct_serial_estimate(spark, sf001).first().n_estimate
    assert abs(est - exact) / exact <= 0.03


def test_lookup_batches_match_distinct_keys(spark, sf001):
    keys = Counter(tuple(r) for r in lookup_keys(spark, sf001).collect())
    batched = lookup_batches(spark, sf001).collect()
    assert Counter((r.nomenclature_guid, r.serial_number) for r in batched) == keys
