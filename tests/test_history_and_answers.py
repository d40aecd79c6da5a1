"""The versioned table and the answer store on hand-worked rows. Keys, suppliers and replies are made up for the tests."""

import datetime
import itertools
import json

import pytest
from pyspark.sql import types as T

from depotflow.operators.answer_store import AnswerStore
from depotflow.operators.conform import ValidationError
from depotflow.sources.history import VersionedTable

SCHEMA = T.StructType().add("id", T.LongType()).add("name", T.StringType()).add("area", T.DoubleType())


def day(k):
    return datetime.date(2025, 1, k)


def versions(table):
    return sorted(((r.id, r.name, r.area, r.valid_from.day, r.valid_to and r.valid_to.day) for r in table.read().collect()), key=str)


def test_versions_of_changed_dropped_and_returning_rows(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/history", SCHEMA, "id")
    snapshots = {
        1: [(1, "a", None), (2, "b", 1.0), (3, "c", 2.0)],
        8: [(1, "a", None), (2, "B", 1.0), (4, None, None)],
        15: [(1, "a", 0.0), (3, "c", 2.0), (4, None, None)],
    }
    for k, rows in snapshots.items():
        assert table.merge(spark.createDataFrame(rows, SCHEMA), day(k))
        before = versions(table)
        assert not table.merge(spark.createDataFrame(rows, SCHEMA), day(k)) and versions(table) == before
    expected = sorted([(1, "a", None, 1, 15), (1, "a", 0.0, 15, None), (2, "b", 1.0, 1, 8), (2, "B", 1.0, 8, 15), (3, "c", 2.0, 1, 8),
                       (3, "c", 2.0, 15, None), (4, None, None, 8, None)], key=str)
    assert versions(table) == expected
    # An old snapshot again changes nothing; another one for a merged day, or with repeated keys, is refused.
    assert not table.merge(spark.createDataFrame(snapshots[8], SCHEMA), day(8))
    for rows, k in (([(9, "x", None)], 8), ([(9, "x", None)] * 2, 22), ([(None, "x", None)], 22)):
        with pytest.raises(ValidationError):
            table.merge(spark.createDataFrame(rows, SCHEMA), day(k))
    assert versions(table) == expected
    assert {r.id for r in table.as_of(day(9)).collect()} == {1, 2, 4}


def test_answers_do_not_depend_on_order_or_repeats(spark, scratch_dir):
    def reply(number, hour, *found, status=200):
        body = json.dumps([dict(zip(("NomenclatureID", "SN", "SupplierID"), x)) for x in found])
        return (number, datetime.datetime(2025, 1, 1, hour), status, body)

    replies = [
        reply(1, 9, ("p", "ÄB 1 ", "s1"), ("p", "äb 1 ", "s2"), ("q", None, "s1")), reply(2, 9, ("p", "äb 1 ", "s1"), ("q", "x", None)),
        reply(3, 8, ("p", "äb 1 ", "S1"), ("P", "x", "s3")), reply(4, 10, ("p", "äb 1 ", "s9"), status=500),
    ]
    schema = "reply_id long, sent_at timestamp_ntz, http_status int, body string"
    expected = {("p", "äb 1 ", "s1", 8, 9, 3), ("P", "x", "s3", 8, 8, 1)}
    for k, order in enumerate(itertools.islice(itertools.permutations(replies), 0, 24, 7)):
        store = AnswerStore(spark, f"{scratch_dir}/answers-{k}")
        for part in (order[:2], order[2:], order[1:3]):
            store.merge(spark.createDataFrame(list(part), schema))
        found = {(r.nomenclature_id, r.serial, r.supplier_uuid, r.first_answered_at.hour, r.last_answered_at.hour, r.suppliers) for r in store.read().collect()}
        assert found == expected
