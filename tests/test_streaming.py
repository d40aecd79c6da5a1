"""Streaming views on small arrivals built here: restarts, late rows and lines before headers."""

import datetime as dt
import os
import shutil
from collections import Counter

from depotflow.sources.tables import SCHEMAS
from depotflow.streaming import views

OP, SOG = "op-op", "sog-op"


def arrive(spark, rows, table, folder):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_latest_documents_follow_late_rows_and_restarts(spark, scratch_dir):
    docs_in, lines_in = os.path.join(scratch_dir, "docs"), os.path.join(scratch_dir, "lines")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    items = spark.createDataFrame([("A", ts("2023-03-01 00:00:00")), ("B", None)], "item_key string, intake_ts timestamp_ntz")
    cap = ts("2023-04-01 00:00:00")
    # Line of d2 arrives before its header; d1 wins first, then the late d2 (newer) replaces it.
    arrive(spark, [("d1", 1, "A", "x", "S1"), ("d2", 1, "A", "x", "S2"), ("d9", 1, "B", "x", "S9")],
           "defect_lines", lines_in)
    arrive(spark, [("d1", "N1", ts("2023-03-05 00:00:00"), OP, True, cap),
                   ("d9", "N9", ts("2023-03-05 00:00:00"), OP, True, cap)], "defect_docs", docs_in)

    def run():
        views.run_latest_defect_documents(spark, docs_in, lines_in, items, [OP, SOG], out, ck)

    run()
    got = Counter((r.doc_id, r.item_key) for r in views.read_latest_defect_documents(spark, out).collect())
    assert got == Counter([("d1", "A")])
    # Restart after a late header newer than the winner, plus an unposted tie at the same time.
    arrive(spark, [("d2", "N2", ts("2023-03-07 00:00:00"), OP, True, ts("2023-06-01 00:00:00")),
                   ("d3", "N3", ts("2023-03-07 00:00:00"), OP, False, cap)], "defect_docs", docs_in)
    arrive(spark, [("d3", 1, "A", "x", "S3")], "defect_lines", lines_in)
    run()
    latest = views.read_latest_defect_documents(spark, out).collect()
    assert Counter((r.doc_id, r.item_key, r.serial) for r in latest) == Counter([("d2", "A", "S2"), ("d3", "A", "S3")])
    assert {r.doc_label for r in latest} == {"Работа с браком N2 от 07.03.2023 00:00:00",
                                             "Работа с браком N3 от 07.03.2023 00:00:00"}


def test_latest_documents_keep_only_lines_that_can_count(spark, scratch_dir):
    docs_in, lines_in, out, ck = (os.path.join(scratch_dir, n) for n in ("docs", "lines", "out", "ck"))
    items = spark.createDataFrame([("A", ts("2023-03-01 00:00:00")), ("B", None)], "item_key string, intake_ts timestamp_ntz")
    days = {"d1": (5, True), "d2": (7, True), "d3": (9, False), "d4": (9, True)}

    def step(*names):
        arrive(spark, [(d, f"N{d}", ts(f"2023-03-0{days[d][0]} 00:00:00"), OP, days[d][1], ts("2023-04-01 00:00:00")) for d in names],
               "defect_docs", docs_in)
        arrive(spark, [(d, 1, item, "x", None) for d in names for item in ("A", "B", "other", None)], "defect_lines", lines_in)
        views.run_latest_defect_documents(spark, docs_in, lines_in, items, [OP, SOG], out, ck)
        views.compact_latest_defect_documents(spark, out)
        return sorted(r.doc_id for r in views.read_latest_defect_documents(spark, out).collect())

    assert step("d1", "d2", "d3") == ["d2"]
    waiting = spark.read.format("statestore").option("joinSide", "left").load(ck)
    assert waiting.count() == 3  # the lines of A
    assert step("d4") == ["d3", "d4"]  # d3, not posted, ties with the posted d4


def test_intake_times_survive_restart_without_doubling(spark, scratch_dir):
    lines_in, out, ck = (os.path.join(scratch_dir, n) for n in ("lines", "out", "ck"))
    headers = spark.createDataFrame(
        [("h1", "1", ts("2023-01-01 00:00:00"), "in", True, False), ("h2", "2", ts("2023-02-01 00:00:00"), "in", True, False),
         ("h3", "3", ts("2023-03-01 00:00:00"), "other", True, False)], SCHEMAS["intake_docs"])
    arrive(spark, [("h2", 1, "A"), ("h1", 1, "B")], "intake_lines", lines_in)
    views.run_intake_times(spark, lines_in, headers, "in", out, ck)
    arrive(spark, [("h1", 2, "A"), ("h3", 1, "A"), ("h1", 1, "B"), ("zz", 1, "C")], "intake_lines", lines_in)
    views.run_intake_times(spark, lines_in, headers, "in", out, ck)
    views.run_intake_times(spark, lines_in, headers, "in", out, ck)
    got = {r.item_key: r.intake_ts for r in views.read_intake_times(spark, out).collect()}
    assert got == {"A": ts("2023-02-01 00:00:00"), "B": ts("2023-01-01 00:00:00")}


def test_reply_answers_are_parsed_once(spark, scratch_dir):
    replies_in, answers, failures, ck = (os.path.join(scratch_dir, n) for n in ("in", "a", "f", "ck"))
    t = ts("2024-12-02 00:00:00")
    # Replies made up for the test.
    arrive(spark, [(1, t, 200, '[{"NomenclatureID":"p","SN":"s","SupplierID":"x"}]'), (2, t, 500, "down")],
           "supplier_replies", replies_in)
    views.run_reply_answers(spark, replies_in, answers, failures, ck)
    arrive(spark, [(3, t, 200, '[{"NomenclatureID":"q","SN":"t"}]')], "supplier_replies", replies_in)
    views.run_reply_answers(spark, replies_in, answers, failures, ck)
    views.run_reply_answers(spark, replies_in, answers, failures, ck)
    assert Counter(tuple(r) for r in views.read_reply_answers(spark, answers).collect()) == Counter(
        [(1, "p", "s", "x"), (3, "q", "t", None)])
    assert Counter((r.reply_id, r.reason) for r in views.read_reply_failures(spark, failures).collect()) == Counter(
        [(2, "http_status"), (3, "missing_field")])


def test_replayed_batch_replaces_its_output(spark, scratch_dir):
    from depotflow.streaming.sinks import batch_log, read_appended
    root = os.path.join(scratch_dir, "log")
    write = batch_log(root)
    df = spark.createDataFrame([(1,)], "v int")
    write(df, 0)
    write(df, 0)
    write(df, 1)
    assert read_appended(spark, root, df.schema).count() == 2


def test_balances_stream_matches_batch(spark, scratch_dir):
    from depotflow.params import DEFAULT_REPORT
    from depotflow.sources.tables import Sources
    from depotflow.plans.defective_stock import StockReport
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src = Sources(spark, data)
    reg_in, out, ck = (os.path.join(scratch_dir, n) for n in ("reg", "out", "ck"))
    register = src.stock_register
    for part in register.randomSplit([0.5, 0.5], seed=7):
        part.write.mode("append").parquet(reg_in)
        views.run_stock_balances(spark, reg_in, src, DEFAULT_REPORT, out, ck)
    got = Counter(tuple(r) for r in views.read_stock_balances(spark, out).collect())
    want = Counter(tuple(r) for r in StockReport(src, DEFAULT_REPORT).balances.collect())
    assert got == want




def test_compaction_keeps_what_readers_see(spark, scratch_dir):
    from pyspark.sql import types as T
    from depotflow.streaming.sinks import batch_log, compact, read_appended, read_latest
    schema = T.StructType.fromDDL("k string, v int")
    root = os.path.join(scratch_dir, "log")
    write = batch_log(root)

    def df(*rows):
        return spark.createDataFrame(list(rows), schema)

    def latest():
        return Counter(tuple(r) for r in read_latest(spark, root, schema, ["k"]).collect())

    # A key re-emitted by a later batch, a null key, and ties inside one batch.
    write(df(("a", 1), (None, 1), ("b", 1), ("b", 2)), 0)
    write(df(("a", 2), (None, 2)), 1)
    before = latest()
    assert before == Counter([("a", 2), (None, 2), ("b", 1), ("b", 2)])
    assert compact(spark, root, schema, ["k"]) == 1
    assert compact(spark, root, schema, ["k"]) == 1
    assert latest() == before
    write(df(("b", 3)), 2)
    write(df(("c", 1)), 3)
    assert compact(spark, root, schema, ["k"]) == 3
    assert latest() == Counter([("a", 2), (None, 2), ("b", 3), ("c", 1)])
    write(df(("c", 2)), 4)
    assert latest() == Counter([("a", 2), (None, 2), ("b", 3), ("c", 2)])
    assert compact(spark, root, schema, ["k"]) == 4
    # An owner's retention removes every batch folder the snapshot covers.
    for n in range(5):
        shutil.rmtree(os.path.join(root, f"epoch={n}"))
    assert latest() == Counter([("a", 2), (None, 2), ("b", 3), ("c", 2)])
    assert compact(spark, root, schema, ["k"]) == 4
    write(df(("a", 3)), 5)
    assert latest() == Counter([("a", 3), (None, 2), ("b", 3), ("c", 2)])

    appended = os.path.join(scratch_dir, "appended")
    write = batch_log(appended)
    write(df(("a", 1), ("a", 1)), 0)
    write(df(("b", 1)), 1)
    assert compact(spark, appended, schema) == 1
    write(df(("c", 1)), 2)
    got = Counter(tuple(r) for r in read_appended(spark, appended, schema).collect())
    assert got == Counter([("a", 1), ("a", 1), ("b", 1), ("c", 1)])


def test_compacted_balances_view_matches_batch(spark, scratch_dir):
    from depotflow.params import DEFAULT_REPORT
    from depotflow.sources.tables import Sources
    from depotflow.plans.defective_stock import StockReport
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    src = Sources(spark, data)
    reg_in, out, ck = (os.path.join(scratch_dir, n) for n in ("reg", "out", "ck"))
    for i, part in enumerate(src.stock_register.randomSplit([0.4, 0.3, 0.3], seed=11)):
        part.write.mode("append").parquet(reg_in)
        views.run_stock_balances(spark, reg_in, src, DEFAULT_REPORT, out, ck)
        if i == 1:
            views.compact_stock_balances(spark, out)
    got = Counter(tuple(r) for r in views.read_stock_balances(spark, out).collect())
    want = Counter(tuple(r) for r in StockReport(src, DEFAULT_REPORT).balances.collect())
    assert got == want
