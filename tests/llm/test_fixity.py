"""The replica audit on small archives made up for the test."""

from pyspark.sql import functions as F

from depotflow.llm.fixity import differing_records, hash_tree


def test_audit_names_exactly_the_differing_offsets(spark):
    schema = "at long, body string, digest string"
    rows = [(k, f"page {k}", "") for k in range(0, 5000, 7)] + [(7, "page 7", ""), (None, None, ""), (14, None, "")]
    # Made-up damage: one body altered, one record lost, one added.
    other = [(k, "broken" if k == 70 else body, "") for k, body, _ in rows if k != 4900] + [(4999, "new", "")]
    first, second = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    found = {r.offset: r.status for r in differing_records(first, second, "at", ["body"]).collect()}
    assert found == {70: "changed", 4900: "missing from second", 4999: "missing from first"}
    assert differing_records(first, first, "at", ["body"]).count() == 0


def test_offsets_count_within_their_file(spark):
    rows = [(name, at, f"{name} {at}") for name in ("a", "b", None) for at in (0, 70, None)]
    # Made-up damage: one body altered in file b, one record lost from the records without a file.
    other = [(name, at, "broken" if (name, at) == ("b", 0) else body) for name, at, body in rows if (name, at) != (None, 70)]
    first, second = (spark.createDataFrame(x, "name string, at long, body string") for x in (rows, other))
    found = differing_records(first, second, "at", ["body"], "name")
    assert found.columns == ["name", "offset", "status"]
    assert {tuple(r) for r in found.collect()} == {("b", 0, "changed"), (None, 70, "missing from second")}


def test_records_of_a_crowded_offset_are_hashed_in_groups(spark, scratch_dir):
    records = spark.range(20_000).select(F.lit(None).cast("long").alias("at"), F.col("id").alias("body"))
    other = records.where("body != 777")
    assert [tuple(r) for r in differing_records(records, other, "at", ["body"]).collect()] == [(-1, "changed")]
    tree = hash_tree(records, "at", ["body"], 1, scratch_dir)
    assert [nodes.count() for nodes in tree] == [1, 1]


def test_bytes_that_are_no_text_differ(spark):
    first = spark.createDataFrame([(0, bytearray(b"\xff\x00")), (1, bytearray(b"same\xff"))], "offset long, payload binary")
    second = spark.createDataFrame([(0, bytearray(b"\xfe\x00")), (1, bytearray(b"same\xff"))], "offset long, payload binary")
    assert [tuple(r) for r in differing_records(first, second, "offset", ["payload"]).collect()] == [(0, "changed")]
