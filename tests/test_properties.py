"""Properties over generated inputs: staged CSV loses nothing, batches obey their laws,
results do not depend on partitioning."""

import math
import os
import tempfile
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from depotflow.operators.keys import batch_keys
from depotflow.params import DEFAULT_REPORT
from depotflow.plans.defective_stock import StockReport
from depotflow.sources.tables import Sources

TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"),
                                    max_size=30))
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.sets(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.text(max_size=4)),
                    max_size=260), size=st.sampled_from([1, 7, 100]))
def test_batches_cover_each_key_once_and_stay_small(spark, keys, size):
    df = spark.createDataFrame(sorted(keys, key=repr), "nomenclature_guid string, serial_number string")
    got = batch_keys(df, size, buckets=5).collect()
    assert Counter((r.nomenclature_guid, r.serial_number) for r in got) == Counter(keys)
    sizes = Counter(r.batch_id for r in got)
    assert all(1 <= n <= size for n in sizes.values()) and len(sizes) == math.ceil(len(keys) / size)


def test_report_does_not_depend_on_shuffle_partitions(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(Counter(tuple(r) for r in StockReport(Sources(spark, sf001), DEFAULT_REPORT).report.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and sum(results[0].values()) > 0
