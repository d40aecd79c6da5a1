"""Periodic runs against a search that tries every period at every word."""

import random

import pytest

from depotflow.llm.periodic_runs import collapse_runs


def all_runs(words):
    """(start, length, period) of every run, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def without(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def fibonacci(n):
    a, b = "a", "ab"
    while len(b) < n:
        a, b = b, b + a
    return list(b[:n])


def repetitive(rng):
    words = []
    while len(words) < rng.randrange(50, 900):
        part = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(1, rng.choice([4, 20, 150])))]
        words += (part * rng.randrange(1, 7))[: rng.randrange(1, 700)]
    return words


TEXTS = [
    [], ["a"], ["a"] * 23, ["a"] * 24, ["b"] + ["a"] * 24 + ["b"],
    ["a", "b"] * 12, (["a"] * 90 + ["é"]) * 5, fibonacci(700), [str(bin(k).count("1") % 2) for k in range(700)],
    [str(k) for k in range(60)] * 3, [str(k) for k in range(60)] * 2 + [str(k) for k in range(59)],
    [str(k % 1000) for k in range(3000)],
]


def test_runs_equal_those_of_all_periods(spark):
    rng = random.Random(7)
    texts = TEXTS + [repetitive(rng) for _ in range(40)]
    rows = [(k, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t", " \r\n "]).join(words), "runs") for k, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string")
    found = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(found) == len(texts)
    for k, words in enumerate(texts):
        expected = all_runs(words)
        assert [tuple(r) for r in found[k].runs] == expected, k
        assert found[k].collapsed == without(words, expected), k


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, " \n "), (3, "x " * 200_000)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect())
    assert found == [(0, [], ""), (1, [], ""), (1, [], ""), (2, [], ""), (3, [(0, 200_000, 1)], "x")]
    assert collapse_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("period", [1, 7, 8, 15, 16, 63, 64, 65, 127, 129, 500])
def test_every_scale_finds_its_periods(spark, period):
    for before in (0, 5, 61):
        words = [f"b{k}" for k in range(before)] + [f"w{k % period}" for k in range(max(24, 3 * period))] + ["end"]
        [row] = collapse_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).collect()
        assert [tuple(r) for r in row.runs] == [(before, max(24, 3 * period), period)]
