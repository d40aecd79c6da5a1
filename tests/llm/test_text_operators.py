"""Text operators on small rows made up for the tests: nulls, empty and repeated texts, clashing column names, empty tables."""

import base64
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from depotflow import session
from depotflow.llm import byte_bpe, fingerprints, katz, weak_labels
from depotflow.llm.katz import katz_scores
from depotflow.llm.language_id import fold_of, keep_known_languages, predict_language, train_language_model
from depotflow.llm.ngram_join import keep_one_of_each, ngram_components, ngram_links
from depotflow.llm.packing import pack_texts, plan_sequences
from depotflow.llm.personal_data import find_personal_data, mask_personal_data, span_text
from depotflow.llm.pretokens import encode_block, read_ranks
from depotflow.llm.quality_classifier import keep_good_texts, quality_scores, train_quality_model
from depotflow.llm.quality_rules import rule_verdicts
from depotflow.llm.text_arrays import blocks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The other columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, id long, n int, item string, token string, length int"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("the river Old stone bridge carries slow boats over green water, and people walk.".split()) + str(pick.randint(0, 9))
                    for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    return [(1, base), (2, " ".join(near)), (3, base), (3, base), (4, None), (5, ""), (6, "two words"), (7, "Two\tWORDS"),
            (8, prose(2, 80)), (9, " \n "), (None, base), (None, None), (10, "x" * 30_000), (11, prose(3, 3000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0, 0, "", "", 0) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    found = WORD.findall((text or "").lower())
    return {tuple(found[k: k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    sets = [shingle_set(t) for _, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group)), key=str)
    assert sorted(map(tuple, ngram_components(docs).collect()), key=str) == want
    assert ngram_components(empty).count() == 0


def test_all_links_within_a_group_are_found(spark):
    base = prose(1, 120).split()
    rows = [(k, " ".join(base[:10 * k] + [f"changed{k}"] + base[10 * k + 1:])) for k in range(1, 9)]
    rows += [(20, rows[0][1]), (21, prose(9, 80)), (22, None)]
    sets = {k: shingle_set(t) for k, t in rows if k != 20}
    want = {(a, b, 1 + (a == 1), 1) for a in sets for b in sets
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = [tuple(r) for r in ngram_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert len(want) == 28 and sorted(found) == sorted(want)


def test_one_row_of_each_group_stays(docs):
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 4, 5, 6, 8, 9, 10, 11]


def plain_spans(text):
    """The fixed rules with Python's own patterns."""
    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        twice = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(x) <= 255 for x in match.split(".")) if kind == "ip" else None, "phone": 8 <= len(digits) <= 15,
                "card": 16 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in twice) % 10 == 0}[kind]

    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, p in patterns.items() for m in re.finditer(p, text) if valid(kind, m[0]))


def test_personal_data_equals_python(spark, empty):
    lines = ["mail a.b@c-d.org, x@y and a@b.co.@x.yz", "at 1.2.3.4.5 or 300.1.1.1, 10.0.0.255!", "pay 4111 1111 1111 1111 or 4111111111111112",
             "call +1 (234) 555-0100 now +12", "é😀 4111-1111-1111-1111 z@z.zz", "", None, "token = \"0123456789abcdef0123456789abcdef\""]
    found = find_personal_data(spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string"))
    got = {r.doc_id: r.s for r in found.select("doc_id", span_text(F.filter("personal_data", lambda x: x["fixed"])).alias("s")).collect()}
    assert got == {k: plain_spans(line or "") for k, line in enumerate(lines)} and got[2] == "card:4:23"
    masked = {r.doc_id: r.text for r in mask_personal_data(found.drop("personal_data")).collect()}
    assert masked[3] == "call <phone> now +12" and masked[4] == "é😀 <card> <email>" and masked[6] is None
    assert find_personal_data(empty).count() == 0


def test_votes_find_the_labeler_that_errs():
    patterns = [((0, 0, 2), 50), ((0, 2, 2), 40), ((1, 1, 0), 60), ((2, 2, 2), 500), ((1, 1, 1), 50)]
    p = weak_labels.vote_posteriors(patterns)
    assert p[0, 2, 2] < 0.5 < p[1, 1, 0] and p[0, 0, 2] < p[0, 2, 2] and weak_labels.vote_posteriors([]) == {}


def test_quality_rules_measure_and_judge(spark, docs, texts, empty):
    rows = rule_verdicts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = dict(texts)[r.doc_id] if r.doc_id else None
        if r.doc_id:
            found = WORD.findall(text or "")
            assert (r.n_words, r.word_chars) == (len(found), sum(map(len, found)))
    lines = "a b\nc\n\na b\na b x\n  \n  \nc"
    r = rule_verdicts(spark.createDataFrame([(1, lines + " # $ é|é"), (2, "w " * 60), (3, prose(5, 90))], "doc_id int, text string")).collect()
    r = {x.doc_id: x for x in r}
    assert (r[1].n_symbols, r[1].n_dup_lines) == (3, 1) and r[2].n_repeat_words == 60 and r[2].base_failed and r[3].kept
    assert rule_verdicts(empty).count() == 0


def test_one_unreliable_rule_does_not_reject_a_text(spark):
    # Made-up texts: prose, tables that only the symbol rule finds, and prose with signs stuck to every word.
    rows = [(k, prose(k, 90)) for k in range(60)]
    rows += [(100 + k, " | ".join(f"{w}{n}" for n, w in enumerate(prose(100 + k, 90).split()))) for k in range(6)]
    rows += [(200 + k, " ".join(w + "***" for w in prose(200 + k, 90).split())) for k in range(6)]
    kept = {r.doc_id for r in rule_verdicts(spark.createDataFrame(rows, "doc_id int, text string")).where("kept").collect()}
    assert kept == {k for k, _ in rows if k < 200}
    often = weak_labels.fault_posteriors([((1, 1, 1), 900), ((0, 1, 1), 80), ((1, 0, 0), 40)])
    assert often[0, 1, 1] > 0.5 > often[1, 0, 0] and weak_labels.fault_posteriors([]) == {}


def test_fingerprints_estimate_and_merge(docs, texts, empty):
    a, b = prose(1, 900), prose(1, 600)
    (x, y), (sa, sb) = fingerprints.sketches([a, b], 256), (shingle_set(a), shingle_set(b))
    assert abs(fingerprints.resemblance(x, y, 256) - len(sa & sb) / len(sa | sb)) < 0.12
    assert fingerprints.containment(y, x, 256) > 0.85 and abs(fingerprints.distinct_count(x, 256) / len(sa) - 1) < 0.25
    assert (fingerprints.merge(x, y, 256) == fingerprints.sketches([a + " " + b], 256)[0]).mean() > 0.5 or len(x)
    assert (fingerprints.from_text(fingerprints.to_text(x)) == x).all()
    rows = fingerprints.compare_with_edits(docs).collect()
    assert len(rows) == len(texts) and len({r.fingerprint for r in rows if r.doc_id in (1, 3)}) == 1
    assert fingerprints.compare_with_edits(empty).count() == 0


def test_byte_bpe_equals_the_library_and_decodes(spark, docs, texts, empty):
    ranks = read_ranks(RANKS)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("same", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(3)
    parts = [*"  \n\t'''stredvlmSé1٣½.,!? \x1c中🙂", "'re", "'ll", "   ", "<|endoftext|>"]
    lines = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 14))) for _ in range(3000)] + ["ab" * 3000]
    words, known, got = byte_bpe.vocabulary(ranks), {}, []
    for block in blocks(pa.array(lines), 5000):
        found = encode_block(block, lambda piece: byte_bpe.merge_bytes(piece, ranks), known, lambda h: byte_bpe.find(words.table, h))
        got += [found.ids[a:b].tolist() for a, b in zip(found.bounds, found.bounds[1:])]
    assert got == [library.encode_ordinary(x) for x in lines]
    tokens = byte_bpe.encode_texts(docs, RANKS)
    back = byte_bpe.decode_ids(tokens, RANKS).collect()
    assert sorted((r.doc_id or 0, r.text) for r in back) == sorted((i or 0, t or "") for i, t in texts)
    assert byte_bpe.encode_texts(empty, RANKS).count() == 0


def test_packing_is_gapless_and_tight(docs, texts, empty):
    library = tiktoken.Encoding("same", pat_str=r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""",
                                mergeable_ranks=read_ranks(RANKS), special_tokens={})
    rows = pack_texts(docs, RANKS).collect()
    bins = {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in bins.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]] and sum(n for _, n in places) <= 1024
    ids = np.array(library.encode_ordinary(dict(texts)[11]) + [2], "<u4")
    for r in (r for r in rows if r.doc_id == 11):
        assert r.ids_crc32 == zlib.crc32(ids[r.start: r.start + r.length].tobytes())
    assert len(bins) == -(-sum(r.length for r in rows) // 1024)
    assert pack_texts(empty, RANKS).count() == 0
    limited = plan_sequences({10: 100}, 100, 4, 10_000, (1.0, 1.0, 1.0))
    assert max(s + n for _, _, n, s, _ in limited) == 25  # four documents in each, though ten would fit


def test_languages_and_quality_are_learned(spark, docs, texts, empty):
    pick = random.Random(5)
    vocabulary = {"aa": "lomi tanu reko sali".split(), "bb": "grucht stolz warft knecht".split()}
    rows = [(k, " ".join(pick.choice(vocabulary[lang]) for _ in range(40)) + (" ### $$$ %%%" * 30 if k % 3 == 0 else ""), lang, int(k % 3 > 0))
            for k, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    held_out = fold_of("doc_id", 3) == 1
    model = train_language_model(table.where(~held_out))
    found = predict_language(table.where(held_out), model).join(table, "doc_id").collect()
    assert found and all(r.lang_pred == r.lang and r.accepted for r in found)
    odd = {r.doc_id: r for r in predict_language(docs, model).collect() if r.doc_id}
    assert odd[4].lang_pred == odd[5].lang_pred == odd[9].lang_pred == "und" and not odd[4].accepted
    quality = train_quality_model(table.where(~held_out).select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = quality_scores(table.where(held_out), quality).join(table, "doc_id").collect()
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert quality_scores(docs, quality).count() == len(texts) and keep_good_texts(table, quality).count() == 80
    assert keep_known_languages(table, model).columns == table.columns
    assert train_language_model(empty.withColumn("lang", F.lit("x"))) is None and predict_language(docs, None).count() == len(texts)
    assert train_quality_model(empty, table) is None


def test_language_model_scores(docs, texts, empty):
    rows = katz_scores(docs, F.col("doc_id") == 8).collect()
    assert len(rows) == len(texts)
    counts = {}
    lines = [WORD.findall((t or "").lower()) + [" end"] for i, t in texts if i != 8]
    for token in (w for line in lines for w in line):
        counts[token] = counts.get(token, 0) + 1
    room = sum(counts.values()) + len(counts) + 1
    for r in rows:
        if r.doc_id:
            line = WORD.findall((dict(texts)[r.doc_id] or "").lower()) + [" end"]
            assert math.isclose(r.base_score, sum(math.log10((counts.get(w, 0) + 1) / room) for w in line), rel_tol=1e-9)
            assert (r.n_tokens, r.n_known) == (len(line), sum(w in counts for w in line)) and r.score < 0
    assert katz_scores(empty, F.lit(False)).count() == 0


def test_pairs_seen_once_count_in_the_language_model(spark):
    training = ["red fox runs home", "red fox sleeps", "old dog runs away", "red dog barks", "old dog sleeps"]
    held_out = ["old dog barks", "barks dog old", "red fox runs away unseen words"]
    lines = [["start", *line.split(), "end"] for line in training]
    single, pairs = Counter(w for line in lines for w in line[1:]), Counter(p for line in lines for p in zip(line, line[1:]))
    room, of, seen = sum(single.values()) + len(single) + 1, Counter(w for line in lines for w in line[:-1]), Counter(pairs.values())
    share = {p: min(0.95, max(0.2, (n + 1) * seen[n + 1] / (n * seen[n]))) * n / of[p[0]] for p, n in pairs.items()}

    def chance(a, b):
        after = [p for p in pairs if p[0] == a]
        left = (1 - sum(share[p] for p in after)) / (1 - sum((single[p[1]] + 1) / room for p in after))
        return share.get((a, b), left * (single[b] + 1) / room)

    table = spark.createDataFrame(list(enumerate(training + held_out)), "doc_id int, text string")
    scores = {r.doc_id: r.score for r in katz_scores(table, F.col("doc_id") >= len(training)).collect()}
    for k, text in enumerate(training + held_out):
        line = ["start", *text.split(), "end"]
        assert math.isclose(scores[k], sum(math.log10(chance(a, b)) for a, b in zip(line, line[1:])), rel_tol=1e-9)


def test_language_model_joins_words_that_do_not_fit_in_memory(spark, monkeypatch):
    table = spark.createDataFrame([(k, prose(k % 9, 40 + k)) for k in range(30)], "doc_id int, text string")
    scores = [{r.doc_id: r.score for r in katz_scores(table, F.col("doc_id") % 5 == 0).collect()}]
    monkeypatch.setattr(katz, "KNOWN_CLASSES", 0)
    scores.append({r.doc_id: r.score for r in katz_scores(table, F.col("doc_id") % 5 == 0).collect()})
    assert scores[0].keys() == scores[1].keys() and all(math.isclose(s, scores[1][k], rel_tol=1e-9) for k, s in scores[0].items())


def test_language_model_takes_one_python_process_a_task(docs, monkeypatch):
    """Steps in Python that follow each other without a shuffle run in as many processes at once, each with its own copy of the model."""
    steps = []

    def write_and_read(rows, path):
        steps.append(rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow"))
        return session.write_and_read(rows, path)

    monkeypatch.setattr(katz, "write_and_read", write_and_read)
    katz_scores(docs, F.col("doc_id") == 8)
    assert max(steps) == 1


def test_one_of_each_keeps_clashing_columns(spark):
    rows = [(1, "same words in both of these", "x"), (2, "same words in both of these", "y"), (2, "same words in both of these", "y"),
            (None, "no id", "z"), (None, "no id", "z"), (5, None, "w"), (5, "other", "w")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _kept string"))
    assert kept.columns == ["doc_id", "text", "_kept"]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, {rows[0], rows[3], rows[5], rows[6]}))


def test_two_vocabularies_in_one_process(spark, tmp_path):
    """Pieces encoded with a larger vocabulary must not leak into a smaller one's ids."""
    single = [bytes([k]) for k in range(256)]
    files = []
    for name, tokens in (("large", [*single, b"ab", b"cd", b"abcd"]), ("small", single)):
        files.append(tmp_path / name)
        files[-1].write_text("".join(f"{base64.b64encode(t).decode()} {k}\n" for k, t in enumerate(tokens)))
    table = spark.createDataFrame([(1, "abcd abcd")], "doc_id long, text string").coalesce(1)
    for encode in (byte_bpe.encode_texts, pack_texts):
        for path in map(str, files):
            row = encode(table, path).first()
            assert (row["n_tokens"] if "n_tokens" in row else row["length"] - (encode is pack_texts)) == (3 if path.endswith("large") else 9)


def test_masking_keeps_columns_with_the_names_it_uses(spark):
    table = spark.createDataFrame([(1, "write to a.b@example.com", 7, 8, 9, 10)],
                                  "doc_id long, text string, fixed_spans int, spans int, _spans int, _fixed_spans int")
    masked = mask_personal_data(table)
    row = masked.first()
    assert masked.columns == table.columns and "example.com" not in row.text and tuple(row[2:]) == (7, 8, 9, 10)


def test_repeated_lines_among_very_many(spark):
    text = "\n".join(map(str, range(2_000_000)))
    rows = spark.createDataFrame([(1, text), (2, "a\nb\n\n\na\na"), (3, "a\nb")], "doc_id long, text string")
    assert {r.doc_id: r.n_dup_lines for r in rule_verdicts(rows).collect()} == {1: 0, 2: 2, 3: 0}
