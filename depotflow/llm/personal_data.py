"""Find and mask personal data with Spark's own functions only.

Four kinds follow fixed rules: email and network addresses, card numbers with a valid
check digit and phone numbers. Weaker candidates, such as a number of card length
whose check digit is wrong, or a credential, are judged by labelers that vote or
abstain: one looks at the form, one at lists of known words and prefixes, one at the
words before the span. Expectation-maximisation over the counted vote patterns of all texts
tells how reliable each labeler is; its verdicts then train a classifier on the shape of spans.

No step moves texts between tasks: only counted span shapes leave them, and
the classifier comes back as a table with one row for every shape.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.weak_labels import ABSTAIN, vote_posteriors

KINDS = ["email", "ip", "card", "phone"]
#: A match starts where a run of its characters starts, or where the match before ended; so no run is scanned twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a search to be worth its time.
_HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
_WEAK = {
    "card": (r"[0-9]{13}", r"(?<![0-9])[0-9]{13,19}+(?![0-9])"),
    "phone": (r"\([0-9]{3}\)", r"(?<![0-9+]\x20?)\([0-9]{3}\)\x20?[0-9]{3}[\x20-][0-9]{4}(?![0-9])"),
    "secret": (r"(?i)(?:token|secret|password|key)\x20*[=:]",
               r"(?i)(?:token|secret|password|key)\x20*[=:]\x20*[\x22']?[A-Za-z0-9+/_-]{16,}+"),
}
_CARD_PREFIX = r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"
_SPEAKS_FOR = r"(?i)\b(?:card|visa|account|call|phone|tel|fax|mobile|contact|token|password|secret|login)\b"
_SPEAKS_AGAINST = r"(?i)\b(?:version|isbn|order|serial|invoice|number of|page|total|example)\b"


def _found(text: Column, hint: str, pattern: str) -> Column:
    """All matches in order: start, end (code points from 0, exclusive), the match and up to 30 characters before it."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(hits))
    none = F.from_json(F.lit('{"at":0,"out":[]}'), "at int, out array<struct<a: int, b: int, value: string, before: string>>")

    def add(acc, pair):
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        one = F.struct(start.alias("a"), end.alias("b"), pair["hit"].alias("value"), F.right(pair["gap"], F.lit(30)).alias("before"))
        return F.struct(end.alias("at"), F.concat(acc["out"], F.array(one)).alias("out"))

    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.when(text.rlike(hint), F.aggregate(pairs, none, add)["out"]).otherwise(none["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 when above 9."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(k % 2 == 0, c.cast("int")).otherwise(
        (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.right(F.concat(F.lit("000"), part), F.lit(3)).cast("int") <= 255)
    n = F.length(_digits(value))
    if kind == "card":
        return n.between(16, 19) & _luhn(_digits(value))
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def _shape(kind: str, x: Column, fixed: bool) -> Column:
    """Votes and features of a span in one short text, of which there are few different ones."""
    digits = _digits(x["value"])
    if fixed:
        form = F.lit(1)
        known = F.when(x["value"].rlike(r"(?i)\.(?:com|org|net|edu|gov|de|fr|es|io)$"), 1).otherwise(ABSTAIN) if kind == "email" else (
            F.when(digits.rlike(_CARD_PREFIX), 1).otherwise(ABSTAIN) if kind == "card" else F.lit(ABSTAIN))
    else:
        form = {"card": F.when(_luhn(digits), 1).otherwise(0), "phone": F.lit(1),
                "secret": F.when(x["value"].rlike("[0-9]") & x["value"].rlike("[A-Za-z]{2}"), 1).otherwise(0)}[kind]
        known = {"card": F.when(digits.rlike(_CARD_PREFIX), ABSTAIN).otherwise(0), "phone": F.lit(ABSTAIN), "secret": F.lit(1)}[kind]
    context = F.when(x["before"].rlike(_SPEAKS_FOR), 1).when(x["before"].rlike(_SPEAKS_AGAINST), 0).otherwise(ABSTAIN)
    length = F.least(F.length(x["value"]), F.lit(40)).cast("string")
    apart = F.when(x["before"].rlike(r"\s$") | (x["before"] == ""), "apart").otherwise("joined")
    return F.concat_ws(" ", form.cast("string"), known.cast("string"), context.cast("string"), F.lit(kind),
                       F.when(digits == x["value"], "digits").otherwise("mixed"), length, apart)


def _shaped(found: Column, kind: str, fixed: bool) -> Column:
    return F.transform(found, lambda x: F.struct(
        F.lit(kind).alias("kind"), x["a"].alias("a"), x["b"].alias("b"), _shape(kind, x, fixed).alias("shape")))


def _fixed_spans(text: Column) -> Column:
    """The spans that follow fixed rules, kind by kind; matches that fail a check are dropped."""
    def of(kind: str) -> Column:
        return _shaped(F.filter(_found(text, _HINTS[kind], PATTERNS[kind]), lambda x: _valid(kind, x["value"])), kind, True)
    return F.concat(*map(of, KINDS))


def _weak_spans(text: Column, fixed: Column) -> Column:
    """The weaker candidates that touch no fixed span."""
    found = [_shaped(_found(text, hint, pattern), kind, False) for kind, (hint, pattern) in _WEAK.items()]
    return F.filter(F.concat(*found), lambda x: ~F.exists(fixed, lambda y: (x["a"] < y["b"]) & (y["a"] < x["b"])))


def _classifier(shapes: dict[str, int]) -> dict[str, float]:
    """The probability of each span shape to be personal data: naive Bayes on shape features, taught by the votes."""
    votes = defaultdict(int)
    for shape, n in shapes.items():
        votes[tuple(map(int, shape.split()[:3]))] += n
    taught = vote_posteriors(votes.items(), prior=0.5, trust=0.9)
    classes, seen = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
    for shape, n in shapes.items():
        parts = shape.split()
        p = taught[tuple(map(int, parts[:3]))]
        for y, weight in ((1, n * p), (0, n * (1 - p))):
            classes[y] += weight
            for k, part in enumerate(parts):
                seen[k, part][y] += weight
    out = {}
    for shape in shapes:
        odds = math.log(classes[1] / classes[0])
        for k, part in enumerate(shape.split()):
            yes, no = seen[k, part][1] / (classes[1] + 1), seen[k, part][0] / (classes[0] + 1)
            odds += math.log(yes / no) / 2  # features overlap in what they say
        out[shape] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return out


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def find_personal_data(docs: DataFrame, text_col: str = "text", out_col: str = "personal_data") -> DataFrame:
    """Add ``out_col``: spans (kind, start, end, fixed) ordered by kind and start.

    Positions count code points from 0, ends are exclusive. Spans found by fixed rules (``fixed``) always
    stay; the classifier adds others, among them the kind ``secret``. They touch no fixed span. Null and empty texts have no spans;
    rows and their other columns stay as they are, repeated ones too, and an empty table stays empty. A column that
    already has the name ``out_col`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fixed, found = _fixed_spans(text), _unused(docs, "fixed_spans")
    # Texts without any digit or @ cannot hold a span; the others are searched once for the shapes and once for the result.
    texts = docs.select(text.alias("t")).where(F.col("t").rlike(r"[0-9@]|(?i)(?:token|secret|password|key)\x20*[=:]"))
    searched = texts.withColumn("fixed", _fixed_spans(F.col("t")))
    every = searched.select(F.explode(F.concat("fixed", _weak_spans(F.col("t"), F.col("fixed")))).alias("s"))
    shapes = {r.shape: r["count"] for r in every.groupBy(F.col("s.shape").alias("shape")).count().collect()}
    accepted = [shape for shape, p in _classifier(shapes).items() if p >= 0.5]

    def plain(spans: Column, is_fixed: bool) -> Column:
        return F.transform(spans, lambda x: F.struct(x["kind"].alias("kind"), x["a"].alias("start"), x["b"].alias("end"), F.lit(is_fixed).alias("fixed")))

    weak = F.filter(_weak_spans(text, F.col(found)), lambda x: F.array_contains(F.array(*map(F.lit, accepted)).cast("array<string>"), x["shape"]))
    order = F.array(*map(F.lit, [*KINDS, "secret"]))
    both = F.concat(plain(F.col(found), True), plain(weak, False))
    keyed = F.array_sort(F.transform(both, lambda x: F.struct(F.array_position(order, x["kind"]).alias("k"), x["start"].alias("s"), x.alias("x"))))
    return docs.withColumn(found, fixed).withColumn(out_col, F.transform(keyed, lambda x: x["x"])).drop(found)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of ``text_col`` by its kind in angle brackets; null stays null, other columns stay as they are."""
    name = _unused(docs, "spans")
    found = find_personal_data(docs, text_col, name)
    spans = F.array_sort(F.transform(name, lambda x: F.struct(x["start"].alias("a"), x["end"].alias("b"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(acc, x):
        fresh = x["a"] >= acc["at"]
        gap = F.substring(F.col(text_col), acc["at"] + 1, F.greatest(x["a"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], x["b"]).alias("at"), F.when(fresh, F.concat(acc["out"], gap, F.lit("<"), x["kind"], F.lit(">"))).otherwise(acc["out"]).alias("out"))

    done = F.aggregate(spans, start, add)
    masked = F.concat(done["out"], F.substring(F.col(text_col), done["at"] + 1, F.length(text_col)))
    return found.withColumn(text_col, F.when(F.size(name) > 0, masked).otherwise(F.col(text_col))).drop(name)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
