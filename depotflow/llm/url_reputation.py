"""Judge URLs by fixed rules and, where none applies, by the reputation of their host.

Some pages are labelled bad or good. What that says about a host is weighed by how
many of its pages are labelled: every host starts from the share of bad pages of its registered
domain, every domain from that of its public suffix, and every suffix from that of all pages. How far a
level trusts the one above it is learned from how much its members differ (empirical Bayes with
beta-binomial priors). A host is blocked when even the lower bound of its share of bad pages is too high, so a
single bad page in a good domain blocks nothing.

All of it is Spark SQL: one count per host, then joins between tables of hosts, domains and suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.session import run_folder, write_and_read

#: Common public suffixes of two labels; a domain below them is registered with three.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                      "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "net.au", "or.jp", "org.au", "org.uk")
#: Words in a URL that give away gambling, pills, adult, spam and advertising pages.
BAD_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "viagra")
#: What a host starts from weighs as many pages as this at least and at most, so one page never decides alone.
PRIOR_PAGES = (2.0, 1000.0)
#: A page with fewer words than this has nothing to read.
LEAST_WORDS = 20


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def registered_domain(host: Column) -> tuple[Column, Column]:
    """(registered domain, public suffix) of a host; an address of numbers is its own domain."""
    name = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), r"\.*(:[0-9]*)?$", "")
    labels = F.when(name.rlike(r"^[0-9.]+$|^\["), F.array(name)).otherwise(F.split(name, r"\."))
    two = F.substring_index(name, ".", -2)
    long = two.isin(*TWO_LABEL_SUFFIXES) & (F.size(labels) > 1)
    suffix = F.when(F.size(labels) == 1, F.lit("")).when(long, two).otherwise(F.element_at(labels, -1))
    return F.when(F.size(labels) == 1, name).when(long, F.substring_index(name, ".", -3)).otherwise(two), suffix


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(the rule, its verdict) for the longest of a few ``rules`` (verdict, host, path) that fits; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    chosen = [F.lit(None).cast("string")] * 2
    for verdict, h, p in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]))):
        fits = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        chosen = [F.when(fits, F.lit(x)).otherwise(old) for x, old in zip((h + p, verdict), chosen)]
    return chosen[0], chosen[1]


def page_is_bad(url: Column, html: Column) -> Column:
    """The label of a page: true for a telling word in its URL or hardly a word to read, false for other pages, null without HTML."""
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>", " "), "<[^>]*>", " ")
    n_words = F.regexp_count(text, F.lit(r"\S+"))
    return F.when(url.rlike(r"(?i)(^|[^a-z])(" + "|".join(BAD_WORDS) + r")([^a-z]|$)"), True).otherwise(n_words < LEAST_WORDS)


def _shrunk(members: DataFrame) -> DataFrame:
    """Give each member its posterior (alpha, beta) from its counts and the mean ``prior`` expected of it.

    The prior weighs as many pages as fits the spread of the members' shares around it (method of moments).
    """
    spread = F.col("prior") * (1 - F.col("prior"))
    labelled = members.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), F.lit(2))).alias("seen"),
        F.sum(spread).alias("chance"), F.sum((F.col("n") - 1) * spread).alias("room")).first()
    likeness = (labelled.seen - labelled.chance) / labelled.room if labelled.room else 0.0
    weight = min(max(1 / max(likeness, 1e-9) - 1, PRIOR_PAGES[0]), PRIOR_PAGES[1])
    return members.withColumns({"alpha": F.lit(weight) * F.col("prior") + F.col("bad"),
                                "beta": F.lit(weight) * (1 - F.col("prior")) + F.col("n") - F.col("bad")})


def host_reputation(pages: DataFrame, url: Column, bad: Column, certainty: float = 1.645) -> DataFrame:
    """Per host: domain, suffix, n labelled pages, bad ones, the expected share of bad pages and its lower bound.

    ``bad`` labels a page (null: unlabelled). The bound lies ``certainty`` standard deviations of the posterior below its mean.
    What a host or domain starts from leaves its own pages out. Hosts without labelled pages get what their domain suggests.
    """
    folder = run_folder(pages.sparkSession, "url-reputation")
    domain, suffix = registered_domain(F.col("host"))
    hosts = pages.select(url_host(url).alias("host"), bad.cast("long").alias("bad")).groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = write_and_read(hosts.withColumns({"domain": domain, "suffix": suffix}), f"{folder}/hosts")
    domains = write_and_read(hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")), f"{folder}/domains")
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    every = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()

    def below(members: DataFrame, parents: DataFrame, key: str, name: str) -> DataFrame:
        above = parents.select(key, *(F.col(k).alias(f"{k}_above") for k in ("alpha", "beta")))
        joined = members.join(above, key).withColumn(
            "prior", (F.col("alpha_above") - F.col("bad")) / (F.col("alpha_above") + F.col("beta_above") - F.col("n")))
        return _shrunk(write_and_read(joined.drop("alpha_above", "beta_above"), f"{folder}/{name}"))

    overall = (every[1] + 1) / (every[0] + 2)
    suffixes = _shrunk(write_and_read(suffixes.withColumn("prior", F.lit(float(overall))), f"{folder}/suffixes"))
    found = below(hosts, below(domains, suffixes, "suffix", "domain-priors"), "domain", "host-priors")
    total = F.col("alpha") + F.col("beta")
    share = F.col("alpha") / total
    bound = share - F.lit(certainty) * F.sqrt(share * (1 - share) / (total + 1))
    return found.select("host", "domain", "suffix", "n", "bad", share.alias("bad_share"),
                        F.greatest(bound, F.lit(0.0)).alias("bound"))


def url_verdicts(pages: DataFrame, rules: Sequence[tuple[str, str, str]], bad: Column, id_col: str = "page_id", url_col: str = "url",
                 limit: float = 0.5) -> DataFrame:
    """Per input row: id, host, path, the ``rule`` that decides (or null), ``verdict`` (allow or block), and the host's reputation.

    Without a rule a page is blocked if its host's bound is above ``limit``. A URL that is null or has no ``://`` has an
    empty host and path; such pages share one reputation. Repeated rows are returned as often as they occur, an
    empty table gives an empty result, and other columns are ignored.
    """
    folder = run_folder(pages.sparkSession, "url-verdicts")
    known = write_and_read(host_reputation(pages, F.col(url_col), bad), f"{folder}/hosts")  # written: a host with very many pages can then be split
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = judged.withColumns({"rule": rule, "ruled": verdict}).join(known.select("host", "bad_share", "bound"), "host", "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule",
                         F.coalesce("ruled", F.when(F.col("bound") > limit, "block").otherwise("allow")).alias("verdict"), "bad_share", "bound")
