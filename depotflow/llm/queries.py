"""The operators applied to whole tables of a data folder; each function takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.byte_bpe import encode_texts
from depotflow.llm.fingerprints import compare_with_edits
from depotflow.llm.katz import katz_scores
from depotflow.llm.language_id import fold_of, predict_language, train_language_model
from depotflow.llm.ngram_join import ngram_components
from depotflow.llm.packing import pack_texts
from depotflow.llm.personal_data import KINDS, find_personal_data, span_text
from depotflow.llm.quality_classifier import quality_scores, train_quality_model
from depotflow.llm.quality_rules import rule_verdicts
from depotflow.llm.url_reputation import page_is_bad, url_verdicts


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its 5-word shingle set and its near-duplicate component (80 % overlap)."""
    return ngram_components(_documents(spark, data_dir))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text measures, the basic limits and the verdict of the voting rules."""
    return rule_verdicts(_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by models learned from two of three folds; the third is held out."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    found = predict_language(docs, train_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score by a model learned from the labels of two of three folds; the third is held out."""
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    found = quality_scores(docs, train_quality_model(docs.where(~held_out), labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with hashes of its ids and of the bytes decoded from them."""
    return encode_texts(_documents(spark, data_dir), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", digest=True)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    return pack_texts(_documents(spark, data_dir), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a hash of the spans found by fixed rules, and all spans."""
    found = find_personal_data(_documents(spark, data_dir).select("doc_id", "text"))
    fixed = F.filter("personal_data", lambda x: x["fixed"])

    def count(kind: str):
        return F.size(F.filter("personal_data", lambda x: x["fixed"] & (x["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(span_text(fixed), 256).alias("base_sha256"), span_text(F.col("personal_data")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, with that of a half-rewritten copy and the likeness to it and to the next document."""
    return compare_with_edits(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by a word-pair model learned from six of seven folds; one is held out."""
    return katz_scores(_documents(spark, data_dir), fold_of("doc_id", 7) == 2)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it best, and whether it is allowed by rule or by its host's reputation."""
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
    return url_verdicts(spark.read.parquet(f"{data_dir}/pages.parquet"), rules, page_is_bad(F.col("url"), F.col("html")))
