"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
before the next one reads it. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.language_id import keep_known_languages, train_language_model
from depotflow.llm.ngram_join import keep_one_of_each
from depotflow.llm.packing import pack_texts
from depotflow.llm.personal_data import mask_personal_data
from depotflow.llm.quality_classifier import keep_good_texts, train_quality_model
from depotflow.session import run_folder, write_and_read


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier taught by the table ``labels`` finds bad."""
    return keep_good_texts(docs, train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def keep_documents_in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that read like none of the labelled languages."""
    return keep_known_languages(docs, train_language_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return keep_one_of_each(docs)


def mask_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put placeholders where personal data was."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its places in sequences of at most 1024 tokens."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language identification", keep_documents_in_known_languages),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", mask_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; their results lie in the shared checkpoint folder."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, data_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
