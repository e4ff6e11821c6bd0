"""A training corpus from raw documents, in five stages.

``run`` applies the stages to the documents of a folder. Each stage's result is written
to the shared work folder and read again, so a lost executor costs one stage at most.

Every stage takes null and empty texts, repeated rows and empty tables. Documents with a null
or empty text, or one without a letter, are in no language, so the first stage drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.llm import bpe, languages, mixing, near_dedup, secret_scan
from newsprism.llm.common import table
from newsprism.session import ensure_checkpoint_dir, scratch_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return languages.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return near_dedup.keep_distinct(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources reach their weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_documents(docs, keep_ids=True)


STAGES = [
    ("languages", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the finished corpus."""
    ensure_checkpoint_dir(spark)
    folder, docs = scratch_dir(spark, "corpus"), table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
