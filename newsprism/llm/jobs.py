"""Corpus jobs over the tables of a folder: each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm import (bpe, byte_dedup, html_text, languages, mixing, near_dedup, pieces, repetition, secret_scan,
                           sharding, token_alignment, vector_search)
from newsprism.llm.common import table


def repetition_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures and verdict of every document, to filter out spun and padded text."""
    return repetition.repetition_rules(table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training shard and slot of every document, and its place after adding a shard."""
    return sharding.shard_documents(table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and decoded text."""
    return bpe.encode_documents(table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials left in the documents, as positions to mask."""
    return secret_scan.secret_spans(table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a weighted training mix takes."""
    return mixing.plan_mix(table(spark, base_dir, "documents"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_text(table(spark, base_dir, "pages"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, to judge an index or find related items."""
    vectors = table(spark, base_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main language of every document."""
    return languages.identify_languages(table(spark, base_dir, "documents"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_dedup.near_duplicates(table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that occurred before."""
    return byte_dedup.remove_repeats(table(spark, base_dir, "documents")).drop("kept")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece count and checksums of every document's ids, decoded text and source spans."""
    return pieces.encode_pieces(table(spark, base_dir, "documents"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    return token_alignment.align_documents(table(spark, base_dir, "documents"))
