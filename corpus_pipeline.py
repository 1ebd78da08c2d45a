"""From raw documents to token ids: each stage is stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, dedup, languages, near_duplicates, sentencepieces
from cartwheel.llm.queries import table, tokenizer_file
from cartwheel.llm.storage import if_small, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those whose language is less certain than that of every labelled one.

    Without labels to learn from, all documents with letters stay.
    """
    network = languages.train(docs.where(~languages.held_out()))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = stored(languages.detect_language(docs, network, "_language").where(F.col("text").rlike(r"\p{L}")), "document-languages")
    least = found.where("lang is not null").agg(F.min("_language.score")).first()[0]
    return found.where(F.col("_language.score") >= least).select(*docs.columns)


def no_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return dedup.without_copies(docs).select(*docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    keyed = dedup.with_row_keys(docs)
    groups = near_duplicates.near_duplicates(keyed.select("_key", "text"), "_key").select("_key", "component_id")
    groups = stored(groups.join(keyed.select("_key", "doc_id"), "_key"), "near-groups")
    first = (groups.groupBy("component_id").agg(F.min(dedup.first_row("doc_id", "_key")).alias("first"), F.count(F.lit(1)).alias("rows"))
             .where("rows > 1").select("component_id", F.col("first.row").alias("keep")))
    dropped = groups.join(if_small(first), "component_id").where("_key <> keep").select("_key")
    return keyed.join(if_small(dropped), "_key", "left_anti").select(*docs.columns)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, table(spark, sf_dir, "benchmark"), "_passages")
    return found.where(F.size("_passages.spans") == 0).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding gives its text back."""
    found = sentencepieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "lang", "source", "pieces.ids", "pieces.n_tokens", "pieces.round_trip")


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", no_exact_copies),
    ("near-duplicate removal", no_near_copies),
    ("benchmark decontamination", no_benchmark_text),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
