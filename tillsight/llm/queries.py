"""The corpus operators over whole tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (
    chat_examples as chat,
    exact_dedup,
    hard_negatives as negatives,
    hash_ring,
    license_scan,
    line_quality,
    personal_data,
    repeated_spans,
    sequence_packing,
    similar_documents,
    source_mixing,
    token_alignment,
    url_filter,
)
from tillsight.llm.text import read_documents


def chat_examples(turns: DataFrame) -> DataFrame:
    """What the training examples of every conversation say, read back."""
    return chat.read_back(chat.prefix_examples(turns))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and places, known formats and
    what their surroundings reveal besides."""
    found = personal_data.find_personal_data(read_documents(spark, source_dir))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS[:4])],
        F.sha2(personal_data.spans_text(F.col("known")), 256).alias("base_sha256"),
        personal_data.spans_text(F.concat("known", "discovered")).alias("spans"),
        F.size("discovered").cast("long").alias("n_discovered"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return sequence_packing.pack_documents(read_documents(spark, source_dir))


def line_quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures and the verdict of the line rules for every document."""
    return line_quality.judge_documents(read_documents(spark, source_dir)).drop("clean_text")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return source_mixing.mix_sources(read_documents(spark, source_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, and its links."""
    return similar_documents.similar_groups(read_documents(spark, source_dir), count_links=True)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block for the address of every crawled page."""
    return url_filter.judge_urls(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in every document, with coverage and place."""
    return license_scan.scan_licenses(read_documents(spark, source_dir))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies, and which of each group stays."""
    return exact_dedup.mark_duplicates(read_documents(spark, source_dir))


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    clean = repeated_spans.remove_repeats(read_documents(spark, source_dir))
    return clean.select("doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return negatives.mine_hard_negatives(embeddings)


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary cover the same texts."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(read_documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"),
                                        os.path.join(folder, "piece_bpe_32k.model"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of equally many rows."""
    return hash_ring.assign_shards(read_documents(spark, source_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
