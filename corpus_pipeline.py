"""Documents to training sequences, in five stages.

Texts lose the lines that are no prose, and documents with little else go; of
exact copies one stays, then of near copies; sources are mixed to their target
weights; what is left is packed into sequences, texts included.  Every stage but the last
returns the columns of its input, and its result is written before the next one
reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import exact_dedup, line_quality, sequence_packing, similar_documents, source_mixing
from tillsight.llm.text import read_documents, written


def clean_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return line_quality.clean_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return similar_documents.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return source_mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return sequence_packing.pack_texts(docs)


STAGES = [
    ("quality rules", clean_lines),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences, with their texts, of the ``documents`` table in ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for k, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, source_dir)
        if k < len(STAGES):
            docs = written(docs, name.replace(" ", "_"))
    return docs
