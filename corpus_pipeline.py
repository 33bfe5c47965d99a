"""Clean a corpus for language-model training: from the documents table to tokens.

Each stage takes what the one before kept. Its output is written to the shared
folder and read again, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pawnstorm.llm import decontaminate, line_dedup, near_copies, piece_tokens, toxicity
from pawnstorm.llm.storage import Scratch, table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, does not reject."""
    return toxicity.drop_toxic(docs, table(spark, tables_dir, "labels"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each line only where it first occurs."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.drop_leaks(docs, table(spark, tables_dir, "benchmark"))


def with_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their SentencePiece tokens."""
    return piece_tokens.encode_documents(docs, piece_tokens.model_file())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-copy dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    scratch = Scratch(spark, "corpus")
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
