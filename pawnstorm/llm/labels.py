"""Labelled documents, split into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a document is never learned from: crc32 of its id as text, modulo ``parts``, is ``part``."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def training_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) of the labelled documents that are not held out; rows with a NULL are left out."""
    rows = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    return rows.filter(~held_out(F.col("doc_id")))
