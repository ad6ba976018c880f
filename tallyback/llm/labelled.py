"""Labelled documents for fitting classifiers, and the ids held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, on which no model is fitted; a null id isn't among them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with a label, without the held-out ids: `most` of them at most, drawn by a hash."""
    usable = labels.select("doc_id", F.col(label).cast("int").alias(label)).where(f"doc_id is not null and {label} in (0, 1)").where(~held_out())
    drawn = usable.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most)
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn), "doc_id").select("text", label)
