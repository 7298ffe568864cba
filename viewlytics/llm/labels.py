"""Labelled documents for training: the split into training and held-out rows, and bounded draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: the CRC-32 of its id as text is a multiple of five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def draw(documents: DataFrame, labels: DataFrame, label: str, per_class: dict[int, int]) -> DataFrame:
    """Texts of labelled training documents: ``(text, label)``, at most ``per_class[c]`` of each class.

    Ids are drawn in the order of their hash, so the draw is the same in every
    run. Rows whose label or id is null are no training rows.
    """
    usable = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = None
    for value, most in per_class.items():
        part = usable.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The draw is bounded, so it can go to every worker.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.coalesce("text", F.lit("")).alias("text"), "label")
