"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, works on all of
them, and is stored before the next begins, so a run can be resumed and every
decision inspected. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm import contamination, jobs, near_duplicates, packing, quality, secret_scan
from viewlytics.llm.tables import free_name, stored

#: Hundredths of their shingles that two documents share at least to count as copies of each other.
COPY_PERCENT = 80


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    score = free_name(docs, "quality_score")
    model = quality.fit(jobs.table(spark, data_dir, "documents"), jobs.table(spark, data_dir, "labels"))
    return quality.score_quality(docs, model, name=score).where(F.col(score) >= quality.KEEP_SCORE).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    copies = near_duplicates.near_duplicate_groups(docs, percent=COPY_PERCENT).where(~F.col("kept"))
    return docs.join(copies.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = free_name(docs, "leaks")
    found = contamination.find_leaks(docs, jobs.table(spark, data_dir, "benchmark"), name=leaks)
    return found.where(F.size(leaks) == 0).select(*docs.columns)


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets; every document stays."""
    return secret_scan.redact(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and cut into sequences without padding."""
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("secret masking", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages; return the packed sequences."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
