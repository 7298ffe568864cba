"""Corpus jobs over a folder of Parquet tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings``, each as ``<name>.parquet``. Tokenizers are taken from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm import (byte_tokens, centroids, contamination, fingerprints, near_duplicates, packing, quality,
                            repeated_paragraphs, secret_scan, suffixes, toxicity, warc)

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet dataset ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: what is left after removing 50-byte strings that an earlier document holds."""
    return suffixes.remove_repeated_bytes(table(spark, data_dir, "documents")).drop("kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraphs and passages that several documents share, with the ones to remove."""
    return repeated_paragraphs.repeated_paragraphs(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled training rows."""
    return quality.quality_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the places."""
    return contamination.contaminated_documents(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents"))


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document before and after an edit of half its text."""
    return fingerprints.edit_report(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in padding-free sequences."""
    packed = packing.pack(table(spark, data_dir, "documents"), tokenizer_path(), with_tokens=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the WARC archives written for it."""
    return warc.archive_round_trip(table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document, learnt from the labelled training rows."""
    return toxicity.toxicity_scores(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def byte_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document, and the text decoded from them, both as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    encoded = byte_tokens.encode(table(spark, data_dir, "documents"), ranks, decoded=True)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with its distance and the cluster's inertia."""
    return centroids.cluster_vectors(table(spark, data_dir, "embeddings"))
