"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written before the next stage reads it. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionkit import config
from sessionkit.llm import common, mixing, packing, quality, secret_scan, simhash


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops poor documents and, from the others, lines that many documents share."""
    return quality.clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def secret_scans(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark."""
    return secret_scan.redact_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share of the words."""
    return mixing.mixed_corpus(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into full sequences, one row per piece."""
    return packing.pack_corpus(docs, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-duplicates", near_duplicates),
    ("secret scans", secret_scans),
    ("source mixing", source_mixing),
    ("best-fit packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = common.read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = config.materialize(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
