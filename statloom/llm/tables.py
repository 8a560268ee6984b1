"""Corpus table readers and fold assignment for train/holdout splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from statloom.llm.batches import ensure_min_partitions
from statloom.sources.tables import require_columns

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with all its columns, raising an error if a required column is missing."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(table, REQUIRED_COLUMNS[name], name)
    return table


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use the cluster's full parallelism."""
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
