"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first record per key, however late duplicates arrive. Records with the same key must be identical.

    Streaming deduplication has no map-side step, so records are first deduplicated within salt buckets. A hot
    key with millions of duplicates then reaches its final task at most once per bucket.
    """
    salted = stream.withColumn("_lane", spark_partition_id() % SALT_BUCKETS)
    return (
        salted.dropDuplicates([*key_columns, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key_columns))
    )
