"""Temporary tables for a single run, stored in a directory shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.lineage import get_checkpoint_dir
from statloom.sources.output import OutputWriter

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each job's shuffle files when the job ends, rather than when its plan is garbage collected."""
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, False)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a DataFrame as Parquet, which is far cheaper than checkpointing many narrow rows.

    The tables are written to a temporary directory that is deleted on exit, so materialize anything needed afterwards.
    """
    out = OutputWriter(
        spark, "scratch", f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    )
    step_counter = count()
    try:
        with eager_shuffle_cleanup(spark):
            yield lambda df: out.write(f"step-{next(step_counter)}", df)
    finally:
        scratch_dir = spark._jvm.org.apache.hadoop.fs.Path(out.folder)
        scratch_dir.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )
