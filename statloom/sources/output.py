"""Writer for the output tables of a job run."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.frames import run_concurrently
from statloom.plans.lineage import get_checkpoint_dir

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class OutputWriter:
    """Writes named tables under ``out_dir``, which defaults to a new directory inside the checkpoint directory.

    Tables are never overwritten: writing one that already exists raises an error.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.folder = str(
            out_dir or f"{get_checkpoint_dir(spark)}/results/{job}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table ``name`` was fully written, based on its ``_SUCCESS`` marker."""
        return self._exists(f"{name}/_SUCCESS")

    def finished(self, subdir: str) -> list[str]:
        """List the names of the fully written tables directly under ``subdir``, which must exist."""
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path(subdir))
        )
        return [name for name in names if self.has(f"{subdir}/{name}")]

    def once(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Call ``write_fn`` unless a previous attempt completed, and return the path of the completed output.

        An attempt is complete only once its ``_COMPLETE`` marker exists, which is written last. Incomplete
        attempts are left in place, and each retry uses a new directory: ``name``, then ``name-2`` and so on.
        """
        attempt_dirs = (
            f"{name}-{attempt_no}" if attempt_no > 1 else name
            for attempt_no in count(1)
        )
        attempt_dir = next(
            subdir
            for subdir in attempt_dirs
            if not self._exists(subdir) or self._exists(f"{subdir}/_COMPLETE")
        )
        if not self._exists(attempt_dir):
            write_fn(self.path(attempt_dir))
            self._files.createNewFile(self._hadoop_path(f"{attempt_dir}/_COMPLETE"))
        return self.path(attempt_dir)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table as CSV files with a header line."""
        df.write.options(**CSV_OPTIONS).csv(self.path(name))

    def write_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Write independent tables concurrently. Pass a callable if building a table also triggers Spark jobs."""

        def build_and_write(
            name: str, table: DataFrame | Callable[[], DataFrame]
        ) -> None:
            (table if isinstance(table, DataFrame) else table()).write.parquet(
                self.path(name)
            )

        run_concurrently(
            self.spark,
            *(partial(build_and_write, name, table) for name, table in tables.items()),
        )

    @property
    def _files(self):
        return self._hadoop_path("").getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _hadoop_path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))

    def _exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(name))
