"""Lineage truncation using reliable checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not sc.getCheckpointDir():
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="statloom-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return the checkpointed DataFrame."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class IterativeState:
    """The per-row state of an iterative fit.

    Every version is cached, and every ``checkpoint_every``-th one is also checkpointed, so that only a few
    iterations are recomputed after executor loss. Use it as a context manager to release the cache.
    """

    def __init__(self, start: DataFrame, checkpoint_every: int = 6):
        self.current = materialize(start).persist()
        self._previous: DataFrame | None = None
        self._checkpoint_every = checkpoint_every
        self._version = 0

    def advance(self, next_df: DataFrame) -> None:
        """Replace the current state with ``next_df``, a DataFrame derived from it."""
        self._version += 1
        if self._version % self._checkpoint_every == 0:
            next_df = materialize(next_df)
        # Keep the outgoing version cached for one more iteration, until next_df has been computed.
        if self._previous is not None:
            self._previous.unpersist()
        self._previous, self.current = self.current, next_df.persist()

    def __enter__(self) -> IterativeState:
        return self

    def __exit__(self, *_: object) -> None:
        for df in (self.current, self._previous):
            if df is not None:
                df.unpersist()
