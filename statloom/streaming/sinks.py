"""Streaming sinks. Each call processes all available files and then returns.

Progress is checkpointed alongside the table, so the next call with the same output directory
resumes where the previous one stopped, whether it succeeded or failed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from statloom.operators.ranking import top_n_per_group
from statloom.plans.frames import create_small_df
from statloom.sources.output import OutputWriter

BATCH_COLUMN = "batch_no"
BATCHES_PER_SNAPSHOT = 50


@dataclass(frozen=True)
class UpsertTable:
    """A keyed, merge-on-read Parquet table.

    An upsert writes only the changed rows, so its cost is independent of table size.
    Reads return the row with the highest ``version`` per key from the latest snapshot and subsequent
    changes. A batch replayed after a failure writes the same versions again, so replays are idempotent.
    Older snapshots and their changes are never read again, so a retention policy may remove them.
    """

    out: OutputWriter
    name: str
    schema: StructType
    key: Sequence[str]
    version: str = BATCH_COLUMN

    def upsert(self, changes: DataFrame, batch_no: int) -> None:
        """Insert rows, replacing those with the same key and a lower version. Batch numbers start at 0."""
        batch_df = changes.withColumn(BATCH_COLUMN, lit(batch_no))
        batch_df.write.mode("append").partitionBy(BATCH_COLUMN).parquet(
            self.out.path(self._changes)
        )
        snapshot_no, remainder = divmod(batch_no + 1, BATCHES_PER_SNAPSHOT)
        if not remainder and not self.out.has(self._snapshot(snapshot_no)):
            self._merged().write.mode("append").parquet(
                self.out.path(self._snapshot(snapshot_no))
            )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged().drop(BATCH_COLUMN)

    def _merged(self) -> DataFrame:
        storage_schema = StructType(list(self.schema.toNullable())).add(
            BATCH_COLUMN, "long"
        )
        if not self.out.has(self._changes):
            return create_small_df(self.out.spark, [], storage_schema)
        reader = self.out.spark.read.schema(storage_schema)
        snapshot_no = max(
            int(table.partition("snapshot-")[2] or 0)
            for table in self.out.finished(self.name)
        )
        df = reader.parquet(self.out.path(self._changes)).where(
            col(BATCH_COLUMN) >= snapshot_no * BATCHES_PER_SNAPSHOT
        )
        if snapshot_no:
            df = df.unionByName(
                reader.parquet(self.out.path(self._snapshot(snapshot_no)))
            )
        return top_n_per_group(df, self.key, [desc(self.version)])

    @property
    def _changes(self) -> str:
        return f"{self.name}/changes"

    def _snapshot(self, number: int) -> str:
        return f"{self.name}/snapshot-{number}"


def upsert_stream(
    stream: DataFrame,
    out: OutputWriter,
    name: str,
    key: Sequence[str],
    version: str = BATCH_COLUMN,
) -> DataFrame:
    """Upsert the stream's new and changed rows into the table ``name``, and return its current rows."""
    table = UpsertTable(out, name, stream.schema, key, version)
    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(table.upsert), out, name
    )
    return table.read()


def append_stream(stream: DataFrame, out: OutputWriter, name: str) -> DataFrame:
    """Append the stream's rows to the table ``name`` exactly once, and return the full table."""
    _run_available_now(
        stream.writeStream.format("parquet").option("path", out.path(name)), out, name
    )
    return out.spark.read.schema(stream.schema).parquet(out.path(name))


def _run_available_now(writer: DataStreamWriter, out: OutputWriter, name: str) -> None:
    checkpointed_writer = writer.option(
        "checkpointLocation", out.path(f"checkpoints/{name}")
    )
    checkpointed_writer.trigger(availableNow=True).start().awaitTermination()
