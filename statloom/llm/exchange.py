"""A block-compressed shuffle for small integer records, such as one per word of a corpus.

Stored as a Spark row, such a record is several times larger than the text it represents. Instead, each task sorts
its records and sends each shard a single row containing them in columnar form.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.llm.arrays import lengths_to_offsets, run_start_mask

BLOCKS_SCHEMA = "target bigint, size bigint, widths binary, planes binary"
# Above this many shards, shuffle in two stages so that blocks do not shrink to single records.
FAN_OUT = 1024


@dataclass(frozen=True)
class Exchange:
    """A shuffle that partitions a 64-bit hash into ``n_shards`` equal ranges. Each shard must fit in task memory."""

    n_shards: int

    def send(self, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
        """Pack records into ``BLOCKS_SCHEMA`` rows by hash. Columns must be unsigned; the first is delta-encoded."""
        return self.send_to(assign_shards(hashes, self.n_shards), columns)

    def send_to(
        self, shards: np.ndarray, columns: Sequence[np.ndarray]
    ) -> pa.RecordBatch:
        """Pack records like :meth:`send`, using explicit shard ids."""
        shards = shards.astype(np.min_scalar_type(self.n_shards), copy=False)
        if self._relayed == 1:
            return _pack_blocks(shards, columns)
        return _pack_blocks(shards // self._relayed, [*columns, shards])

    def receive(
        self,
        blocks: DataFrame,
        n_columns: int,
        reduce_fn: Callable[[int, list[np.ndarray]], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks and apply ``reduce_fn`` to every shard, including empty ones. Records are unordered."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def repack_by_shard(group: pa.Table) -> pa.Table:
            *columns, shards = _unpack(group, n_columns + 1)
            return pa.Table.from_batches([_pack_blocks(shards, columns)])

        def reduce_shard(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                reduce_fn(group["target"][0].as_py(), _unpack(group, n_columns)),
                arrow_schema,
            )

        if self._relayed > 1:
            salted_blocks = blocks.withColumn(
                "lane", spark_partition_id() % self._relayed
            )
            blocks = salted_blocks.groupBy("target", "lane").applyInArrow(
                repack_by_shard, BLOCKS_SCHEMA
            )
        empty_blocks = blocks.sparkSession.range(
            self.n_shards, numPartitions=1
        ).selectExpr("id", "0L", "X''", "X''")
        return (
            blocks.union(empty_blocks)
            .groupBy("target")
            .applyInArrow(reduce_shard, schema)
        )

    @property
    def _relayed(self) -> int:
        """Number of shards per target in the first shuffle stage."""
        return 1 if self.n_shards <= FAN_OUT else math.isqrt(self.n_shards)


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each hash's shard id, dividing the hash space into ``n_shards`` equal ranges."""
    return ((hashes >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))


def _pack_blocks(targets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    order = np.argsort(columns[0])
    order = order[np.argsort(targets[order], kind="stable")]
    targets = targets[order]
    first_column = columns[0][order]
    starts = np.flatnonzero(run_start_mask(targets))
    deltas = first_column - np.roll(first_column, 1)
    deltas[starts] = first_column[starts]

    # A byte plane holds the same byte of every value in a column. Each plane is entropy-coded separately.
    planes = [
        _to_byte_planes(deltas),
        *(_to_byte_planes(column[order]) for column in columns[1:]),
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in pairwise([*starts.tolist(), len(targets)]):
        stream = compressor.compressobj(sum(map(len, planes)) * (end - start))
        compressed_planes = [
            stream.compress(plane[start:end])
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for column in planes
            for plane in column
        ]
        blocks.append(b"".join([*compressed_planes, stream.flush()]))
    return pa.record_batch(
        {
            "target": targets[starts].astype(np.int64),
            "size": np.diff(starts, append=len(targets)),
            "widths": pa.array([bytes(map(len, planes))] * len(starts), pa.binary()),
            "planes": pa.array(blocks, pa.binary()),
        }
    )


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T.copy()


def _unpack(blocks: pa.Table, n_columns: int) -> list[np.ndarray]:
    blocks = blocks.filter(blocks["size"].to_numpy() > 0)
    offsets = lengths_to_offsets(blocks["size"].to_numpy()).tolist()
    widths = np.frombuffer(b"".join(blocks["widths"].to_pylist()), np.uint8).reshape(
        -1, n_columns
    )
    max_widths = [8, *widths.max(axis=0, initial=0).tolist()[1:]]
    columns = [
        np.zeros(offsets[-1], np.min_scalar_type(256**width - 1))
        for width in max_widths
    ]
    decompressor = zstandard.ZstdDecompressor()
    for (start, end), block_widths, block in zip(
        pairwise(offsets), widths.tolist(), blocks["planes"]
    ):
        planes = iter(
            np.frombuffer(decompressor.decompress(block.as_py()), np.uint8).reshape(
                -1, end - start
            )
        )
        for column, width in zip(columns, block_widths):
            for byte in range(width):
                column[start:end].view(np.uint8)[byte :: column.itemsize] = next(planes)
        np.cumsum(columns[0][start:end], out=columns[0][start:end])
    columns[0] = columns[0].astype(
        np.min_scalar_type(columns[0].max(initial=0)), copy=False
    )
    return columns
