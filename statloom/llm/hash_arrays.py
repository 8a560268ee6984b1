"""A lookup table from 64-bit hashes to counts, stored as sorted arrays in files that workers memory-map.

Each shard is one Arrow file. The leading bits of a hash select a bucket of about a dozen keys, so only the
bits after them are stored. Rows of counts are dictionary-encoded. This takes about six bytes per key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from statloom.llm.arrays import hash_columns, lengths_to_offsets, run_start_mask
from statloom.llm.exchange import assign_shards

KEYS_PER_BUCKET = 16
MAX_MAPPED_SHARDS = 8192


@dataclass(frozen=True)
class HashArrays:
    """A lookup table stored as ``n_shards`` files in ``folder``, with ``width`` counts per key.

    The false positive rate is about 1 in 300 million with 32 ``check_bits``, and negligible with 64.
    """

    folder: str
    n_shards: int
    width: int
    check_bits: int = 32
    _mapped: dict[int, dict[str, np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def write_shard(
        self, shard: int, hashes: np.ndarray, counts: Sequence[np.ndarray]
    ) -> None:
        """Write one shard from hashes in ascending order. The write is atomic, so task retries are safe."""
        bucket_bits = max(
            1, (len(hashes) * self.n_shards // KEYS_PER_BUCKET).bit_length()
        )
        buckets, fingerprints = self._split(hashes, bucket_bits)
        first_bucket = buckets[0] if len(buckets) else 0
        codes, uniques = pd.factorize(hash_columns(counts))
        row_by_code = np.zeros(len(uniques), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        arrays = {
            "layout": np.array([bucket_bits, first_bucket]),
            "directory": _downcast(
                lengths_to_offsets(np.bincount(buckets - first_bucket))
            ),
            "checks": fingerprints,
            "codes": _downcast(codes),
            "counts": _downcast(
                np.concatenate(
                    [column[row_by_code].astype(np.int64) for column in counts]
                )
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(a)], a)
                for name, a in arrays.items()
            }
        )

        file_system, folder = resolve_file_system(self.folder)
        file_system.create_dir(folder)
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        file_system.move(temp_path, f"{folder}/{shard}.arrow")

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes, reading each required shard once in ascending order.

        Returns a counts matrix with ``width`` rows and each hash's column index. Missing keys map to a zero column.
        """
        order = np.argsort(hashes)
        is_run_start = run_start_mask(hashes[order])
        unique_hashes = hashes[order[is_run_start]]
        shards = assign_shards(unique_hashes, self.n_shards)
        counts = [np.zeros((self.width, 1), np.int64)]
        columns = np.zeros(len(unique_hashes), np.int64)
        n_columns = 1
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shards)).tolist(), len(unique_hashes)]
        ):
            arrays = self._open(int(shards[start]))
            found, positions = self._find(arrays, unique_hashes[start:end])
            code_indices, codes = pd.factorize(arrays["codes"][positions])
            columns[start + found] = n_columns + code_indices
            counts.append(
                arrays["counts"].reshape(self.width, -1)[:, codes].astype(np.int64)
            )
            n_columns += len(codes)
        column_indices = np.empty(len(hashes), np.int64)
        column_indices[order] = columns[np.cumsum(is_run_start) - 1]
        return np.hstack(counts), column_indices

    def counts_of_counts(self, spark: SparkSession) -> DataFrame:
        """Return a per-shard histogram of the first count column, as ``count`` and ``n_keys``."""

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for arrays in map(self._open, batch["id"].to_pylist()):
                    values, n_keys = np.unique(
                        arrays["counts"][arrays["codes"]], return_counts=True
                    )
                    yield pa.record_batch(
                        {"count": values.astype(np.int64), "n_keys": n_keys}
                    )

        return spark.range(
            self.n_shards, numPartitions=1 + self.n_shards // 64
        ).mapInArrow(compute_histograms, "count bigint, n_keys bigint")

    def _find(
        self, arrays: dict[str, np.ndarray], hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and shard positions of matching hashes, using a vectorized binary search of buckets."""
        bucket_bits, first_bucket = arrays["layout"].tolist()
        buckets, fingerprints = self._split(hashes, bucket_bits)
        low, end = (
            arrays["directory"]
            .take(buckets - first_bucket + n, mode="clip")
            .astype(np.int64)
            for n in (0, 1)
        )
        for bit in reversed(range(int((end - low).max()).bit_length())):
            probe = low + ((1 << bit) - 1)
            low += (
                (probe < end)
                & (arrays["checks"].take(probe, mode="clip") < fingerprints)
            ) * (1 << bit)
        found = np.flatnonzero(low < end)
        found = found[arrays["checks"][low[found]] == fingerprints[found]]
        return found, low[found]

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = hashes << bucket_bits >> (64 - self.check_bits)
        return (hashes >> (64 - bucket_bits)).view(np.int64), fingerprints.astype(
            f"u{self.check_bits // 8}"
        )

    def _open(self, shard: int) -> dict[str, np.ndarray]:
        """Memory-map a locally mounted shard. Object store shards cannot be mapped and are read without caching."""
        if shard in self._mapped:
            return self._mapped[shard]
        file_system, folder = resolve_file_system(self.folder)
        path = f"{folder}/{shard}.arrow"
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        arrays = {name: batch[name].values.to_numpy() for name in batch.column_names}
        if is_local and len(self._mapped) < MAX_MAPPED_SHARDS:
            self._mapped[shard] = arrays
        return arrays


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return Spark's fully qualified URI for a path. No scheme means the default file system, not local disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to a PyArrow file system and a path within it."""
    uri = urlparse(folder)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(uri.path)
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def can_memory_map(folder: str, max_bytes: int) -> bool:
    """Return whether the folder is locally mounted and its files total at most ``max_bytes``."""
    file_system, path = resolve_file_system(folder)
    if not isinstance(file_system, fs.LocalFileSystem):
        return False
    return (
        sum(
            info.size or 0
            for info in file_system.get_file_info(fs.FileSelector(path, recursive=True))
        )
        <= max_bytes
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
