"""Approximate maximum inner product search using multi-index hashing of binary codes.

Each code substring has a hash table, partitioned into *cells* by the substring's leading bits. A row is assigned to one
cell per table, and a query is sent only to the cells containing a bucket it probes. Skewed cells are salted on both
sides with a hash of the ids, so duplicate vectors are spread evenly across tasks. Candidates are reranked locally with
their float vectors, and only each task's top results are shuffled again.

Rows and queries are DataFrames with an integer ``vec_id`` and an ``embedding``; other columns are ignored regardless of
name. A row is dropped if either is null, or if its vector is zero or has a null or non-finite component. Rows are
deduplicated by id, keeping the greatest vector. Only vectors of the same dimension are compared. Codes are trained for
the most common dimension, and all other dimensions use exact search. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    nvl,
    pmod,
    row_number,
    size,
    sqrt,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statloom.functions.literals import complex_literal
from statloom.llm.arrays import hamming_ball
from statloom.llm.binary_codes import (
    BITS,
    SUBSTRING_BITS,
    Quantizer,
    SubstringTable,
    substring_radii,
)
from statloom.plans.frames import create_small_df, choose_task_count
from statloom.plans.joins import LookupTable
from statloom.plans.lineage import materialize
from statloom.plans.partials import from_list_array
from statloom.sources.output import OutputWriter

NEIGHBOURS_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, distance int"
)
_QUANTIZER_SCHEMA = (
    "longest double, centre array<double>, projection array<array<double>>"
)
TRAINING_ROWS = 10_000
CALIBRATION_QUERIES = 256
BLOCK_VALUES = 4_000_000
_CELL_COLUMNS = ("dimensions", "table", "cell")
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "distance": pa.int32(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors and their binary codes."""

    rows: DataFrame
    n_rows: int
    dimensions: int
    quantizer: Quantizer | None

    @classmethod
    def build(
        cls, vectors: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 0
    ) -> VectorIndex:
        """Fit the quantizer on a random sample of at most ``training_rows`` rows, then encode all rows."""
        by_dim = _filter_valid_vectors(vectors).groupBy(
            size("embedding").alias("dimensions")
        )
        dim_stats = by_dim.agg(
            count("*").alias("n_rows"), sqrt(F.max(_squared_norm())).alias("longest")
        )
        most_common = dim_stats.orderBy(desc("n_rows"), "dimensions").first()
        if most_common is None:
            return cls(vectors.limit(0), 0, 0, None)

        rows = _deduplicate_by_id(vectors)
        dimensions = most_common.dimensions
        randomized = rows.where(size("embedding") == dimensions).orderBy(
            xxhash64("vec_id", lit(seed)), "vec_id"
        )
        sample = _to_matrix(
            randomized.limit(training_rows).toArrow()["embedding"], dimensions
        )
        quantizer = Quantizer.fit(sample, most_common.longest, seed)
        rows = materialize(_with_codes(rows, quantizer.row_codes, dimensions))
        return cls(rows, rows.count(), dimensions, quantizer)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> VectorIndex:
        """Load an index written to ``folder`` by :meth:`save`."""
        rows = spark.read.parquet(f"{folder}/rows")
        params = spark.read.parquet(f"{folder}/quantizer").first()
        if params is None:
            return cls(rows, 0, 0, None)
        quantizer = Quantizer(
            params.longest, np.array(params.centre), np.array(params.projection)
        )
        return cls(rows, rows.count(), len(quantizer.centre) - 1, quantizer)

    def save(self, folder: str) -> None:
        """Write the encoded ``rows`` and then the ``quantizer``, so later queries can reuse the index."""
        writer = OutputWriter(self.rows.sparkSession, "vector_index", folder)
        writer.write("rows", self.rows)
        params = (
            [[np.asarray(param).tolist() for param in astuple(self.quantizer)]]
            if self.quantizer
            else []
        )
        writer.write(
            "quantizer", create_small_df(writer.spark, params, _QUANTIZER_SCHEMA)
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> DataFrame:
        """Return each query's top ``k`` rows (or all, if fewer), excluding its own id. Ties go to the smaller id.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id``, the exact inner product ``score`` and the Hamming
        ``distance``. The search uses the smallest radius that reaches the target ``recall`` on a random sample of
        ``calibration_queries`` queries. Queries with too few matches are retried with increasing radii.
        """
        if not self.n_rows:
            return create_small_df(queries.sparkSession, [], NEIGHBOURS_SCHEMA)
        pending = self.coded(queries)
        sample = pending.orderBy(xxhash64("vec_id"), "vec_id").limit(
            calibration_queries
        )
        radius = self._radius_for(sample, k, recall) if self.n_rows > k else BITS

        results, radius_step = [], 4
        while radius < BITS and not pending.isEmpty():
            matches = materialize(self.within(pending, k, radius))
            completed_ids = matches.where(col("rank") == k).select("query_id")
            pending = materialize(
                pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
            )
            results.append(
                matches
                if pending.isEmpty()
                else matches.join(completed_ids, "query_id", "left_semi")
            )
            radius = radius + radius_step
            radius_step = 2 * radius_step
        if not (results and pending.isEmpty()):
            results.append(self.within(pending, k, BITS))
        return reduce(DataFrame.union, results)

    def measured_recall(
        self, queries: DataFrame, results: DataFrame, k: int = 20
    ) -> float | None:
        """Return the recall@k of ``results`` against brute-force search, or None if there are no true neighbours."""
        if not self.n_rows:
            return None
        exact = self.within(self.coded(queries), k, BITS)
        flagged = exact.join(
            results.selectExpr("query_id", "vec_id", "1 AS found"),
            ["query_id", "vec_id"],
            "left",
        )
        return flagged.agg(avg(nvl("found", lit(0)))).first()[0]

    def within(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return the top ``k`` rows within Hamming ``radius`` of each :meth:`coded` query. Radius 64 is exact."""
        query_groups, index_groups = (
            df.groupBy(*_CELL_COLUMNS, "block", "batch")
            for df in self._meetings(queries, radius)
        )

        def search_block(query_batch: pa.Table, index_block: pa.Table) -> pa.Table:
            if not len(query_batch) or not len(index_block):
                return _MATCH_SCHEMA.empty_table()
            return _top_k_in_block(
                query_batch, index_block.sort_by("vec_id"), k, radius
            )

        matches = query_groups.cogroup(index_groups).applyInArrow(
            search_block, from_arrow_schema(_MATCH_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score", "distance"
        ).where(col("rank") <= k)

    def coded(self, queries: DataFrame) -> DataFrame:
        """Deduplicate, encode and materialize the valid queries."""
        return materialize(
            _with_codes(
                _deduplicate_by_id(queries), self.quantizer.query_codes, self.dimensions
            )
        )

    def _meetings(self, queries: DataFrame, radius: int) -> tuple[DataFrame, DataFrame]:
        """Return the queries and index rows, each replicated once per task that needs it."""
        block_rows = max(1, BLOCK_VALUES // self.dimensions)
        radii = substring_radii(radius)
        n_tasks = choose_task_count(
            queries.sparkSession,
            len(radii) * self.n_rows,
            least_rows=2000,
            most_rows=block_rows,
        )
        cell_bits = min(
            (math.ceil(n_tasks / len(radii)) - 1).bit_length(), SUBSTRING_BITS
        )
        query_df, index_df = _explode_to_cells(
            queries, cell_bits, radii
        ), _explode_to_cells(self.rows, cell_bits, [0] * len(radii))
        n_salts = ceil(count("*") * col("dimensions") / BLOCK_VALUES)
        batches, blocks = (
            df.groupBy(*_CELL_COLUMNS).agg(n_salts) for df in (query_df, index_df)
        )
        salt_counts = LookupTable.of(
            batches.toDF(*_CELL_COLUMNS, "n_batch").join(
                blocks.toDF(*_CELL_COLUMNS, "n_block"), list(_CELL_COLUMNS)
            ),
            _CELL_COLUMNS,
        )
        query_df, index_df = salt_counts.join(query_df, stored=True), salt_counts.join(
            index_df, stored=True
        )
        return _salt_and_replicate(query_df, "batch", "block"), _salt_and_replicate(
            index_df, "block", "batch"
        )

    def _radius_for(self, sample: DataFrame, k: int, recall: float) -> int:
        distances = self.within(sample, k, BITS).toArrow()["distance"].to_numpy()
        return (
            int(np.quantile(distances, recall, method="higher"))
            if len(distances)
            else BITS
        )


def _top_k_in_block(
    query_batch: pa.Table, index_block: pa.Table, k: int, radius: int
) -> pa.Table:
    dimensions = index_block["dimensions"][0].as_py()
    table = index_block["table"][0].as_py()
    (ids, codes, vectors), (query_ids, query_codes, queries) = (
        (
            side["vec_id"].to_numpy(),
            side["code"].to_numpy().view(np.uint64),
            _to_matrix(side["embedding"], dimensions),
        )
        for side in (index_block, query_batch)
    )
    index = SubstringTable(codes, table, radius)
    top_rows = np.full((len(queries), k), -1)
    top_scores = np.zeros((len(queries), k))
    for query_idx, (query_id, code, vector) in enumerate(
        zip(query_ids, query_codes, queries)
    ):
        rows = index.within(code)
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, einsum sums every row in the same order, so duplicate vectors get identical scores.
        scores = np.einsum("ij,j->i", vectors[rows], vector)
        if len(rows) > k:
            top_k_mask = scores >= np.partition(scores, -k)[-k]
            rows = rows[top_k_mask]
            scores = scores[top_k_mask]
        order = np.argsort(-scores, kind="stable")[:k]
        top_rows[query_idx, : len(order)], top_scores[query_idx, : len(order)] = (
            rows[order],
            scores[order],
        )
    query_idx, rank_idx = np.nonzero(top_rows >= 0)
    rows = top_rows[query_idx, rank_idx]
    distances = np.bitwise_count(codes[rows] ^ query_codes[query_idx]).astype(np.int32)
    return pa.table(
        [query_ids[query_idx], ids[rows], top_scores[query_idx, rank_idx], distances],
        _MATCH_SCHEMA,
    )


def _with_codes(
    vectors: DataFrame, encode: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> DataFrame:
    """Add a ``code`` column. Vectors of other dimensions all share one code, so they match at any radius."""

    @arrow_udf("bigint")
    def encode_udf(embeddings: pa.Array) -> pa.Array:
        codes = np.zeros(len(embeddings), np.int64)
        dim_mask = embeddings.value_lengths().to_numpy() == dimensions
        codes[dim_mask] = encode(
            _to_matrix(embeddings.filter(dim_mask), dimensions)
        ).view(np.int64)
        return pa.array(codes)

    return vectors.withColumn("code", encode_udf("embedding"))


def _explode_to_cells(
    vectors: DataFrame, cell_bits: int, radii: Sequence[int]
) -> DataFrame:
    """Explode each vector to one row per ``table`` and ``cell`` within that table's radius of the vector's own cell."""
    balls = (hamming_ball(range(cell_bits), radius).tolist() for radius in radii)
    probes = [
        {"table": table, "flips": flips}
        for table, ball in enumerate(balls)
        for flips in ball
    ]
    cell_expr = f"shiftrightunsigned(code, (table + 1) * {SUBSTRING_BITS} - {cell_bits}) & {(1 << cell_bits) - 1}"
    exploded = vectors.select(
        "*", inline(complex_literal(probes, "array<struct<table int, flips int>>"))
    )
    return exploded.withColumns(
        {"dimensions": size("embedding"), "cell": expr(f"({cell_expr}) ^ flips")}
    ).drop("flips")


def _salt_and_replicate(
    vectors: DataFrame, salt_col: str, replica_col: str
) -> DataFrame:
    """Salt each vector within its cell, then replicate it across all of the other side's salt values."""
    salted = vectors.withColumn(salt_col, pmod(xxhash64("vec_id"), f"n_{salt_col}"))
    return salted.withColumn(
        replica_col, expr(f"explode(sequence(0L, n_{replica_col} - 1))")
    ).drop(f"n_{salt_col}", f"n_{replica_col}")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(col("vec_id").cast("bigint"), "embedding").where(
        "vec_id IS NOT NULL"
    )
    return typed.where(_squared_norm().between(math.ulp(0), np.finfo(float).max.item()))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )


def _squared_norm() -> Column:
    return aggregate("embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return from_list_array(embeddings, dimensions).astype(np.float64)
