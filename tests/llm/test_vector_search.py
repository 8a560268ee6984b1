import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from statloom.llm import queries, vector_search
from statloom.llm.arrays import mix64
from statloom.llm.binary_codes import SubstringTable, substring_radii
from statloom.llm.vector_search import VectorIndex

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def recall_at_k(results, vectors, k):
    """Validate ranks and scores, then return the mean recall against the exact top ``k``."""
    recalls = []
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        scores[query_id] = -np.inf
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        recalls.append(len(set(rows.vec_id) & set(np.argsort(-scores)[:k])) / k)
    assert len(recalls) == len(vectors[::20])
    return np.mean(recalls)


@pytest.mark.parametrize("n_codes", [0, 3, 5000])
@pytest.mark.parametrize("radius", [0, 3, 11, 25, 63, 64])
def test_probing_finds_exactly_the_codes_within_hamming_radius(n_codes, radius):
    ids = np.arange(n_codes)
    codes = mix64(ids) & mix64(ids + 10_000) & mix64(ids % 50)
    tables = [
        SubstringTable(codes, table_index, radius)
        for table_index, _ in enumerate(substring_radii(radius))
    ]
    for code in [np.uint64(0), *codes[:20]]:
        matches = np.sort(np.concatenate([table.within(code) for table in tables]))
        assert (
            matches.tolist()
            == np.flatnonzero(np.bitwise_count(codes ^ code) <= radius).tolist()
        )


def test_nearest_vectors_meets_recall_target(spark, larger_dir):
    vectors = np.array(
        pq.read_table(f"{larger_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall_at_k(queries.nearest_vectors(spark, larger_dir).toPandas(), vectors, 20)
        >= 0.93
    )


def test_searches_clustered_vectors_with_varying_norms_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 12 * 50)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 12))[rng.integers(0, 30, 1500)] + 0.2 * rng.normal(
        size=(1500, 12)
    )
    vectors = (vectors * rng.uniform(0.2, 3, (1500, 1))).astype(np.float32)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = VectorIndex.build(df)
    query_df = df.where("vec_id % 20 = 0")
    results = index.search(query_df, 10)
    assert (
        0.93
        <= recall_at_k(results.toPandas(), vectors, 10)
        == pytest.approx(index.measured_recall(query_df, results, 10))
    )


def test_shuffle_volume_scales_near_linearly_with_cluster_count(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 32 * 250)
    rng = np.random.default_rng(1)
    shuffle_row_counts = []
    for n_rows in (4_000, 8_000):
        centroids = rng.normal(size=(n_rows // 40, 32)).repeat(40, axis=0)
        vectors = centroids / np.linalg.norm(
            centroids, axis=1, keepdims=True
        ) + 0.02 * rng.normal(size=centroids.shape)
        df = spark.createDataFrame(
            pa.table({"vec_id": range(n_rows), "embedding": vectors.tolist()})
        )
        index = VectorIndex.build(df)
        query_df = index.coded(df.where("vec_id % 20 = 0"))
        radius = index._radius_for(query_df, 20, 0.97)
        assert (
            recall_at_k(index.within(query_df, 20, radius + 2).toPandas(), vectors, 20)
            >= 0.93
        )
        shuffle_row_counts.append(
            sum(side.count() for side in index._meetings(query_df, radius))
        )
    assert shuffle_row_counts[1] <= 2.5 * shuffle_row_counts[0]


def test_search_only_matches_vectors_of_same_dimension(spark):
    rows = [
        *((vec_id, [1.0, vec_id / 2]) for vec_id in range(6)),
        (7, [2.0]),
        (8, [-1.0]),
        (9, [3.0]),
        (10, [1.0] * 3),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    results = (
        VectorIndex.build(df)
        .search(df.where("vec_id >= 5"), 1)
        .select("query_id", "vec_id", "score")
    )
    assert sorted(results.collect()) == [
        (5, 4, 6.0),
        (7, 9, 6.0),
        (8, 7, -2.0),
        (9, 7, 6.0),
    ]


def test_breaks_ties_by_id_and_expands_radius_for_isolated_query(spark):
    rows = [
        *((vec_id, [1.0, 2.0, 0.5]) for vec_id in range(1, 200)),
        (0, [-1.0, -2.0, -0.5]),
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    results = (
        VectorIndex.build(df)
        .search(df, 3)
        .where("query_id < 3")
        .orderBy("query_id", "rank")
        .collect()
    )
    assert [row.vec_id for row in results] == [1, 2, 3, 2, 3, 4, 1, 3, 4]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 1.0]), (2, [-2.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 3), (None, [9.0, 9.0])], VECTOR_SCHEMA
    )
    df = df.selectExpr("*", "1 AS code", "2 AS block", "3 AS score")
    index = VectorIndex.build(df)
    results = (
        index.search(df.where("vec_id NOT IN (1, 2)"))
        .drop("distance")
        .orderBy("rank")
        .collect()
    )
    assert results == [(0, 1, 1, 3.0), (0, 2, 2, -2.0)]
    assert index.search(df.limit(0), 1).collect() == []
    assert VectorIndex.build(df.limit(0)).search(df).dtypes == index.search(df).dtypes
