from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, lit, repeat, spark_partition_id

from statloom.plans import joins, partials
from statloom.plans.frames import TooLargeError, collect_bounded
from statloom.plans.lineage import IterativeState, get_checkpoint_dir
from statloom.plans.ordering import RANGE_ID_COLUMN, number_rows, with_running_sums
from tests.support.tables import assert_same_rows, to_pandas, to_spark


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with about half the rows on one hot key and some null keys."""
    rng = np.random.default_rng(1)
    groups = rng.choice(
        np.array(["hot", None, *"abcdefgh"]), 2_000, p=[0.5, 0.1, *[0.05] * 8]
    )
    return pd.DataFrame(
        {"id": range(2_000), "group": groups, "value": rng.integers(0, 5, 2_000)}
    )


def test_numbers_rows_across_range_partitions(spark, skewed, as_if_large):
    numbered_df, n_rows = number_rows(to_spark(spark, skewed), [desc("value"), "id"])
    expected = skewed.sort_values(["value", "id"], ascending=[False, True]).assign(
        position=range(1, 2_001)
    )
    assert n_rows == 2_000 and numbered_df.rdd.getNumPartitions() > 4
    assert_same_rows(to_pandas(numbered_df), expected, "id")


def test_running_sums_split_hot_key_across_partitions(spark, skewed, as_if_large):
    sums_df = with_running_sums(
        to_spark(spark, skewed), ["id"], ["value"], ["group"], keep_range=True
    )
    groups = skewed.groupby("group", dropna=False).value
    assert_same_rows(
        to_pandas(sums_df),
        skewed.assign(
            running_value=groups.cumsum(), total_value=groups.transform("sum")
        ),
        "id",
    )
    assert (
        max(row["count"] for row in sums_df.groupBy(RANGE_ID_COLUMN).count().collect())
        < 400
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    df = to_spark(spark, skewed)
    lookup_df = to_spark(
        spark, {"group": ["hot", "hot", "a", "unused"], "fact": [1, 2, 3, 4]}
    )
    lookup = joins.LookupTable.of(lookup_df, ["group"])
    assert not lookup.is_small
    salted_df = lookup.join(df, how)
    expected_df = df.join(lookup_df, "group", how)
    assert sorted(salted_df.collect(), key=str) == sorted(
        expected_df.collect(), key=str
    )


def get_partition_sizes(df):
    return [
        row["count"]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def test_salted_join_spreads_duplicate_rows_of_hottest_key_with_many_hot_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_SHARES", 30)
    df = spark.range(4_000, numPartitions=40).selectExpr(
        "int(least(id div 25, 40)) AS key"
    )
    sizes = get_partition_sizes(
        joins.salted_join(
            df, spark.range(50).selectExpr("id AS key", "'x' AS fact"), ["key"]
        )
    )
    assert sum(sizes) == 4_000 and max(sizes) < 1_500


@pytest.mark.parametrize(("n_left", "n_right"), [(2_000, 2_000), (10, 400_000)])
def test_tiled_join_spreads_hot_key_across_partitions(spark, n_left, n_right):
    left = spark.range(-50, n_left).selectExpr(
        "nullif(least(id, 0), -7) AS key", "id AS a"
    )
    right = spark.range(-80, n_right).selectExpr(
        "nullif(least(id, 0), -7) AS key", "id AS b"
    )
    tiled_df = joins.tiled_join(left, right, ["key"])
    checksum_exprs = ("count(*)", "bit_xor(xxhash64(key, a, b))")
    assert (
        tiled_df.selectExpr(*checksum_exprs).first()
        == left.join(right, "key").selectExpr(*checksum_exprs).first()
    )
    assert max(get_partition_sizes(tiled_df)) <= n_left * n_right / 4


def test_few_rows_exceeding_byte_limit_are_not_broadcast(spark, monkeypatch):
    lookup_df = spark.range(3).withColumn("text", repeat(lit("x"), 10_000))
    assert joins.LookupTable.of(lookup_df, ["id"]).is_small
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    assert not joins.LookupTable.of(lookup_df, ["id"]).is_small


def test_partial_aggregation_is_correct_across_buffer_flushes_and_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(partials, "BUFFER_BYTES", 20)
    monkeypatch.setattr(partials, "FAN_IN", 8)

    def summarize(batch):
        return (
            ((row_id % 5,), np.array([1.0, row_id]))
            for row_id in batch["id"].to_pylist()
        )

    totals = partials.collect_arrays(
        partials.aggregate_partials(spark.range(500, numPartitions=20), summarize)
    )
    assert {key: list(total) for key, total in totals.items()} == {
        (k,): [100, sum(range(k, 500, 5))] for k in range(5)
    }


@pytest.mark.parametrize(("n_keys", "copies"), [(2, 3), (20, 1), (6, 4)])
def test_decision_callback_receives_final_totals_on_every_aggregation_path(
    spark, n_keys, copies
):
    def summarize(batches):
        return (
            ((row_id // (10 * copies),), np.ones(3))
            for batch in batches
            for row_id in batch["id"].to_pylist()
        )

    df = spark.range(10 * n_keys * copies, numPartitions=n_keys * copies)
    result = partials.collect_decisions(
        df, summarize, lambda key, total: [(key, total[:1] ** 2)], n_keys, copies
    )
    assert {key: list(value) for key, value in result.items()} == {
        (k,): [(10 * copies) ** 2] for k in range(n_keys)
    }


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(5), "things", limit=5)) == 5
    with pytest.raises(TooLargeError, match="more than 5 things"):
        collect_bounded(spark.range(6), "things", limit=5)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_iterative_state_survives_cache_clear(spark):
    with IterativeState(spark.range(10), checkpoint_every=3) as state:
        for _ in range(5):
            state.advance(state.current.selectExpr("id + 1 AS id"))
            state.current.count()
        spark.catalog.clearCache()
        assert sorted(row.id for row in state.current.collect()) == list(range(5, 15))


def test_encode_drains_buffer_in_small_batches():
    buffer = {(i,): np.full(1 << 17, float(i)) for i in range(40)}
    batches = partials._encode([buffer])
    first_batch = next(batches)
    assert first_batch.nbytes < 6 << 20 and len(buffer) == 40 - first_batch.num_rows
    decoded = {
        key: values[-1]
        for batch in (first_batch, *batches)
        for key, values in partials._decode(batch)
    }
    assert decoded == {(i,): i for i in range(40)}
