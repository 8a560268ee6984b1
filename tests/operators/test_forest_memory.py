"""Tests for per-task memory usage during random forest training."""

from pyspark.sql.functions import col

from statloom.operators.trees import bagging
from statloom.operators.trees.forest import Forest


def test_task_emits_one_histogram_per_tree(spark, monkeypatch):
    keys = []
    original_collect = bagging.collect_decisions

    def spy_collect_decisions(blocks, summarize, *args, **kwargs):
        keys.extend(key for key, _ in summarize(iter(blocks.toArrow().to_batches())))
        return original_collect(blocks, summarize, *args, **kwargs)

    monkeypatch.setattr(bagging, "collect_decisions", spy_collect_decisions)
    df = spark.range(80_000).selectExpr("id", "double(id % 9) AS a")
    Forest.fit(df, "id", ["a"], col("a") > 4, n_trees=6, max_depth=1)
    assert sorted(keys) == [(tree_id,) for tree_id in range(6)]
