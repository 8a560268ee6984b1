"""Shapley jobs produce one row per case and feature, so their results must never be collected for a broadcast."""

from statloom.studies import commute


def test_trips_join_shapley_values_without_broadcast(spark, tables):
    shapley_df = commute.commute_shapley(
        spark, str(tables.folder), n_trees=2, max_depth=2
    )
    assert shapley_df.collect()
    assert "Broadcast" not in shapley_df._jdf.queryExecution().executedPlan().toString()
