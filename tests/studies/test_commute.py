import numpy as np
import pytest

from statloom.studies import commute
from statloom.studies.commute import sql
from statloom.studies.commute.data import FEATURES, TIME_COLUMNS
from tests.support import plain_models as plain
from tests.support.plain_trees import parse_stored_trees, predict_tree
from tests.support.tables import read_output

COLUMNS = list(FEATURES)
N_TREES = 25


def load_complete_trips(tables):
    return tables.sql(sql.COMMUTE_CLEAN).dropna(subset=COLUMNS).set_index("trip_id")


def car_vote_share(out_dir, trips):
    return np.mean(
        [
            predict_tree(tree, trips)
            for tree in parse_stored_trees(read_output(out_dir, "trees"))
        ],
        axis=0,
    )


def test_cleaning_reports_invalid_times(tables, tmp_path):
    cleaned_df = tables.run(commute.commute_clean, out_dir=tmp_path)
    raw_df = tables.read("commute_trips")
    report = read_output(tmp_path, "unreadable_times").set_index("column_name")
    assert report.n_unreadable.to_dict() == {
        name: raw_df[name].count() - cleaned_df[name].count() for name in TIME_COLUMNS
    }


def test_forest_out_of_bag_votes(larger_tables, tmp_path):
    trips = load_complete_trips(larger_tables)
    votes = larger_tables.run(commute.commute_forest_votes, out_dir=tmp_path).set_index(
        "trip_id"
    )
    assert sorted(votes.index) == sorted(trips.index)
    labeled_df = votes.dropna(subset="travel_mode")
    unlabeled_df = votes[votes.travel_mode.isna()]
    assert set(unlabeled_df.n_votes) == {500} and 180 < labeled_df.n_votes.mean() < 188
    np.testing.assert_allclose(
        unlabeled_df.p_car, car_vote_share(tmp_path, trips.loc[unlabeled_df.index])
    )
    accuracy = (labeled_df.predicted == labeled_df.travel_mode).mean()
    assert accuracy > labeled_df.travel_mode.mean() - 0.02
    best_feature_auc = plain.auc(
        labeled_df.travel_mode, trips.time_ratio[labeled_df.index]
    )
    assert plain.auc(labeled_df.travel_mode, labeled_df.p_car) > best_feature_auc - 0.08
    assert read_output(tmp_path, "out_of_bag").error[0] == pytest.approx(1 - accuracy)


def test_importance_ranks_a_time_feature_first(larger_tables):
    ranked = larger_tables.run(
        commute.commute_forest_importance, n_trees=N_TREES
    ).set_index("feature")
    assert sorted(ranked.index) == sorted(COLUMNS)
    for metric_col, rank_col in (
        ("mean_decrease_gini", "gini_place"),
        ("mean_decrease_accuracy", "accuracy_place"),
    ):
        assert ranked[metric_col].idxmax() in TIME_COLUMNS
        assert list(ranked.sort_values(metric_col, ascending=False)[rank_col]) == list(
            range(1, 14)
        )


def test_shapley_values_sum_to_prediction_minus_baseline(tables, tmp_path):
    unlabeled_df = load_complete_trips(tables).query("travel_mode.isna()").sort_index()
    result = tables.run(commute.commute_shapley, out_dir=tmp_path, n_trees=N_TREES)
    np.testing.assert_array_equal(
        result.pivot(index="trip_id", columns="feature", values="feature_value")[
            COLUMNS
        ],
        unlabeled_df[COLUMNS],
    )
    totals = result.groupby("trip_id").agg(
        {"shapley": "sum", "p_car": "max", "baseline": "max"}
    )
    np.testing.assert_allclose(totals.p_car, car_vote_share(tmp_path, unlabeled_df))
    np.testing.assert_allclose(
        totals.shapley, totals.p_car - totals.baseline, atol=1e-9
    )
    assert ((result.direction == "Positive") == (result.shapley > 0)).all()


def test_fits_sparse_surrogate_for_each_unlabeled_trip(tables):
    result = tables.run(commute.commute_local_surrogate, n_trees=N_TREES)
    assert len(result) == 13 * load_complete_trips(tables).travel_mode.isna().sum() > 0
    for _, fit in result.groupby("trip_id"):
        assert 0 < np.count_nonzero(fit.coefficient) <= 5 and 0 < fit.r2.iloc[0] < 1
        np.testing.assert_allclose(fit.local_p_car, fit.intercept + fit.effect.sum())


def test_study_explains_first_correct_and_first_incorrect_prediction(tables, tmp_path):
    result = tables.run(commute.commute_forest_study, out_dir=tmp_path, n_trees=N_TREES)
    cases = result.drop_duplicates("case_no").sort_values("case_no")
    assert (
        len(result) == 130
        and list(cases.case_no) == list(range(1, 11))
        and cases.trip_id.is_monotonic_increasing
    )
    outcome = (cases.predicted == cases.travel_mode).map(
        {True: "correct", False: "wrong"}
    )
    assert cases.picked.dropna().to_dict() == outcome.drop_duplicates().to_dict()
    assert (
        result[result.picked.isna()][["shapley", "baseline", "effect"]]
        .isna()
        .all(axis=None)
    )
    for _, case in result.groupby("picked"):
        np.testing.assert_allclose(
            case.p_car - case.baseline, case.shapley.sum(), atol=1e-9
        )
        assert case.effect.notna().all() and np.count_nonzero(case.effect) <= 5
    n_train = (
        read_output(tmp_path, "out_of_bag")[["tp", "fp", "fn", "tn"]].to_numpy().sum()
    )
    assert n_train == load_complete_trips(tables).travel_mode.count() - 10
