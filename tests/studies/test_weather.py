import numpy as np
import pandas as pd
import pytest

from statloom.studies import weather
from statloom.studies.weather import sql
from statloom.studies.weather.data import STATION_DAY_KEY, MEASURES
from tests.support import plain_models as plain
from tests.support.tables import assert_same_rows, finite_or_nan, read_output

COLUMNS = list(MEASURES)


@pytest.fixture(scope="module")
def pairs(tables):
    measurements = tables.read("weather_days").drop(columns=[*STATION_DAY_KEY, "tmax"])
    return (
        tables.sql(sql.WEATHER_PAIRS)
        .merge(measurements)
        .sort_values(STATION_DAY_KEY, ignore_index=True)
    )


@pytest.fixture(scope="module")
def training(pairs):
    return pairs[pairs.split == "train"]


def forecast(train_df, df, n_components):
    return plain.predict_pcr(
        train_df[COLUMNS].to_numpy(),
        train_df.next_tmax,
        df[COLUMNS].to_numpy(),
        n_components,
    )


def errors(df, predicted):
    residuals = df.next_tmax - predicted
    return {
        "rmse": np.sqrt(np.mean(residuals**2)),
        "mae": residuals.abs().mean(),
        "r2": plain.r_squared(df.next_tmax, residuals),
    }


@pytest.fixture(scope="module")
def validation(training):
    rows = []
    for n_components in range(1, len(COLUMNS) + 1):
        blocks = training.groupby("block")
        residuals = pd.concat(
            holdout_df.next_tmax
            - forecast(training[training.block != block], holdout_df, n_components)
            for block, holdout_df in blocks
        )
        rows.append(
            {
                "n_components": n_components,
                "rmsep": np.sqrt(np.mean(residuals**2)),
                "std_error": residuals.sem(),
            }
        )
    cv_df = pd.DataFrame(rows)
    selected_index = (cv_df.rmsep - cv_df.std_error <= cv_df.rmsep.min()).idxmax()
    return cv_df.assign(
        is_best=cv_df.index == cv_df.rmsep.idxmin(),
        is_selected=cv_df.index == selected_index,
    )


def test_summary_files_round_trip(tables, tmp_path):
    result = tables.run(weather.weather_summary_report, out_dir=tmp_path)
    assert_same_rows(read_output(tmp_path, "summary"), result, "measure", 0)
    parts = (
        pd.read_csv(part, float_precision="round_trip")
        for part in (tmp_path / "summary_csv").glob("*.csv")
    )
    assert_same_rows(pd.concat(parts), result, "measure", 0)


def test_pca_is_fitted_on_training_period(tables, pairs, training):
    x = training[COLUMNS].to_numpy()
    variances, loadings = plain.components(x)
    spectrum = pd.DataFrame(
        {
            "component": range(1, 18),
            "eigenvalue": variances,
            "cumulative_share": variances.cumsum() / 17,
        }
    )
    assert_same_rows(
        tables.run(weather.weather_pca_spectrum),
        spectrum.assign(retained=variances > 1),
        "component",
    )

    scores = (
        (pairs[COLUMNS].to_numpy() - x.mean(axis=0)) / x.std(axis=0) @ loadings[:, :4]
    )
    expected_scores = pairs[[*STATION_DAY_KEY, "split"]].assign(
        **{f"pc{k + 1}": scores[:, k] for k in range(4)}
    )
    assert_same_rows(
        tables.run(weather.weather_pca_scores), expected_scores, STATION_DAY_KEY
    )

    correlations = np.corrcoef(x.T, scores[training.index].T)[:17, 17:]
    expected_loadings = pd.concat(
        pd.DataFrame(
            {
                "component": k + 1,
                "measure": COLUMNS,
                "loading": loadings[:, k],
                "correlation": correlations[:, k],
            }
        ).assign(
            position=lambda df: df.loading.abs().rank(ascending=False, method="first")
        )
        for k in range(4)
    )
    assert_same_rows(
        tables.run(weather.weather_pca_loadings),
        expected_loadings,
        ["component", "measure"],
    )


def test_parallel_analysis_keeps_only_the_leading_components(tables, training):
    result = tables.run(weather.weather_parallel_analysis, replicates=100).sort_values(
        "component"
    )
    np.testing.assert_allclose(
        result.observed, plain.components(training[COLUMNS].to_numpy())[0], atol=1e-9
    )
    assert result.null_mean.sum() == pytest.approx(17)
    assert result.significant[:2].all() and not result.significant[6:].any()


def test_component_cross_validation(tables, validation):
    assert_same_rows(
        tables.run(weather.weather_component_cv), validation, "n_components", 1e-8
    )


def test_study(tables, pairs, training, validation, tmp_path):
    test_df = pairs[pairs.split == "test"]
    models = {
        "ols": None,
        "pcr_3": 3,
        "pcr_4": 4,
        "pcr_5": 5,
        "pcr_cv": validation.n_components[validation.is_selected].item(),
    }
    expected = pd.DataFrame(
        {
            "model": model,
            "n_components": n_components,
            **errors(test_df, forecast(training, test_df, n_components)),
        }
        for model, n_components in models.items()
    )
    result = tables.run(weather.weather_forecast_study, out_dir=tmp_path, replicates=20)
    assert_same_rows(
        result,
        expected.assign(n_train=len(training), n_test=len(test_df)),
        "model",
        1e-8,
    )
    outcome_counts = read_output(tmp_path, "rows_left_out").set_index("outcome").n_rows
    assert outcome_counts["used"] == len(pairs) and outcome_counts.sum() == len(
        tables.read("weather_days")
    )


def test_errors_by_decile(tables, pairs, training):
    test_df = pairs[pairs.split == "test"].sort_values(
        ["next_tmax", "target_date", "station_id"]
    )
    expected = pd.DataFrame(
        {
            "model": model,
            "decile": decile,
            "n_pairs": len(decile_df),
            "mean_temp": decile_df.next_tmax.mean(),
        }
        | errors(decile_df, forecast(training, decile_df, n_components))
        for model, n_components in (("pcr_4", 4), ("ols", None))
        for decile, decile_df in enumerate(
            (test_df.loc[index] for index in np.array_split(test_df.index, 10)), 1
        )
    )
    assert_same_rows(
        tables.run(weather.weather_error_by_decile),
        expected.drop(columns="r2"),
        ["model", "decile"],
        1e-8,
    )


def test_station_models(tables, pairs):
    expected = []
    for station_id, station_df in pairs.groupby("station_id"):
        train_df = station_df[: 4 * len(station_df) // 5]
        test_df = station_df[4 * len(station_df) // 5 :]
        if len(train_df) >= 30:
            nonconstant = (
                train_df[COLUMNS].loc[:, train_df[COLUMNS].nunique() > 1].to_numpy()
            )
            counts = {
                "n_train": len(train_df),
                "n_test": len(test_df),
                "n_measures": nonconstant.shape[1],
            }
            variance_ratio = plain.components(nonconstant)[0][0] / nonconstant.shape[1]
            expected.append(
                {
                    "station_id": station_id,
                    "first_share": variance_ratio,
                    **counts,
                    **errors(test_df, forecast(train_df, test_df, 4)),
                }
            )
    assert_same_rows(
        tables.run(weather.weather_station_models),
        pd.DataFrame(expected),
        "station_id",
        1e-8,
    )


def test_block_resample_draws_consecutive_pairs_within_each_station(tables, pairs):
    result = tables.run(weather.weather_block_resample)
    assert len(result) == len(pairs)
    for station_id, station_df in pairs.groupby("station_id"):
        resampled_df = result[result.station_id == station_id].sort_values("position")
        source_indices = pd.Index(station_df.obs_date).get_indexer(
            resampled_df.source_date
        )
        assert (
            list(resampled_df.position) == list(range(1, len(station_df) + 1))
            and source_indices.min() >= 0
        )
        assert list(resampled_df.block_no) == list(np.ceil(resampled_df.position / 14))
        assert list(resampled_df.tmax) == list(station_df.tmax.iloc[source_indices])
        assert (
            np.diff(source_indices)[np.diff(resampled_df.block_no) == 0]
            % len(station_df)
            == 1
        ).all()
    assert (
        result[result.position % 14 == 1].source_date.nunique() > len(result) / 14 * 0.6
    )


def test_block_bootstrap_matches_reference_resampling(tables, training):
    rng = np.random.default_rng(0)
    series = [
        station_df[COLUMNS].to_numpy()
        for _, station_df in training.groupby("station_id")
    ]

    def resample(x):
        return x[
            (rng.integers(len(x), size=(len(x) // 14 + 1, 1)) + np.arange(14)).ravel()[
                : len(x)
            ]
            % len(x)
        ]

    samples = (np.vstack([resample(x) for x in series]) for _ in range(2_000))
    variance_ratios = [
        np.linalg.eigvalsh(np.corrcoef(x.T))[-1] / 17
        for x in samples
        if np.ptp(x, axis=0).all()
    ]
    (result,) = tables.run(weather.weather_pca_block_bootstrap).itertuples()
    assert (
        result.n_pairs == len(training)
        and abs(result.n_replicates - len(variance_ratios) / 2) < 60
    )
    assert result.observed_share == pytest.approx(
        plain.components(training[COLUMNS].to_numpy())[0][0] / 17
    )
    assert (
        np.quantile(variance_ratios, 0.005)
        < result.share_lower
        < np.quantile(variance_ratios, 0.06)
    )
    assert (
        np.quantile(variance_ratios, 0.94)
        < result.share_upper
        < np.quantile(variance_ratios, 0.995)
    )


def test_stream_forecasts_from_latest_report_per_station_day(
    tables, training, tmp_path
):
    reports = tables.read("weather_days")
    iso_dates = reports.obs_date.where(
        reports.obs_date.str.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", na=False)
    )
    dates = pd.to_datetime(iso_dates, format="%Y-%m-%d", errors="coerce")
    latest_df = reports.assign(
        obs_date=dates.dt.date, forecast_date=(dates + pd.Timedelta(days=1)).dt.date
    )[dates.notna()]
    latest_df = (
        latest_df.assign(**finite_or_nan(latest_df[COLUMNS]))
        .sort_values("row_id")
        .drop_duplicates(STATION_DAY_KEY, keep="last")
    )
    expected = latest_df[[*STATION_DAY_KEY, "row_id", "forecast_date"]].assign(
        forecast=forecast(training, latest_df, 4)
    )
    assert_same_rows(
        tables.run(weather.weather_stream_forecast, out_dir=tmp_path),
        expected,
        STATION_DAY_KEY,
        1e-8,
    )
    assert sorted(read_output(tmp_path, "quarantine").row_id) == sorted(
        reports.row_id[dates.isna()]
    )


def test_heat_warnings_use_only_earlier_months(tables, pairs, tmp_path):
    result = tables.run(weather.weather_heat_backtest, out_dir=tmp_path)
    thresholds = tables.sql(sql.WEATHER_HEAT_LIMITS)
    pairs_with_month = pairs.assign(
        month=pd.to_datetime(pairs.target_date).dt.to_period("M")
    )
    expected = []
    for month, month_df in pairs_with_month.merge(thresholds).groupby("month"):
        for model, n_components in (("pcr_4", 4), ("ols", len(COLUMNS))):
            predicted = forecast(
                pairs_with_month[pairs_with_month.month < month], month_df, n_components
            )
            expected.append(
                month_df[list(thresholds)].assign(model=model, forecast=predicted)
            )
    expected = pd.concat(expected, ignore_index=True).eval(
        "warned = forecast - heat_limit > 1e-9"
    )
    assert_same_rows(
        result, expected, ["model", "station_id", "target_date"], tolerance=1e-6
    )
    assert 0 < len(read_output(tmp_path, "warnings")) == expected.warned.sum()
    outcomes = expected.eval(
        "hits = hot & warned\nmisses = hot & ~warned\nfalse_alarms = ~hot & warned"
    )
    for name, group_cols in (
        ("skill", ["model"]),
        ("station_skill", ["model", "station_id"]),
    ):
        counts = (
            outcomes.groupby(group_cols)[["hits", "misses", "false_alarms"]]
            .sum()
            .reset_index()
        )
        assert_same_rows(read_output(tmp_path, name), counts, group_cols)
