"""Study jobs tested on small tables with hand-calculated expected results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pytest

from statloom.studies import churn, life, overview, purchase, weather
from statloom.studies.weather.data import MEASURES

NAN, INF = math.nan, math.inf
MARCH_1 = datetime(2024, 3, 1, 23, 59)
MARCH_2 = datetime(2024, 3, 2)
# Only the columns relevant to the tests are populated; all others are null.
ROWS = {
    "telecom_customers": {
        "customer_id": ["a", "a", "b", "c", "d"],
        "churn": ["Yes", "Yes", "No", "No", "yes"],
        "partner": ["Yes", "Yes", "Yes", "No", None],
        "senior_citizen": [None, None, None, None, 9],
        "tenure": [12, 12, 13, 24, 73],
        "monthly_charges": [20.0, 20.0, 40.0, NAN, 100.0],
        "payment_method": [None, None, None, None, "Mailed check"],
        "streaming_tv": [None, None, "No", None, "Yes"],
    },
    "shop_sessions": {
        "session_id": [1, 2, 3, 4],
        "shop_id": [7, 7, 7, 8],
        "started_at": [MARCH_1, MARCH_1, None, MARCH_1],
        "logged_at": [MARCH_2] * 4,
        "revenue": [True, False, False, None],
        "page_values": [6.0, 0.0, NAN, -3.0],
        "exit_rates": [0.1, 0.2, INF, None],
        "product_related_duration": [10.0, 30.0, None, None],
        "special_day": [0.0, -0.0, 0.0, 0.0],
    },
    "health_indicators": {
        "row_id": [1, 2, 3, 4, 5],
        "country": ["A", "A", "B", "C", "b"],
        "gni_pc": [1.0, 1.0, 2.0, 4.0, 9.0],
        "alcohol_pc": [1.0, 3.0, 2.0, NAN, 9.0],
    },
    "life_expectancy": {
        "row_id": [10, 11, 12, 13],
        "country": ["A", "A", "B", "C"],
        "life_exp": [60, INF, 70, 70],
    },
    "weather_days": {
        **dict.fromkeys(MEASURES, [1.0] * 6),
        "row_id": [1, 2, 3, 4, 5, 6],
        "station_id": [1, 1, 1, 1, 1, 2],
        "obs_date": [
            "2020-12-30",
            "2020-12-31",
            "2020-12-31",
            "2021-02-30",
            "2021-03-01",
            "2020-12-30",
        ],
        "tmax": [5.0, 6.0, 7.0, 8.0, 9.0, 1.0],
    },
}


@pytest.fixture(scope="module")
def run(tables, tmp_path_factory):
    def replace_with(columns):
        return lambda source: pa.Table.from_pylist(
            pa.table(columns).to_pylist(), source.schema
        )

    inputs = tables.changed(
        tmp_path_factory.mktemp("worked"),
        **{name: replace_with(ROWS[name]) for name in ROWS}
    )

    def collect_by_key(job, n_keys=1):
        rows = job(tables.spark, str(inputs.folder)).collect()
        return {row[0] if n_keys == 1 else row[:n_keys]: row[n_keys:] for row in rows}

    return collect_by_key


def test_churn_features(run):
    assert run(churn.churn_features) == {
        "a": ("Yes", "Yes", None, None, None, None, "New", "Low", None, None, None),
        "b": ("No", "Yes", None, None, None, None, "Early", "Low", None, None, None),
        "c": ("No", "No", None, None, None, None, "Early", None, None, None, None),
        "d": (
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            "Very High",
            "Mailed",
            "Yes",
            None,
        ),
    }


def test_level_frequencies(run):
    result = run(churn.churn_level_frequencies, 2)
    assert len(result) == 9
    assert result["partner", "Yes"] == (2, 2 / 3, 1) and result["churn", "yes"] == (
        1,
        1 / 4,
        0,
    )
    assert result["senior_citizen", "9"] == (1, 1, 3)


def test_feature_ablation(run):
    # The prior odds of 1/2 are multiplied by 4/3 with a partner and 2/3 without, by 8/3 if new and 4/9 if early.
    def log_loss(odds_a, odds_b, odds_c):
        return (math.log1p(1 / odds_a) + math.log1p(odds_b) + math.log1p(odds_c)) / 3

    result = run(churn.churn_feature_ablation)
    assert result["none"] == pytest.approx((3, 1, log_loss(16 / 9, 8 / 27, 4 / 27)))
    assert result["tenure_bin"] == pytest.approx(
        (3, 0.75, log_loss(2 / 3, 2 / 3, 1 / 3))
    )


def test_label_join(run):
    fanout = {
        (row, label): ("A", value, 27, 4)
        for row in (1, 2)
        for label, value in ((10, 60), (11, None))
    }
    assert run(life.life_label_join, 2) == fanout | {
        (3, 12): ("B", 70, 27, 1),
        (4, 13): ("C", 70, 28, 1),
    }


def test_collinear_features(run):
    collinear = (4, pytest.approx(20 / math.sqrt(6 * 100)), True)
    assert run(life.life_collinear_features, 2) == {
        ("gni_pc", "gni_pc"): (6, pytest.approx(1), False),
        ("gni_pc", "life_exp"): collinear,
        ("life_exp", "gni_pc"): collinear,
        ("life_exp", "life_exp"): (4, pytest.approx(1), False),
    }


def test_stream_profile(run):
    assert run(purchase.session_stream_profile, 2) == {
        (7, date(2024, 3, 1)): (2, 2, 1, 0.5, 0.5, pytest.approx(0.15)),
        (7, date(2024, 3, 2)): (1, 1, 0, 0, None, None),
        (8, date(2024, 3, 1)): (1, 0, 0, None, 0, None),
    }


def test_shop_summary(run):
    assert run(purchase.shop_purchase_summary) == {
        7: (3, 3, 1, 1 / 3, 2, "33.3%", pytest.approx(0.15), 20),
        8: (1, 0, 0, None, None, None, None, None),
    }


def test_weather_pairs(run):
    assert run(weather.weather_pairs, 2) == {
        (1, date(2020, 12, 30)): (1, 5, date(2020, 12, 31), 7, "train", 1),
        (1, date(2020, 12, 31)): (3, 7, date(2021, 3, 1), 9, "test", None),
    }


def test_table_profile(run):
    stats = {
        column: row
        for (table, column), row in run(overview.table_profile, 2).items()
        if table == "shop_sessions"
    }
    assert stats["product_related_duration"] == ("numeric", 4, 2, 2, 14)
    assert stats["exit_rates"] == ("numeric", 4, 1, 3, 15) and stats["page_values"] == (
        "numeric",
        4,
        1,
        3,
        16,
    )
    assert stats["revenue"] == ("boolean", 4, 1, 2, 17) and stats["special_day"] == (
        "numeric",
        4,
        0,
        1,
        22,
    )
