"""Test individual operators on synthetic series against hand-computed or held-out values."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, transform
from linkcast.functions.scaling import unscale
from linkcast.operators import (
    arima,
    breach,
    lstm,
    model_search,
    rollup,
    series,
    windows,
)
from linkcast.operators.shared_lstm import fit_shared
from linkcast.plans.arima_reports import arima_coefficients
from tests import brute_force
from tests.support import close, column_values, days_after, groups

DAY_ZERO = date(2023, 12, 31)
KEYS = ["name"]


@pytest.fixture
def packed(spark):
    def build_series_df(**values):
        rows = [
            (k, days_after(DAY_ZERO, len(v)), list(map(float, v)))
            for k, v in values.items()
        ]
        return spark.createDataFrame(
            rows, "name string, days array<date>, values array<double>"
        )

    return build_series_df


def test_future_days_cross_month_and_year_boundaries(spark):
    anchors = [
        date(2018, 2, 27),
        date(2024, 2, 27),
        date(2018, 11, 30),
        date(2018, 12, 30),
    ]
    df = spark.createDataFrame([(anchor,) for anchor in anchors], "anchor date")
    future_days = groups(
        series.explode_future_days(df, "anchor", 3), ["anchor"], ["step"]
    )
    assert {key: column_values(steps, "day") for key, steps in future_days.items()} == {
        (anchor,): days_after(anchor, 3) for anchor in anchors
    }


def test_slicing_keeps_days_and_values_aligned(packed):
    df = packed(long=range(1, 9), short=[1, 2])
    for sliced_df, expected_long, expected_short in (
        (series.trim_edges(df, 1, 3), [2, 3, 4, 5], []),
        (series.take_last(df, 3), [6, 7, 8], [1, 2]),
        (series.take_first(df, 3), [1, 2, 3], [1, 2]),
    ):
        rows = sliced_df.orderBy("name").collect()
        assert [row["values"] for row in rows] == [expected_long, expected_short]
        assert [[day.day for day in row.days] for row in rows] == [
            expected_long,
            expected_short,
        ]


def test_daily_peak_floor_can_be_disabled(spark):
    schema = "name string, day date, traffic double, capacity double"
    readings_df = spark.createDataFrame(
        [("a", DAY_ZERO, t, None) for t in (-5.0, -2.0)], schema
    )
    assert rollup.daily_rollup(readings_df, KEYS).first().peak == 0
    assert rollup.daily_rollup(readings_df, KEYS, floor=None).first().peak == -2


def test_preset_model_forecast_and_breach_match_hand_computed_values(packed):
    model_df = arima.with_preset_model(packed(a=[2, 4, 6]), ar=0.5, ma=0.5, intercept=1)
    df = model_df.withColumn("forecasts", arima.forecast_values(3))
    df = df.withColumn("threshold", explode(lit([4.0, 5.0])))
    breached, at_threshold = breach.assess_breach(df).orderBy("threshold").collect()
    assert (breached.last_residual, breached.forecasts) == (2, [5, 3.5, 2.75])
    assert (breached.will_breach, breached.first_breach_day) == (True, date(2024, 1, 4))
    assert (at_threshold.will_breach, at_threshold.first_breach_day) == (False, None)


def test_preset_random_walk_drifts_by_intercept(packed):
    model_df = arima.with_preset_model(packed(a=[7]), ar=1, ma=0, intercept=2)
    assert column_values(arima.forecast(model_df, 3).collect(), "forecast") == [
        9,
        11,
        13,
    ]


def test_arima_forecasts_only_series_with_enough_values(packed):
    values = [333, 444, 555, 66, 44, 33, 44, 55, 66, 66]
    models_df = arima.fit(packed(ten=values, two=[1, 2])).filter(arima.is_fitted())
    rows = arima.forecast(models_df, 2).collect()
    assert column_values(rows, "name") == ["ten", "ten"]
    brute_force.assert_least_squares(values, rows[0])
    assert column_values(rows, "forecast") == close(
        brute_force.arima_forecast(values, rows[0], 2)
    )


def test_forecast_requires_only_saved_model_table(spark, odd, tmp_path):
    arima_coefficients(spark, odd.dir, f"{tmp_path}/models")
    model_df = spark.read.parquet(f"{tmp_path}/models").filter(
        "macdomain = 'saturated'"
    )
    assert (
        column_values(arima.forecast(model_df, 3).collect(), "forecast") == [80.3] * 3
    )


def test_full_window_yields_expected_samples_per_segment(packed):
    windows_df = windows.from_series(packed(a=range(124)))
    samples_df = windows.lag_samples(
        windows_df, windows.train_and_backtest() | windows.replay_segment(100)
    )
    stats = (
        samples_df.groupBy("segment")
        .agg(count("*"), F.min("pos"), F.max("pos"))
        .collect()
    )
    assert sorted(stats) == [
        ("backtest", 38, 82, 119),
        ("replay", 98, 2, 99),
        ("train", 78, 2, 79),
    ]


def test_scaling_round_trips_with_trimming_and_truncation_disabled(packed):
    values = {"varied": [-2.5, 7.25, 3.0, 11.5], "constant": [4.5] * 4}
    settings = windows.WindowSettings(trim=(0, 0), truncate=False, scale_on="train")
    windows_df = windows.from_series(packed(**values), settings)
    for row in windows_df.withColumn("back", transform("scaled", unscale)).collect():
        assert row.back == close(values[row.name])
        assert row.scaled[:2] == ([0, 1] if row.name == "varied" else [0, 0])


def test_inference_with_stored_weights_matches_training_output(packed):
    windows_df = windows.from_series(packed(a=50 + 20 * np.sin(np.arange(60) / 3)))
    trained = lstm.fit(windows_df, 7, lstm.LstmSettings(look_back=3)).first()
    actual = lstm.predict(
        windows_df.withColumn("weights", lit(trained.weights)), 7, 3
    ).first()
    assert actual.predictions[:3] == [None] * 3
    assert actual.predictions + actual.forecasts == close(
        trained.predictions + trained.forecasts
    )


def held_out_error(forecasts_df, holdout):
    rows = forecasts_df.select("name", "forecasts").collect()
    return np.mean([brute_force.rms(row.forecasts - holdout[row.name]) for row in rows])


@pytest.fixture
def weekly_series(packed):
    """Return upward-trending series with weekly seasonality, and a 14-day holdout for each."""
    rng = np.random.default_rng(5)
    time = np.arange(134)
    seasonality = {f"s{n}": 60 * np.sin((time + n) * 2 * np.pi / 7) for n in range(8)}
    data = {
        k: 300 + time / 2 + v + rng.normal(0, 4, len(time))
        for k, v in seasonality.items()
    }
    return packed(**{k: v[:-14] for k, v in data.items()}), {
        k: v[-14:] for k, v in data.items()
    }


def test_selected_arima_order_outperforms_default_on_holdout(weekly_series):
    train_df, holdout = weekly_series
    default_df = arima.fit(train_df).withColumn("forecasts", arima.forecast_values(14))
    tuned_df = model_search.select_arima_order(train_df, KEYS, 14)
    assert held_out_error(tuned_df, holdout) < 0.3 * held_out_error(default_df, holdout)


def test_selected_lstm_settings_outperform_default_on_holdout(weekly_series):
    train_df, holdout = weekly_series
    windows_df = windows.from_series(train_df, windows.WindowSettings(trim=(0, 0)))
    tuned_df = model_search.select_lstm_settings(windows_df, KEYS, 14)
    assert held_out_error(tuned_df, holdout) < 0.5 * held_out_error(
        lstm.fit(windows_df, 14), holdout
    )


@pytest.mark.parametrize(
    "rule",
    [lambda x: x, lambda x: 1 - x, lambda x: 0.3, lambda x: 4 * x * (1 - x)],
    ids=["same", "opposite", "constant", "curve"],
)
def test_shared_lstm_learns_deterministic_function(spark, rule):
    inputs = np.linspace(0, 1, 50).tolist()
    schema = "features array<double>, label double"
    samples_df = spark.createDataFrame(
        [([x], rule(x)) for x in inputs], schema
    ).coalesce(1)
    weights = fit_shared(samples_df.checkpoint())
    assert (
        brute_force.rms(
            [brute_force.lstm_output(weights, [x]) - rule(x) for x in inputs]
        )
        < 1e-3
    )


def test_shared_lstm_raises_when_not_converged(spark):
    rows = [([x], float(x > 0.3)) for x in np.linspace(0, 1, 50).tolist()]
    samples_df = spark.createDataFrame(
        rows, "features array<double>, label double"
    ).coalesce(1)
    with pytest.raises(RuntimeError, match="not converged in 0 passes"):
        fit_shared(samples_df.checkpoint(), max_passes=0)
