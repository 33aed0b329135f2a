"""Unit tests for the numerical model kernels, run without a Spark session."""

import subprocess
import sys
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from linkcast.kernels import arima_orders, arma, lag_moments, lstm
from linkcast.operators.model_search import ARIMA_ORDERS
from tests import brute_force

traffic = st.integers(-10_000, 300_000).map(lambda hundredths: hundredths / 100)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def simulate_arma(length, ar, ma, seed=0):
    shocks = np.random.default_rng(seed).normal(size=length + 10)
    values = [0.0] * 10
    for t in range(10, length + 10):
        ar_term = sum(coef * values[t - lag] for lag, coef in enumerate(ar, 1))
        ma_term = sum(coef * shocks[t - lag] for lag, coef in enumerate(ma, 1))
        values.append(ar_term + ma_term + shocks[t])
    return 100 + np.array(values[10:])


def fit_arma(*series):
    values = pa.array(series, pa.list_(pa.float64()))
    fits = arma.fit_series(values, values.value_lengths()).to_pylist()
    return [fit and SimpleNamespace(**fit) for fit in fits]


def fit_lstm(*series, **options):
    n_train = pa.array([len(values) * 2 // 3 for values in series])
    config_indices = pa.array([0] * len(series))
    configs = [lstm.LstmSettings(**options)]
    return lstm.fit_series(
        pa.array(series), n_train, config_indices, configs, 5
    ).to_pylist()


@deterministic_settings
@given(st.lists(traffic, min_size=5, max_size=40))
def test_arma_fit_minimizes_squared_error(values):
    brute_force.assert_least_squares(values, *fit_arma(values))


@pytest.mark.parametrize("position", [0, 1, 30, 59])
def test_arma_fit_handles_counter_overflow_at_any_position(position):
    values = simulate_arma(60, [], [0.5])
    values[position] = 2.0**40
    brute_force.assert_least_squares(values, *fit_arma(values))


def test_arma_fit_recovers_known_coefficients():
    (fit,) = fit_arma(simulate_arma(5000, [0.6], [0.3]))
    assert (fit.ar, fit.ma) == pytest.approx((0.6, 0.3), abs=0.05)


def test_constant_series_is_fitted_exactly():
    (fit,) = fit_arma([0.1] * 7)
    assert (fit.intercept, fit.ar, fit.ma, fit.css) == (0.1, 0, 0, 0)


def test_arma_fit_is_independent_of_other_series_in_batch():
    series = simulate_arma(90, [0.5], [])
    batch_fits = fit_arma(
        [1.0, 2.0],
        simulate_arma(200, [], []),
        None,
        series,
        simulate_arma(3000, [], []),
    )
    assert batch_fits[3] == fit_arma(series)[0]
    assert batch_fits[0] is None and batch_fits[2] is None


@deterministic_settings
@given(st.sets(st.integers(1, 2499), min_size=1, max_size=6))
@example({1, 2, 4, 2498, 2499})
def test_merged_chunk_moments_match_full_series_moments(split_points):
    def compute_moments(chunk):
        return lag_moments.compute_lag_moments(chunk, np.array(len(chunk)))

    values = np.random.default_rng(1).normal(size=2500).cumsum() + 1000
    merged = reduce(
        lag_moments.join, map(compute_moments, np.split(values, sorted(split_points)))
    )
    for actual, expected in zip(merged, compute_moments(values), strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-6)


@pytest.mark.parametrize("d", [0, 1])
def test_higher_orders_recover_known_coefficients(d):
    values = simulate_arma(4000, [0.5, -0.3], [0.4])
    order = (pa.array([term]) for term in (2, d, 1))
    fit = arima_orders.fit_series(
        pa.array([values.cumsum() if d else values]), *order, 1
    )[0]
    assert fit["ar"].as_py() + fit["ma"].as_py() == pytest.approx(
        [0.5, -0.3, 0.4], abs=0.06
    )


def test_tighter_tolerance_does_not_change_selected_order():
    rng = np.random.default_rng(6)
    time = np.arange(120)
    signals = 40 * np.sin(time * 2 * np.pi / 7), time / 2, np.zeros(120)
    series = [
        300 + signal + rng.normal(0, 15, 120) for signal in signals for _ in range(8)
    ]

    def score_orders(tolerance):
        for order in ARIMA_ORDERS:
            columns = (pa.array([term] * len(series)) for term in order)
            fits = arima_orders.fit_series(pa.array(series), *columns, 1, tolerance)
            assert all(fits.field("converged").to_pylist())
            yield fits.field("aicc").to_numpy()

    default_aicc, strict_aicc = (
        np.array(list(score_orders(arima_orders.TOLERANCE / factor)))
        for factor in (1, 1000)
    )
    assert default_aicc.argmin(axis=0).tolist() == strict_aicc.argmin(axis=0).tolist()
    assert default_aicc == pytest.approx(strict_aicc, abs=0.01)


def test_solver_batch_is_refilled_with_pending_series(monkeypatch):
    series = pa.array(list(np.random.default_rng(3).normal(300, 15, (2048, 30))))
    solve, batch_sizes = np.linalg.solve, []

    def fit(values):
        order = (pa.repeat(term, len(values)) for term in (1, 0, 1))
        return arima_orders.fit_series(values, *order, 1).field("aicc").to_numpy()

    expected = np.concatenate(
        [fit(series[start : start + 512]) for start in range(0, 2048, 512)]
    )
    monkeypatch.setattr(
        np.linalg, "solve", lambda a, b: batch_sizes.append(len(b)) or solve(a, b)
    )
    assert fit(series) == pytest.approx(expected, rel=1e-12)
    # The batch shrinks only at the end, when there are no pending series left to refill it.
    assert batch_sizes[0] == 512 and batch_sizes == sorted(batch_sizes, reverse=True)


@pytest.mark.parametrize("order", [(0, 1, 1), (7, 0, 2), (1, 0, 3)])
def test_arima_order_fit_is_independent_of_other_series_in_batch(order):
    series = pa.array(list(np.random.default_rng(4).normal(300, 15, (40, 60))))
    (single_fit,), (batch_fit,) = (
        arima_orders.fit_orders(values, [order], [5], 3)[0].as_py()
        for values in (series[:1], series)
    )
    assert single_fit == {
        name: pytest.approx(value) for name, value in batch_fit.items()
    }


def test_orders_are_fitted_only_when_series_meets_min_length():
    values = simulate_arma(40, [0.5], [0.4])
    orders = [(0, 0, 0), (2, 1, 1), (7, 0, 0)]
    series = pa.array([values[:7], None, values[:8], values[:4]])
    fits = arima_orders.fit_orders(series, orders, [5, 8, 27], 1).to_pylist()
    n_ar = [[fit and len(fit["ar"]) for fit in series_fits] for series_fits in fits]
    assert n_ar == [[0, None, None], [None] * 3, [0, 2, None], [None] * 3]


@pytest.mark.parametrize("look_back", [1, 3])
def test_lstm_gradient_matches_finite_differences(look_back):
    rng = np.random.default_rng(2)
    weights = rng.normal(size=len(lstm.initial_weights(lstm.LstmSettings(look_back))))
    features = rng.normal(size=look_back)
    output, backward = lstm.forward_pass(weights[:, None], features[:, None, None])

    def output_at(delta):
        return brute_force.lstm_output(weights + delta, features)

    gradient = [
        (output_at(step) - output_at(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert output.item() == pytest.approx(output_at(0))
    np.testing.assert_allclose(backward(np.ones((1, 1)))[:, 0], gradient, atol=1e-8)


def test_lstm_loss_decreases_with_more_epochs():
    wave = 0.5 + 0.5 * np.sin(np.arange(120) / 8)
    fits = [fit_lstm(wave, epochs=epochs)[0] for epochs in (1, 5, 20)]
    for metric in ("loss", "holdout_loss"):
        assert fits[0][metric] > fits[1][metric] > fits[2][metric]
        assert fits[2][metric] < 0.01


def test_lstm_fit_is_independent_of_other_series_in_batch():
    rng = np.random.default_rng(3)
    series = rng.random(37)
    batch_fits = fit_lstm(rng.random(120), series, rng.random(3), rng.random(9))
    assert batch_fits[1]["weights"] == pytest.approx(
        fit_lstm(series)[0]["weights"], abs=1e-12
    )
    assert batch_fits[2] is None


def test_lstm_settings_must_be_positive():
    with pytest.raises(ValueError):
        lstm.LstmSettings(epochs=0)


def test_pickled_kernels_run_without_importing_package(tmp_path):
    task = partial(
        arma.fit_series, pa.array([[1.0, 3.0, 2.0, 5.0, 4.0]]), pa.array([5])
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer)(); print('linkcast' in sys.modules)"
    command = [sys.executable, "-I", "-c", script]
    output = subprocess.check_output(
        command, input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert output.strip() == b"False"
