"""Naive reference implementations of the models, independent of the library code."""

import math

import numpy as np


def residuals(values, model):
    errors = [0.0]
    for previous, value in zip(values, values[1:], strict=False):
        errors.append(
            value - model.intercept - model.ar * previous - model.ma * errors[-1]
        )
    return errors


def arima_forecast(values, model, horizon=20):
    series = [values[-1]]
    error = residuals(values, model)[-1]
    for _ in range(horizon):
        series.append(model.intercept + model.ar * series[-1] + model.ma * error)
        error = 0.0
    return series[1:]


def bands(values, model):
    """Return the 95% prediction interval (lower, upper) for each of the next 20 values."""
    sigma = rms(residuals(values, model)[1:])
    intervals = []
    for step, forecast in enumerate(arima_forecast(values, model)):
        variance_growth = sum(
            ((model.ar + model.ma) * model.ar**j) ** 2 for j in range(step)
        )
        margin = 1.96 * sigma * math.sqrt(1 + variance_growth)
        intervals.append((forecast - margin, forecast + margin))
    return intervals


def least_squared_error(values):
    """Grid search for the minimum residual sum of squares, with AR and MA in [-0.95, 0.95]."""
    y = np.array(values) - np.mean(values[1:])
    ma = np.linspace(-0.95, 0.95, 381)
    state, filtered = np.zeros((3, len(ma))), []
    for previous, value in zip(y, y[1:], strict=False):
        state = np.array([[value], [previous], [1.0]]) - ma * state
        filtered.append(state)
    target, lag, const = np.transpose(filtered, (1, 0, 2))
    target, lag = (
        z - const * (z * const).sum(0) / (const * const).sum(0) for z in (target, lag)
    )
    ar = np.clip(
        (target * lag).sum(0) / np.maximum((lag**2).sum(0), 1e-300), -0.95, 0.95
    )
    return ((target - ar * lag) ** 2).sum(0).min()


def assert_least_squares(values, model):
    assert abs(model.ar) <= 1 and abs(model.ma) <= 1
    sse = sum(error**2 for error in residuals(values, model))
    tolerance = 1e-11 * len(values) * np.var(values[1:]) + 1e-15
    assert sse <= 1.0001 * least_squared_error(values) + tolerance


def rms(errors):
    return (
        math.sqrt(sum(error**2 for error in errors) / len(errors))
        if len(errors)
        else None
    )


def expected_ramp(days, values):
    """Return the day of the minimum value and the points of the ramp that follows it."""
    low, high = min(values), max(values)
    start = days[values.index(low)]
    end = days[values.index(high)]
    months = end.month - start.month
    length = max(1, 30 - start.day + end.day + (30 * months if months >= 2 else 0))
    return start, [low + step * high / (length + 4) for step in range(length - 1)] + [
        high
    ]


def lstm_output(weights, features):
    units = (len(weights) - 1) // (3 * len(features) + 4)
    gates = np.reshape(weights[: -units - 1], (3, len(features) + 1, units))
    input_gate, candidate, output_gate = (
        np.append(features, 1.0) @ gate for gate in gates
    )
    hidden = np.tanh(np.tanh(candidate) / (1 + np.exp(-input_gate))) / (
        1 + np.exp(-output_gate)
    )
    return float(hidden @ weights[-units - 1 : -1] + weights[-1])


class Window:
    """LSTM input window: the last 120 values, truncated to integers and min-max scaled."""

    def __init__(self, days, values):
        self.days = days[-120:]
        self.values = [float(math.trunc(v)) for v in values[-120:]]
        self.n = len(self.values)
        self.n_train = self.n * 67 // 100
        self.low, self.high = min(self.values, default=0), max(self.values, default=0)
        self.spread = self.high - self.low or 1
        self.scaled = [(value - self.low) / self.spread for value in self.values]
        self.samples = {
            "train": range(1, self.n_train - 1),
            "backtest": range(self.n_train + 1, self.n - 1),
        }

    def predict(self, weights, index, look_back=1):
        return (
            lstm_output(weights, self.scaled[index - look_back : index]) * self.spread
            + self.low
        )

    def errors(self, weights, segment):
        return [
            self.predict(weights, i) - self.values[i] for i in self.samples[segment]
        ]

    def naive_errors(self, segment):
        return [self.values[i - 1] - self.values[i] for i in self.samples[segment]]

    def forecast(self, weights, horizon=100, look_back=1):
        series = list(self.scaled)
        for _ in range(horizon):
            series.append(lstm_output(weights, series[-look_back:]))
        return [value * self.spread + self.low for value in series[self.n :]]


def assert_networks_learned(models):
    """Assert that (window, weights) pairs at least halve the training error of predicting 0."""
    model_sse = baseline_sse = 0.0
    for window, weights in models:
        model_sse += sum(
            (error / window.spread) ** 2 for error in window.errors(weights, "train")
        )
        baseline_sse += sum(
            window.scaled[index] ** 2 for index in window.samples["train"]
        )
    assert model_sse <= 0.5 * baseline_sse


def assert_breach_verdict(row, forecast, threshold, last_day):
    breach_steps = [
        step
        for step, v in enumerate(forecast, 1)
        if threshold is not None and v > threshold
    ]
    assert (row.threshold, row.last_day) == (threshold, last_day)
    assert math.isclose(row.peak_forecast, max(forecast), rel_tol=1e-7, abs_tol=1e-7)
    assert row.will_breach == (None if threshold is None else bool(breach_steps))
    first_step = row.first_breach_day and (row.first_breach_day - last_day).days
    assert first_step == (breach_steps[0] if breach_steps else None)
