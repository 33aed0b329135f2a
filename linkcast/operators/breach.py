"""Detect capacity breaches in forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, date_add

from linkcast.functions.arrays import first_position_above
from linkcast.operators import arima, series

BREACH_COLUMNS = (
    "threshold",
    "last_day",
    "peak_forecast",
    "will_breach",
    "first_breach_day",
)


def assess_breach(df: DataFrame) -> DataFrame:
    """Determine whether and when the daily ``forecasts`` after ``last_day`` exceed ``threshold``.

    Adds ``peak_forecast``, ``will_breach`` and ``first_breach_day``. A forecast equal to the
    threshold is not a breach. Outputs that depend on a missing forecast or threshold are null.
    """
    peak = array_max("forecasts")
    threshold = col("threshold")
    return df.withColumns(
        {
            "peak_forecast": peak,
            "will_breach": peak > threshold,
            "first_breach_day": date_add(
                "last_day", first_position_above("forecasts", threshold)
            ),
        }
    )


def assess_breach_with_arima(packed: DataFrame, horizon: int) -> DataFrame:
    """Fit and forecast each packed series, then run :func:`assess_breach` on its ``threshold``."""
    return assess_breach(
        arima.fit(packed).withColumn("forecasts", arima.forecast_values(horizon))
    )


def arima_warnings(daily: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return one warning row per series, based on an ARIMA forecast of its daily peaks."""
    assessed = assess_breach_with_arima(series.pack_peaks(daily, keys), horizon)
    return assessed.select(*keys, *BREACH_COLUMNS, *arima.COEFFICIENTS)
