"""Per-series ARIMA(1,0,1) models: ``y[t] = intercept + ar*y[t-1] + ma*e[t-1] + e[t]``.

A model is a row with ``intercept``, ``ar``, ``ma``, ``last_value``, ``last_residual`` and
``last_day``. Fitting runs in NumPy on batches of series. Everything derived from a model is a
native column expression, so forecasting from a stored model table needs no Python UDF.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    datediff,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from linkcast.functions import arrays
from linkcast.kernels import arma, stretches
from linkcast.operators import series
from linkcast.operators.skew import range_partition_and_sort
from linkcast.workspace import materialize

DEFAULT_HORIZON = 20
MIN_OBSERVATIONS = arma.MIN_OBSERVATIONS
COEFFICIENTS = ("intercept", "ar", "ma")
MODEL_COLUMNS = arma.Model._fields


def fit(packed: DataFrame, n_train: Column | None = None) -> DataFrame:
    """Fit a model to the first ``n_train`` values of each packed series (all values by default).

    Adds the model columns, ``n_obs`` (the number of training values), ``css`` (their sum of
    squared residuals) and ``residuals``, which also covers any later values. A series that is too
    short keeps its row and gets a null model.
    """
    n_obs = series.length() if n_train is None else n_train.cast("int")
    fit_udf = arrow_udf(arma.fit_series, from_arrow_type(arma.FIT_TYPE))
    fitted = packed.withColumns(
        {
            "n_obs": n_obs.cast("bigint"),
            "last_day": get("days", n_obs - 1),
            "fit": fit_udf("values", n_obs),
        }
    )
    return fitted.select("*", "fit.*").drop("fit")


def fit_at_cutoffs(packed: DataFrame, every: int, horizon: int) -> DataFrame:
    """Fit one model per series and cutoff for rolling-origin evaluation.

    The cutoff ``n_train`` takes each multiple of ``every`` below the series length. ``outcomes``
    lists the ``step`` and ``value`` of the observations within ``horizon`` calendar days after the
    model's last day.
    """
    if every < MIN_OBSERVATIONS:
        raise ValueError(
            f"cut-offs must be at least {MIN_OBSERVATIONS} apart, not {every}"
        )
    n, n_train = series.length(), col("n_train")

    def build_outcome(day: Column, value: Column) -> Column:
        step = datediff(day, get("days", n_train - 1))
        return struct(step.alias("step"), value.alias("value"))

    cutoffs = when(n > every, sequence(lit(every), n - 1, lit(every)))
    holdout = (F.slice(name, n_train + 1, horizon) for name in ("days", "values"))
    origins = packed.withColumn("n_train", explode(cutoffs)).withColumn(
        "outcomes",
        F.filter(zip_with(*holdout, build_outcome), lambda x: x["step"] <= horizon),
    )
    return fit(series.take_first(origins, n_train))


def fit_readings(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Fit one model per series on all its ``traffic`` values, sorted by ``order_by``, then value.

    No task has to hold an entire series. Readings are range-partitioned evenly, and each task fits
    the series contained in its partition. Only series at a partition boundary are reduced to
    fixed-size summaries, which are then merged and solved. The result matches :func:`fit`, except
    that series that are too short are dropped.
    """
    columns = dict.fromkeys([*keys, *order_by, "day", "traffic"])
    partitioned = range_partition_and_sort(
        readings.select(*columns), [*keys, *order_by, "traffic"]
    )

    def build_schema(fields: list[pa.Field]) -> StructType:
        return StructType(
            [*readings.select(*keys).schema, *from_arrow_schema(pa.schema(fields))]
        )

    first_pass = materialize(
        partitioned.withColumn("place", monotonically_increasing_id())
        .select(*keys, "place", "day", col("traffic").alias("value"))
        .mapInArrow(
            partial(stretches.fit_or_summarize, keys=keys),
            build_schema(stretches.MODEL_OR_SUMMARY_FIELDS),
        )
    )
    merged = (
        first_pass.dropna(subset="place")
        .repartition(*keys)
        .sortWithinPartitions(*keys, "place")
        .mapInArrow(
            partial(stretches.fit_partition, keys=keys),
            build_schema(stretches.MODEL_FIELDS),
        )
    )
    return merged.union(first_pass.where(col("place").isNull()).select(*merged.columns))


def with_preset_model(
    packed: DataFrame, ar: float, ma: float, intercept: float | None = None
) -> DataFrame:
    """Add a model with the given coefficients. By default it reverts to the series mean."""
    constant = (
        (1 - ar) * arrays.mean("values") if intercept is None else lit(float(intercept))
    )
    models = packed.withColumns(
        {"intercept": constant, "ar": lit(float(ar)), "ma": lit(float(ma))}
    )
    ar_residuals = zip_with(
        arrays.between("values", 2, series.length()),
        arrays.between("values", 1, series.length() - 1),
        lambda value, previous: value - col("intercept") - ar * previous,
    )
    return models.withColumns(
        {
            "last_day": series.last_day(),
            "last_value": arrays.last_element("values"),
            "last_residual": aggregate(
                ar_residuals, lit(0.0), lambda acc, x: x - ma * acc
            ),
        }
    )


def is_fitted() -> Column:
    """Return whether a row from :func:`fit` has a model. As a filter, it runs before the fit."""
    return col("n_obs") >= MIN_OBSERVATIONS


def forecast_at(step: Column) -> Column:
    """Return the forecast ``step`` observations ahead, assuming future residuals are 0."""
    intercept, ar = col("intercept"), col("ar")
    one_step_forecast = (
        intercept + ar * col("last_value") + col("ma") * col("last_residual")
    )
    return F.pow(ar, step - 1) * one_step_forecast + intercept * _geometric_sum(
        ar, step - 1
    )


def forecast_stddev_at(step: Column) -> Column:
    """Return the standard deviation of a fitted model's error ``step`` observations ahead."""
    ar, ma = col("ar"), col("ma")
    variance = col("css") / (col("n_obs") - 1)
    return sqrt(variance * (1 + (ar + ma) ** 2 * _geometric_sum(ar * ar, step - 1)))


def forecast_values(horizon: Column | int) -> Column:
    """Return an array of the next ``horizon`` forecasts, or null if the row has no model."""
    return when(
        col("ar").isNotNull(), transform(series.horizon_steps(horizon), forecast_at)
    )


def forecast(models: DataFrame, horizon: Column | int = DEFAULT_HORIZON) -> DataFrame:
    """Return one row per model and ``step``, with the calendar ``day`` and its ``forecast``."""
    exploded = series.explode_future_days(models, "last_day", horizon)
    return exploded.withColumn("forecast", forecast_at(col("step")))


def _geometric_sum(ratio: Column, n_terms: Column) -> Column:
    return when(ratio == 1, n_terms).otherwise(
        (1 - F.pow(ratio, n_terms)) / (1 - ratio)
    )
