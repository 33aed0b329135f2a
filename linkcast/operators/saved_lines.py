"""Parse lines from saved files into typed histories, forecasts and thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, max_by, split, when

from linkcast.functions.projection import pushdown_barrier
from linkcast.functions.text import finite_or_null, parse_date, parse_decimal
from linkcast.links import FOLDER_KEYS


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``date,number`` line into ``day`` and ``value``, replacing ``line``.

    Malformed rows are retained; filter them out with :func:`has_valid_date_and_value`.
    """
    first = get("fields", 0)
    second = get("fields", 1)
    parsed = pushdown_barrier(day=parse_date(first), value=parse_decimal(second))
    return _with_finite_value(
        _split_fields(lines).select(*lines.drop("line").columns, parsed)
    )


def parse_forecast_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like :func:`parse_history_lines`, inferring ``model`` from the field order.

    ARIMA runs write the number first, while LSTM runs write the date first.
    """
    first = get("fields", 0)
    second = get("fields", 1)
    is_date_first = first.contains("/")
    parsed = pushdown_barrier(
        model=when(is_date_first, "LSTM").otherwise("ARIMA"),
        day=parse_date(when(is_date_first, first).otherwise(second)),
        value=parse_decimal(when(is_date_first, second).otherwise(first)),
    )
    return _with_finite_value(
        _split_fields(lines).select(*lines.drop("line").columns, parsed)
    )


def has_valid_date_and_value() -> Column:
    """Return whether a parsed line has a valid date and a finite value."""
    return col("day").isNotNull() & col("value").isNotNull()


def history_by_day(lines: DataFrame) -> DataFrame:
    """Return the maximum saved ``value`` for each folder and day."""
    valid_df = parse_history_lines(lines).filter(has_valid_date_and_value())
    return valid_df.groupBy("folder", "day").agg(F.max("value").alias("value"))


def last_forecast_per_day(
    parsed: DataFrame, keys: Sequence[str] = FOLDER_KEYS
) -> DataFrame:
    """Deduplicate by folder and day, keeping the ``forecast`` and ``model`` of the last line."""
    is_lstm = max_by(col("model") == "LSTM", "line_no")
    return parsed.groupBy(*keys, "day").agg(
        max_by("value", "line_no").alias("forecast"),
        when(is_lstm, "LSTM").otherwise("ARIMA").alias("model"),
    )


def saved_thresholds(lines: DataFrame, keys: Sequence[str] = FOLDER_KEYS) -> DataFrame:
    """Parse each folder's ``threshold`` from its file's first line; null if not a finite number."""
    threshold = finite_or_null(parse_decimal(col("line")))
    return lines.filter(col("line_no") == 1).select(*keys, threshold.alias("threshold"))


def _split_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", split("line", ",", 2))


def _with_finite_value(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("value", finite_or_null(col("value")))
