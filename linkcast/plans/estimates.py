"""Approximate planning metrics from mergeable sketches, whose size doesn't grow with the group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from linkcast.links import DIRECTED_LINK_KEYS, DOWNSTREAM, LINK
from linkcast.operators.rollup import (
    exceeds_own_capacity,
    usable_readings,
    with_threshold,
)
from linkcast.plans.inputs import directed_daily
from linkcast.sources.tables import read_readings

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_LOG2_REGISTERS = 14


def approx_monthly_percentiles(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Estimate each link's monthly median and 95th-percentile traffic, which are robust to spikes.

    One row per link and month. Both estimates are traffic values that the link reported.
    """
    readings = usable_readings(read_readings(spark, data_dir, direction))
    return readings.groupBy(*LINK, _month()).agg(
        count("*").alias("n_readings"), *_percentiles(col("traffic"), 50, 95)
    )


def approx_utilization_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of utilization (peak / threshold) across the network's links.

    One row per direction and day. Links without a positive threshold are excluded.
    """
    daily_df = with_threshold(directed_daily(spark, data_dir), DIRECTED_LINK_KEYS)
    utilization = col("peak") / col("threshold")
    return (
        daily_df.filter(col("threshold") > 0)
        .groupBy("direction", "day")
        .agg(count("*").alias("n_links"), *_percentiles(utilization, 50, 90, 99))
    )


def approx_reporting_links(
    spark: SparkSession, data_dir: str, direction: str = DOWNSTREAM
) -> DataFrame:
    """Estimate how many distinct links reported, and how many exceeded their capacity.

    One row per business unit and month. A link is counted in every unit it reported under.
    """

    def approx_count_distinct(column: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(column, _LOG2_REGISTERS))

    readings = usable_readings(read_readings(spark, data_dir, direction))
    link_hash = xxhash64(*LINK)
    return readings.groupBy("cbu", _month()).agg(
        count("*").alias("n_readings"),
        approx_count_distinct(link_hash).alias("n_links"),
        approx_count_distinct(when(exceeds_own_capacity(), link_hash)).alias(
            "n_links_over"
        ),
    )


def _month() -> Column:
    return trunc("day", "month").alias("month")


def _percentiles(value: Column, *percents: int) -> list[Column]:
    quantiles = [percent / 100 for percent in percents]
    estimates = percentile_approx(value, quantiles, _QUANTILE_ACCURACY)
    return [
        estimates[index].alias(f"p{percent}") for index, percent in enumerate(percents)
    ]
