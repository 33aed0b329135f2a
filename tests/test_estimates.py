"""Check that approximate aggregates stay within their error bounds and row counts are exact."""

import math

from linkcast.links import LINK
from linkcast.plans import estimates
from linkcast.plans.inputs_sql import DAILY_READINGS
from tests.support import column_values, groups

MONTHLY = f"WITH {DAILY_READINGS} SELECT *, date_trunc('month', day)::DATE AS month FROM readings"


def assert_near_rank(estimate, values, quantile, tolerance=0.002):
    min_rank = max(math.floor((quantile - tolerance) * len(values)), 1)
    max_rank = math.ceil((quantile + tolerance) * len(values))
    assert estimate in sorted(values)[min_rank - 1 : max_rank]


def pair_with_inputs(result_df, tables, sql, keys):
    inputs = tables.groups(sql, keys)
    outputs = groups(result_df, keys)
    assert outputs.keys() == inputs.keys()
    return [(row, inputs[key]) for key, (row,) in outputs.items()]


def test_monthly_percentiles(spark, tables):
    result_df = estimates.approx_monthly_percentiles(spark, tables.dir)
    for row, readings in pair_with_inputs(result_df, tables, MONTHLY, [*LINK, "month"]):
        assert row.n_readings == len(readings)
        assert_near_rank(row.p50, column_values(readings, "traffic"), 0.5)
        assert_near_rank(row.p95, column_values(readings, "traffic"), 0.95)


def test_utilization_quantiles(spark, tables):
    sql = f"""WITH {DAILY_READINGS}
        SELECT *, peak / threshold AS utilization FROM directed_daily WHERE threshold > 0"""
    result_df = estimates.approx_utilization_quantiles(spark, tables.dir)
    for row, links in pair_with_inputs(result_df, tables, sql, ["direction", "day"]):
        assert row.n_links == len(links)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_rank(estimate, column_values(links, "utilization"), quantile)


def test_reporting_links(spark, tables):
    result_df = estimates.approx_reporting_links(spark, tables.dir)
    for row, readings in pair_with_inputs(result_df, tables, MONTHLY, ["cbu", "month"]):
        breaches = [
            r for r in readings if r.capacity is not None and 0 < r.capacity < r.traffic
        ]
        assert row.n_readings == len(readings)
        for estimate, input_rows in (
            (row.n_links, readings),
            (row.n_links_over, breaches),
        ):
            exact_count = len({(r.phub, r.cmts, r.macdomain) for r in input_rows})
            assert abs(estimate - exact_count) <= 0.04 * exact_count
