"""DuckDB reference queries for :mod:`linkcast.plans.capacity_reports`.

Covers the reports that need no model.
"""

from linkcast.plans.inputs_sql import DAILY_READINGS, LINK

OVERLOAD_EPISODES = f"""
WITH {DAILY_READINGS},
overloaded AS (
    SELECT *, (day - 1) IS DISTINCT FROM lag(day) OVER (PARTITION BY {LINK} ORDER BY day) AS opens
    FROM daily WHERE peak > threshold
)
SELECT {LINK}, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n_days, threshold,
       max(peak) AS worst_peak, first(day ORDER BY peak DESC, day) AS worst_day
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY {LINK} ORDER BY day) AS episode FROM overloaded)
GROUP BY {LINK}, threshold, episode
"""

CAPACITY_CHANGES = f"""
WITH {DAILY_READINGS}
SELECT {LINK}, day, lag(day) OVER by_day AS previous_day, lag(capacity) OVER by_day AS old_capacity,
       capacity AS new_capacity,
       CASE WHEN capacity > old_capacity THEN 'upgrade' ELSE 'downgrade' END AS kind,
       capacity < threshold AS below_threshold
FROM daily WHERE capacity IS NOT NULL
WINDOW by_day AS (PARTITION BY {LINK} ORDER BY day)
QUALIFY capacity <> old_capacity
"""

BUSIEST_LINKS = f"""
WITH {DAILY_READINGS},
links AS (
    SELECT {LINK}, count(*) FILTER (peak > threshold) AS days_over, max(peak) AS max_peak,
           threshold, max(peak) / threshold AS utilization
    FROM daily WHERE threshold > 0 GROUP BY {LINK}, threshold
)
SELECT phub, (row_number() OVER busiest_first)::INT AS place, * EXCLUDE (phub)
FROM links
WINDOW busiest_first AS (
    PARTITION BY phub ORDER BY days_over DESC, utilization DESC, cmts, macdomain)
QUALIFY place <= 5
"""

NETWORK_DAILY_LOAD = f"""
WITH {DAILY_READINGS}
SELECT direction,
       CASE grouping(phub, cmts) WHEN 0 THEN 'device' WHEN 1 THEN 'hub' ELSE 'network' END AS tier,
       phub, cmts, day, count(*) AS n_links, sum(peak) AS peak_sum,
       sum(threshold) AS threshold_sum, count(*) FILTER (peak > threshold) AS n_over
FROM directed_daily GROUP BY direction, day, ROLLUP (phub, cmts)
"""

DAYS_TO_CAPACITY = f"""
WITH {DAILY_READINGS},
lines AS (
    SELECT {LINK}, max(day) AS last_day, threshold,
           CASE WHEN min(peak) = max(peak) THEN 0 ELSE regr_slope(peak, x) END AS slope,
           CASE WHEN min(peak) = max(peak) THEN max(peak)
                ELSE regr_intercept(peak, x) END AS trend_value
    FROM (SELECT *, day - max(day) OVER (PARTITION BY {LINK}) AS x FROM daily)
    GROUP BY {LINK}, threshold HAVING count(*) >= 2
)
SELECT *, CASE WHEN trend_value > threshold THEN 0
               WHEN slope > 0.000001 THEN (threshold - trend_value) / slope END AS days_left
FROM lines
"""
