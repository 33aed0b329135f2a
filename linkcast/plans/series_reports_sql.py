"""DuckDB SQL equivalents of the queries in :mod:`linkcast.plans.series_reports`."""

from linkcast.plans.inputs_sql import DAILY_READINGS, LINK, RAMPS

DAILY_ROLLUP = f"""
WITH {DAILY_READINGS}
SELECT * EXCLUDE (threshold) FROM directed_daily
"""

CORE_LINK_SERIES = f"""
WITH {DAILY_READINGS}
SELECT row_number() OVER (ORDER BY ts, traffic) AS pos, ts, day, traffic
FROM readings WHERE phub = 'HCORE' AND cmts = 'ct-core' AND macdomain = 'MAC 1'
"""

CAPACITY_THRESHOLDS = f"""
WITH {DAILY_READINGS}
SELECT direction, {LINK}, max(capacity) AS threshold,
       last(capacity ORDER BY ts, capacity) FILTER (capacity IS NOT NULL) AS latest_capacity,
       max(day) AS last_day
FROM directed_readings GROUP BY direction, {LINK}
"""

SERIES_EXTREMA = f"""
WITH {DAILY_READINGS}, {RAMPS}
SELECT {LINK}, n_days, min_peak, min_day, max_peak, max_day,
       (max_day - min_day)::INT AS days_apart, ramp_days
FROM extremes
"""

SERIES_VECTORS = f"""
WITH {DAILY_READINGS}
SELECT {LINK}, count(*) AS n_days, list(day ORDER BY day) AS days,
       list(average ORDER BY day) AS averages
FROM daily GROUP BY {LINK}
"""

SERIES_GAPS = f"""
WITH {DAILY_READINGS}
SELECT {LINK}, day + 1 AS gap_start, next_day - 1 AS gap_end,
       (next_day - day - 1)::INT AS missing_days
FROM (SELECT *, lead(day) OVER (PARTITION BY {LINK} ORDER BY day) AS next_day FROM daily)
WHERE next_day > day + 1
"""

FILLED_HISTORIES = f"""
WITH {DAILY_READINGS},
calendar AS (
    SELECT {LINK}, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY {LINK}
),
bracketed AS (
    SELECT calendar.*, peak,
           last_value(if(peak IS NULL, NULL, day) IGNORE NULLS) OVER earlier AS day_before,
           last_value(if(peak IS NULL, NULL, day) IGNORE NULLS) OVER later AS day_after,
           last_value(peak IGNORE NULLS) OVER earlier AS peak_before,
           last_value(peak IGNORE NULLS) OVER later AS peak_after
    FROM calendar LEFT JOIN daily USING ({LINK}, day)
    WINDOW earlier AS (PARTITION BY {LINK} ORDER BY day),
           later AS (PARTITION BY {LINK} ORDER BY day DESC)
)
SELECT {LINK}, day,
       coalesce(peak, (peak_before * (day_after - day) + peak_after * (day - day_before))
                      / (day_after - day_before)) AS value,
       greatest(day_after - day_before - 1, 0)::INT AS gap_days
FROM bracketed
"""

SERIES_READINESS = f"""
WITH {DAILY_READINGS},
delivered AS (
    SELECT {LINK}, count(*) AS n_rows FROM downstream_readings
    WHERE phub IS NOT NULL AND cmts IS NOT NULL AND macdomain IS NOT NULL GROUP BY {LINK}
)
SELECT {LINK}, n_rows, coalesce(sum(n_readings), 0)::BIGINT AS n_usable, count(day) AS n_days,
       max(day) AS last_day, ((SELECT max(day) FROM daily) - max(day))::INT AS days_behind,
       min(peak) = max(peak) AS is_constant, count(capacity) > 0 AS has_threshold,
       count(day) >= 5 AS arima_ready, count(day) >= 9 AS lstm_ready
FROM delivered LEFT JOIN daily USING ({LINK}) GROUP BY {LINK}, n_rows
"""

SERIES_AUTOCORRELATION = f"""
WITH {DAILY_READINGS},
deviations AS (
    SELECT {LINK}, row_number() OVER (PARTITION BY {LINK} ORDER BY day) AS t,
           peak - avg(peak) OVER (PARTITION BY {LINK}) AS d
    FROM daily
),
variations AS (
    SELECT {LINK}, CASE WHEN min(d) < max(d) THEN sum(d * d) END AS variation
    FROM deviations GROUP BY {LINK}
),
shifted AS (SELECT {LINK}, t, d AS earlier, unnest(generate_series(1, 14)) AS lag FROM deviations)
SELECT {LINK}, lag::INT AS lag, count(*) AS n_pairs, sum(d * earlier) / variation AS acf
FROM (SELECT * REPLACE (t + lag AS t) FROM shifted)
JOIN deviations USING ({LINK}, t) JOIN variations USING ({LINK})
GROUP BY {LINK}, lag, variation
"""

RAMP_DEVIATION = f"""
WITH {DAILY_READINGS}, {RAMPS}
SELECT {LINK}, max(step) AS ramp_days, max(day) AS ramp_end, max(ramp) AS ramp_max,
       count(peak) AS matched_days, avg(abs(ramp - peak)) AS mean_abs_error
FROM ramps LEFT JOIN daily USING ({LINK}, day) GROUP BY {LINK}
"""

LAG_FEATURES = f"""
WITH {DAILY_READINGS},
split AS (
    SELECT *, CASE WHEN row_number() OVER (PARTITION BY {LINK} ORDER BY day)
                        <= floor(0.67 * count(*) OVER (PARTITION BY {LINK}))
                   THEN 'train' ELSE 'backtest' END AS segment
    FROM daily
),
scaled AS (
    SELECT *, min(peak) FILTER (segment = 'train') OVER (PARTITION BY {LINK}) AS y_min,
           max(peak) FILTER (segment = 'train') OVER (PARTITION BY {LINK}) AS y_max,
           (peak - y_min) / coalesce(nullif(y_max - y_min, 0), 1) AS label
    FROM split
)
SELECT {LINK}, day, segment,
       list(label) OVER (PARTITION BY {LINK}, segment ORDER BY day
                         ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS features,
       label, y_min, y_max
FROM scaled QUALIFY len(features) = 7
"""
