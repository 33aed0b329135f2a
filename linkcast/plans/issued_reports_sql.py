"""DuckDB SQL equivalents of the reports in :mod:`linkcast.plans.issued_reports`."""

from linkcast.plans.inputs_sql import DAILY_READINGS, FOLDER_NAMES, LINK, SAVED_FILES

_SCORED = f"""{SAVED_FILES}, {DAILY_READINGS},
scored AS (
    SELECT folder, model, days_ahead, day, forecast, peak
    FROM (SELECT *, {FOLDER_NAMES},
                 (1 + (day - min(day) OVER (PARTITION BY folder)))::INT AS days_ahead
          FROM forecast_days)
    JOIN daily USING ({LINK}, day)
)"""

ISSUED_BREACHES = f"""
WITH {SAVED_FILES},
folders AS (SELECT folder FROM issued_forecasts UNION SELECT folder FROM saved_capacities)
SELECT folder, threshold, count(day) AS n_days, max(forecast) AS peak_forecast,
       CASE WHEN count(day) > 0 AND threshold IS NOT NULL
            THEN count(*) FILTER (forecast > threshold) END AS breach_days,
       breach_days > 0 AS will_breach, min(day) FILTER (forecast > threshold) AS first_breach_day
FROM folders LEFT JOIN thresholds USING (folder) LEFT JOIN forecast_days USING (folder)
GROUP BY folder, threshold
"""

FORECAST_ACCURACY = f"""
WITH {_SCORED}
SELECT model, days_ahead, count(*) AS n_scored, avg(forecast - peak) AS bias,
       avg(abs(forecast - peak)) AS mae, sqrt(avg(pow(forecast - peak, 2))) AS rmse
FROM scored GROUP BY model, days_ahead
"""

WARNING_OUTCOMES = f"""
WITH {_SCORED}
SELECT folder, threshold, count(*) AS n_days, min(day) FILTER (forecast > threshold) AS warned_day,
       min(day) FILTER (peak > threshold) AS breach_day,
       CASE WHEN warned_day IS NULL THEN if(breach_day IS NULL, 'quiet', 'miss')
            ELSE if(breach_day IS NULL, 'false_alarm', 'hit') END AS outcome
FROM scored JOIN thresholds USING (folder) WHERE threshold IS NOT NULL
GROUP BY folder, threshold
"""

SAVED_CHART = f"""
WITH {SAVED_FILES}
SELECT folder, day, actual, forecast, threshold
FROM history_days FULL JOIN forecast_days USING (folder, day) LEFT JOIN thresholds USING (folder)
"""
