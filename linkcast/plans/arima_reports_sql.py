"""DuckDB reference query for the preset forecast in :mod:`linkcast.plans.arima_reports`.

This is the only ARIMA report that needs no fitted model.
"""

from linkcast.plans.inputs_sql import DAILY_READINGS, LINK

PRESET_FORECAST = f"""
WITH RECURSIVE {DAILY_READINGS},
surprises AS (
    SELECT *, 0.4 * avg(peak) OVER (PARTITION BY {LINK}) AS intercept,
           peak - intercept - 0.6 * lag(peak) OVER (PARTITION BY {LINK} ORDER BY day) AS surprise,
           row_number() OVER (PARTITION BY {LINK} ORDER BY day DESC) - 1 AS age
    FROM daily
),
steps AS (
    SELECT {LINK}, 1 AS step, max(day) + 1 AS day, intercept,
           intercept + 0.6 * arg_max(peak, day)
               + 0.3 * coalesce(sum(surprise * pow(-0.3, age)), 0) AS forecast
    FROM surprises GROUP BY {LINK}, intercept
    UNION ALL
    SELECT {LINK}, step + 1, day + 1, intercept, intercept + 0.6 * forecast
    FROM steps WHERE step < 20
)
SELECT * FROM steps
"""
