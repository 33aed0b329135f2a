"""DuckDB reference queries for :mod:`linkcast.plans.export_jobs`.

Covers the results that need no fitted model.
"""

from linkcast.plans.inputs_sql import DAILY_EXPORTS, LINK, RAMPS

AVERAGE_HISTORIES = f"""
WITH {DAILY_EXPORTS}
SELECT {LINK}, day, average AS actual, threshold FROM daily
"""

RAW_HISTORIES = f"""
WITH {DAILY_EXPORTS}
SELECT {LINK}, day, traffic AS actual, max(capacity) OVER (PARTITION BY {LINK}) AS threshold
FROM readings
"""

TREND_RAMPS = f"""
WITH {DAILY_EXPORTS}, {RAMPS}
SELECT * FROM ramps
"""

WRITTEN_OUTPUT_COUNTS = f"""
WITH {DAILY_EXPORTS}
SELECT {LINK}, count(*) AS history_rows, sum(peak) AS history_sum,
       (CASE WHEN count(*) >= 5 THEN 20 ELSE 0 END)::BIGINT AS forecast_rows,
       CASE WHEN count(*) >= 5 THEN max(day) + 20 END AS last_forecast_day,
       max(threshold) AS threshold
FROM daily GROUP BY {LINK}
"""
