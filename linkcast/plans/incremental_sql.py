"""DuckDB reference queries for :mod:`linkcast.plans.incremental`.

Covers the results that need no fitted model.
"""

from linkcast.plans.inputs_sql import DAILY_READINGS, FOLDER_NAMES, LINK, SAVED_FILES

CURRENT_READINGS = f"""
WITH {DAILY_READINGS}
SELECT {LINK}, ts, traffic, capacity, received_at FROM readings
QUALIFY row_number() OVER (PARTITION BY {LINK}, ts
                           ORDER BY received_at DESC, traffic DESC, capacity DESC NULLS LAST) = 1
"""

MERGED_DAILY_ROLLUP = f"""
WITH {DAILY_READINGS}
SELECT {LINK}, day, count(*) AS n_readings, avg(traffic) AS average,
       greatest(max(traffic), 0) AS peak, max(capacity) AS capacity,
       CASE WHEN max(received_at) < TIMESTAMP '2024-03-01 12:00:00' THEN 'kept'
            WHEN min(received_at) >= TIMESTAMP '2024-03-01 12:00:00' THEN 'inserted'
            ELSE 'updated' END AS action
FROM readings GROUP BY {LINK}, day
"""

EXTENDED_HISTORIES = f"""
WITH {DAILY_READINGS}, {SAVED_FILES},
folders AS (SELECT DISTINCT folder, {FOLDER_NAMES} FROM saved_histories),
peaks AS (SELECT folder, day, peak FROM folders JOIN daily USING ({LINK}))
SELECT folder, day, coalesce(peak, actual) AS value,
       CASE WHEN peak IS NULL THEN 'kept' WHEN actual IS NULL THEN 'inserted'
            ELSE 'replaced' END AS action
FROM history_days FULL JOIN peaks USING (folder, day)
"""
