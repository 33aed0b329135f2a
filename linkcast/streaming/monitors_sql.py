"""DuckDB SQL equivalents of the :mod:`linkcast.streaming.monitors` tables after a full run."""

from linkcast.plans.inputs_sql import DAILY_EXPORTS, DAILY_READINGS, LINK

EXPORT_PEAKS = f"""
WITH {DAILY_EXPORTS}
SELECT {LINK}, day, n_readings, peak, capacity FROM daily
"""

CORRECTED_ROLLUP = f"""
WITH {DAILY_READINGS},
polls AS (
    SELECT {LINK}, day, last(traffic ORDER BY received_at, traffic) AS traffic
    FROM readings GROUP BY {LINK}, day, ts
)
SELECT {LINK}, day, count(*) AS n_polls, avg(traffic) AS average, greatest(max(traffic), 0) AS peak
FROM polls GROUP BY {LINK}, day
"""

CAPACITY_ALERTS = f"""
WITH {DAILY_READINGS}
SELECT direction, {LINK}, day, min(ts) AS first_ts, max(ts) AS last_ts,
       max(traffic / capacity) AS worst_ratio
FROM directed_readings WHERE capacity > 0 AND traffic > capacity
GROUP BY direction, {LINK}, day
"""

SILENT_LINKS = f"""
WITH {DAILY_READINGS}
SELECT {LINK}, max(ts) AS last_ts, last(traffic ORDER BY ts, traffic) AS last_traffic,
       max(ts) < (SELECT max(ts) FROM readings) - INTERVAL 48 HOUR AS is_silent
FROM readings GROUP BY {LINK}
"""
