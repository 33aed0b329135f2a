"""DuckDB SQL equivalent of the model-independent result in :mod:`linkcast.plans.link_folders`."""

from linkcast.plans.inputs_sql import DAILY_READINGS, LINK

PUBLISHED_LINKS = f"""
WITH {DAILY_READINGS},
units AS (SELECT {LINK}, coalesce(min(cbu), 'unknown') AS cbu FROM readings GROUP BY {LINK})
SELECT {LINK}, cbu, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       sum(peak) AS peak_sum, max(threshold) AS threshold
FROM daily JOIN units USING ({LINK}) GROUP BY {LINK}, cbu
"""
