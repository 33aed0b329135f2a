"""DuckDB SQL equivalents of the model-independent reports in :mod:`linkcast.plans.lstm_reports`."""

from linkcast.plans.inputs_sql import SAVED_FILES

_WINDOWS = f"""{SAVED_FILES},
trimmed AS (
    SELECT * REPLACE (trunc(value) AS value) FROM history_lines
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY line_no) > 1
        AND row_number() OVER (PARTITION BY folder ORDER BY line_no DESC) > 3
),
kept AS (
    SELECT * FROM trimmed
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY day DESC, line_no DESC) <= 120
),
windows AS (
    SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY day, line_no))::INT AS pos,
           day, value, min(value) OVER whole AS y_min, max(value) OVER whole AS y_max,
           (value - y_min) / coalesce(nullif(y_max - y_min, 0), 1) AS scaled,
           CASE WHEN pos <= floor(0.67 * count(*) OVER whole) THEN 'train'
                ELSE 'backtest' END AS segment
    FROM kept WINDOW whole AS (PARTITION BY folder)
)"""

INPUT_WINDOWS = f"""
WITH {_WINDOWS}
SELECT * FROM windows
"""

LAG_SAMPLES = f"""
WITH {_WINDOWS}
SELECT folder, segment, pos, day, [lag(scaled) OVER in_order] AS features, scaled AS label
FROM (SELECT * FROM windows
      UNION ALL SELECT * REPLACE ('replay' AS segment) FROM windows WHERE pos <= 100)
WINDOW in_order AS (PARTITION BY folder, segment ORDER BY pos)
QUALIFY lag(pos) OVER in_order IS NOT NULL AND lead(pos) OVER in_order IS NOT NULL
"""
