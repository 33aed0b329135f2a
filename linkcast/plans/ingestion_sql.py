"""DuckDB reference queries for :mod:`linkcast.plans.ingestion`."""

from linkcast.plans.inputs_sql import DAILY_EXPORTS, FOLDER_NAMES, SAVED_FILES

CLASSIFIED_EXPORT_LINES = f"""
WITH {DAILY_EXPORTS}
SELECT file_name, line_no, c.verdict, r.cbu, r.phub, r.cmts, r.macdomain, r.ts, r.day,
       r.capacity, r.traffic, r.aux::FLOAT AS aux
FROM classified c LEFT JOIN readings r USING (file_name, line_no)
"""

EXPORT_FILE_AUDIT = f"""
WITH {DAILY_EXPORTS}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (verdict = 'ok') AS n_ok,
       count(*) FILTER (verdict = 'header') AS n_header,
       count(*) FILTER (verdict = 'short') AS n_short,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'bad_date') AS n_bad_date,
       count(*) FILTER (verdict = 'ok' AND occurrence > 1) AS n_repeated,
       min(line_no) FILTER (verdict LIKE 'bad%') AS first_bad_line,
       first_bad_line IS NULL AS passes_strict
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file_name, line_no) AS occurrence
      FROM classified)
GROUP BY file_name
"""

SAVED_OUTPUTS = f"""
WITH {SAVED_FILES}
SELECT dataset, folder, line_no, {FOLDER_NAMES}, model, day, value
FROM (SELECT 'actual' AS dataset, folder, line_no, NULL AS model, day, value FROM history_lines
      UNION ALL SELECT 'predict', folder, line_no, model, day, forecast FROM forecast_lines
      UNION ALL SELECT 'capacity', folder, 1, NULL, NULL, threshold FROM thresholds)
WHERE value IS NOT NULL
"""
