"""DuckDB SQL for the cleaned inputs, as common table expressions that the other SQL builds on."""

LINK = "phub, cmts, macdomain"
DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}')
        AND isfinite(TRY_CAST(trim({text}) AS DOUBLE)) THEN TRY_CAST(trim({text}) AS DOUBLE) END"""


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a string expression as a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '{DATE_PATTERN}') AND {text} NOT LIKE '%0000'
        THEN try_strptime({text}, '%m/%d/%Y')::DATE END"""


# Defines directed_readings and directed_daily, plus the downstream-only readings and daily.
DAILY_READINGS = f"""
directed_readings AS (
    SELECT * REPLACE (CASE WHEN isfinite(capacity) THEN capacity END AS capacity), ts::DATE AS day
    FROM (SELECT 'downstream' AS direction, * FROM downstream_readings
          UNION ALL SELECT 'upstream', * FROM upstream_readings)
    WHERE isfinite(traffic) AND ts IS NOT NULL
      AND phub IS NOT NULL AND cmts IS NOT NULL AND macdomain IS NOT NULL
),
directed_daily AS (
    SELECT direction, {LINK}, day, count(*) AS n_readings, avg(traffic) AS average,
           greatest(max(traffic), 0) AS peak, max(capacity) AS capacity,
           max(max(capacity)) OVER (PARTITION BY direction, {LINK}) AS threshold
    FROM directed_readings GROUP BY direction, {LINK}, day
),
readings AS (SELECT * FROM directed_readings WHERE direction = 'downstream'),
daily AS (SELECT * FROM directed_daily WHERE direction = 'downstream')"""

_LEADING_DATE = parse_date_sql(f"regexp_extract(f[5], '^{DATE_PATTERN}')")

# Defines classified, readings and daily.
DAILY_EXPORTS = f"""
parsed AS (
    SELECT *, f[1] AS cbu, f[2] AS phub, f[3] AS cmts, f[4] AS macdomain, f[5] AS ts,
           {_LEADING_DATE} AS day, {parse_number_sql("f[6]")} AS capacity,
           {parse_number_sql("f[7]")} AS traffic, {parse_number_sql("f[8]")} AS aux
    FROM (SELECT *, string_split(rtrim(line, ','), ',') AS f FROM export_lines)
),
classified AS (
    SELECT *, capacity IS NOT NULL AND traffic IS NOT NULL AND aux IS NOT NULL AS has_numbers,
        CASE WHEN has_numbers AND day IS NOT NULL THEN 'ok'
             WHEN line = (SELECT line FROM export_lines ORDER BY file_name, line_no LIMIT 1)
                 THEN 'header'
             WHEN len(f) < 8 THEN 'short'
             WHEN NOT has_numbers THEN 'bad_number'
             ELSE 'bad_date' END AS verdict
    FROM parsed
),
readings AS (SELECT * FROM classified WHERE verdict = 'ok'),
daily AS (
    SELECT {LINK}, day, count(*) AS n_readings, avg(traffic) AS average,
           greatest(max(traffic), 0) AS peak, max(capacity) AS capacity,
           max(max(capacity)) OVER (PARTITION BY {LINK}) AS threshold
    FROM readings GROUP BY {LINK}, day
)"""

# Defines extremes and ramps from daily.
RAMPS = f"""
extremes AS (
    SELECT *, month(max_day) - month(min_day) AS months_apart,
           greatest(1, 30 - day(min_day) + day(max_day)
               + CASE WHEN months_apart >= 2 THEN 30 * months_apart ELSE 0 END)::INT AS ramp_days
    FROM (SELECT {LINK}, count(*) AS n_days, max(threshold) AS threshold,
                 min(peak) AS min_peak, first(day ORDER BY peak, day) AS min_day,
                 max(peak) AS max_peak, first(day ORDER BY peak DESC, day) AS max_day
          FROM daily GROUP BY {LINK})
),
ramps AS (
    SELECT {LINK}, step, min_day + step AS day,
           CASE WHEN step = ramp_days THEN max_peak
                ELSE min_peak + (step - 1) * max_peak / (ramp_days + 4) END AS ramp, threshold
    FROM (SELECT *, unnest(generate_series(1, ramp_days))::INT AS step FROM extremes)
)"""

_FIELD_PAIRS = "SELECT *, string_split(line, ',') AS f FROM {} WHERE len(f) = 2"

# Defines history_lines, history_days, forecast_lines, forecast_days and thresholds.
SAVED_FILES = f"""
history_lines AS (
    SELECT folder, line_no, {parse_date_sql("f[1]")} AS day, {parse_number_sql("f[2]")} AS value
    FROM ({_FIELD_PAIRS.format("saved_histories")}) WHERE day IS NOT NULL AND value IS NOT NULL
),
history_days AS (SELECT folder, day, max(value) AS actual FROM history_lines GROUP BY ALL),
forecast_lines AS (
    SELECT * FROM (
        SELECT folder, line_no, 'ARIMA' AS model,
               {parse_date_sql("f[2]")} AS day, {parse_number_sql("f[1]")} AS forecast
        FROM ({_FIELD_PAIRS.format("issued_forecasts")})
        UNION ALL
        SELECT folder, line_no, 'LSTM', {parse_date_sql("f[1]")}, {parse_number_sql("f[2]")}
        FROM ({_FIELD_PAIRS.format("issued_forecasts")}))
    WHERE day IS NOT NULL AND forecast IS NOT NULL
),
forecast_days AS (
    SELECT * FROM forecast_lines QUALIFY line_no = max(line_no) OVER (PARTITION BY folder, day)
),
thresholds AS (SELECT folder, {parse_number_sql("line")} AS threshold FROM saved_capacities)"""

FOLDER_NAMES = """string_split(folder, '/')[1] AS cbu, string_split(folder, '/')[2] AS phub,
    string_split(folder, '/')[3] AS cmts,
    CASE WHEN len(string_split(folder, '/')) > 3
         THEN array_to_string(string_split(folder, '/')[4:], '/') END AS macdomain"""
