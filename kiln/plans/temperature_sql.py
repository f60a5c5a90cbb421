"""Plain SQL statements of what the temperature jobs return.

They run on DuckDB over the raw ``sensor_readings`` table and state each
result directly (quantile_cont, GROUP BY, ORDER BY ... LIMIT), so tests can
check the Spark jobs against an independent engine.
"""

# Indoor rows, NaN as null, strict day-first parsing, the global 5-95% band.
CLEANED_READINGS = """
WITH indoor AS (
  SELECT id, room_id, noted_date, out_in,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN regexp_matches(noted_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS ts
  FROM sensor_readings WHERE out_in = 'In'),
band AS (
  SELECT quantile_cont(temp, 0.05) AS q05, quantile_cont(temp, 0.95) AS q95 FROM indoor),
cleaned AS (
  SELECT i.id, i.room_id, CAST(i.ts AS DATE) AS noted_date, i.temp, i.out_in
  FROM indoor i, band b WHERE i.temp >= b.q05 AND i.temp <= b.q95),
daily AS (
  SELECT noted_date, avg(temp) AS temp FROM cleaned WHERE noted_date IS NOT NULL GROUP BY noted_date)
"""

INDOOR_TEMP_QUANTILES_SQL = """
WITH indoor AS (
  SELECT CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp
  FROM sensor_readings WHERE out_in = 'In')
SELECT count(temp) AS readings, quantile_cont(temp, 0.05) AS q05, quantile_cont(temp, 0.95) AS q95
FROM indoor
"""

TEMPERATURE_CLEAN_SQL = CLEANED_READINGS + "SELECT id, room_id, noted_date, temp, out_in FROM cleaned"

DAILY_INDOOR_MEAN_SQL = CLEANED_READINGS + "SELECT noted_date, temp FROM daily"

HOTTEST_DAYS_SQL = CLEANED_READINGS + """
SELECT CAST(row_number() OVER (ORDER BY temp DESC, noted_date) AS INTEGER) AS rank, noted_date, temp
FROM daily ORDER BY temp DESC, noted_date LIMIT 5
"""

COLDEST_DAYS_SQL = CLEANED_READINGS + """
SELECT CAST(row_number() OVER (ORDER BY temp ASC, noted_date) AS INTEGER) AS rank, noted_date, temp
FROM daily ORDER BY temp ASC, noted_date LIMIT 5
"""

TEMPERATURE_EXTREMES_SQL = CLEANED_READINGS + """
SELECT * FROM (
  SELECT 'hottest' AS kind, CAST(row_number() OVER (ORDER BY temp DESC, noted_date) AS INTEGER) AS rank,
         noted_date, temp FROM daily) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'coldest' AS kind, CAST(row_number() OVER (ORDER BY temp ASC, noted_date) AS INTEGER) AS rank,
         noted_date, temp FROM daily) WHERE rank <= 5
"""

ROOM_DAILY_TRIMMED_MEAN_SQL = CLEANED_READINGS + """
SELECT room_id, noted_date, avg(temp) AS temp, count(*) AS readings
FROM cleaned WHERE noted_date IS NOT NULL GROUP BY room_id, noted_date
"""

READING_DROP_REPORT_SQL = """
WITH indoor AS (
  SELECT CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp FROM sensor_readings WHERE out_in = 'In'),
band AS (SELECT quantile_cont(temp, 0.05) AS q05, quantile_cont(temp, 0.95) AS q95 FROM indoor)
SELECT reason, count(*) AS rows FROM (
  SELECT CASE WHEN out_in IS DISTINCT FROM 'In' THEN 'not_indoor'
              WHEN temp IS NULL OR isnan(temp) THEN 'no_temp'
              WHEN temp < b.q05 THEN 'below_band'
              WHEN temp > b.q95 THEN 'above_band'
              ELSE 'kept' END AS reason
  FROM sensor_readings, band b) GROUP BY reason
"""

TRAILING_WINDOW_BOUNDS_SQL = CLEANED_READINGS + """
, m AS (SELECT max(noted_date) AS latest_date FROM cleaned)
SELECT m.latest_date, CAST(m.latest_date - INTERVAL 3 DAY AS DATE) AS border_date,
       (SELECT count(*) FROM cleaned c
        WHERE c.noted_date BETWEEN CAST(m.latest_date - INTERVAL 3 DAY AS DATE) AND m.latest_date) AS window_rows
FROM m
"""

READING_DATE_FAILURES_SQL = """
SELECT id, noted_date, out_in, coalesce(out_in = 'In', false) AS indoor
FROM sensor_readings
WHERE noted_date IS NOT NULL
  AND (NOT regexp_matches(noted_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$')
       OR try_strptime(noted_date, '%d-%m-%Y %H:%M') IS NULL)
"""

TEMPERATURE_FULL_LOAD_SQL = CLEANED_READINGS + "SELECT noted_date, temp FROM cleaned"

TEMPERATURE_TAIL_APPEND_SQL = CLEANED_READINGS + """
, m AS (SELECT max(noted_date) AS latest_date FROM cleaned)
SELECT noted_date, temp FROM cleaned
UNION ALL
SELECT c.noted_date, c.temp FROM cleaned c, m
WHERE c.noted_date BETWEEN CAST(m.latest_date - INTERVAL 3 DAY AS DATE) AND m.latest_date
"""

TEMPERATURE_TAIL_REPLACE_SQL = CLEANED_READINGS + "SELECT noted_date, temp FROM cleaned"
