"""Plain SQL statements of what the sensor jobs return (DuckDB, raw reading log)."""

READINGS = r"""
WITH typed AS (
  SELECT DISTINCT id, room_id, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp, coalesce(out_in = 'In', false) AS indoor,
         CASE WHEN regexp_matches(noted_date, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}$')
              THEN try_strptime(noted_date, '%d-%m-%Y %H:%M') END AS noted_at
  FROM sensor_readings),
readings AS (SELECT * FROM typed WHERE noted_at IS NOT NULL AND room_id IS NOT NULL),
indoors AS (SELECT * FROM readings WHERE indoor AND temp IS NOT NULL)
"""

SENSOR_HOURLY_FILLED_SQL = READINGS + """
, hours AS (
  SELECT room_id, date_trunc('hour', noted_at) AS own, arg_max(temp, (noted_at, id)) AS temp FROM indoors GROUP BY ALL),
grid AS (
  SELECT room_id, unnest(generate_series(min(own), max(own), INTERVAL 1 HOUR)) AS hour FROM hours GROUP BY room_id),
filled AS (
  SELECT g.room_id, hour, temp, date_diff('hour', own, hour) AS later
  FROM grid g ASOF JOIN hours h ON g.room_id = h.room_id AND g.hour >= h.own)
SELECT room_id, hour, CASE WHEN later <= 6 THEN temp END AS temp, CAST(CASE WHEN later <= 6 THEN later END AS INTEGER) AS hours_carried
FROM filled"""

ROOM_ROLLING_OUTLIERS_SQL = READINGS + """
, medians AS (
  SELECT *, median(temp) OVER (PARTITION BY room_id ORDER BY noted_at
                               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MINUTE PRECEDING) AS median_temp FROM indoors)
SELECT id, room_id, noted_at, temp, median_temp FROM medians WHERE abs(temp - median_temp) > 10 + 1e-9"""

ROOM_SILENCE_ALERTS_SQL = READINGS + """
, times AS (SELECT DISTINCT room_id, noted_at FROM readings),
followed AS (SELECT *, lead(noted_at) OVER (PARTITION BY room_id ORDER BY noted_at) AS following FROM times)
SELECT room_id, noted_at AS last_reading, noted_at + INTERVAL 6 HOUR AS alert_at FROM followed
WHERE coalesce(following, (SELECT max(noted_at) FROM times)) >= noted_at + INTERVAL 6 HOUR"""
