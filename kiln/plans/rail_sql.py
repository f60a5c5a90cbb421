"""Plain SQL statements of what the rail jobs return (DuckDB, raw topic table).

A message is valid when its UTF-8 value is one JSON object; each field is
read with ``json_extract_string`` (case-sensitive path, numbers as text).
"""

DECODED = """
WITH raw AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS v FROM rail_messages),
ok AS (
  SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS valid FROM raw),
decoded AS (
  SELECT partition, "offset", "timestamp",
         CASE WHEN valid THEN json_extract_string(v, '$.train_number') END AS train_number,
         CASE WHEN valid THEN json_extract_string(v, '$.station_name') END AS station_name,
         CASE WHEN valid THEN json_extract_string(v, '$.arrival_time') END AS arrival_time,
         CASE WHEN valid THEN json_extract_string(v, '$.departure_time') END AS departure_time,
         valid
  FROM ok)
"""

RAIL_MESSAGES_DECODED_SQL = DECODED + """
SELECT partition, "offset", "timestamp", train_number, station_name, arrival_time, departure_time, valid
FROM decoded"""

RAIL_TOPIC_TO_CSV_SQL = DECODED + """
SELECT train_number, station_name, arrival_time, departure_time FROM decoded"""

TRAINS_PER_STATION_SQL = DECODED + """
SELECT station_name, count(train_number) AS trains, count(DISTINCT train_number) AS distinct_trains
FROM decoded GROUP BY station_name"""

RAIL_DISTINCT_ARRIVALS_SQL = DECODED + """
SELECT train_number, station_name, arrival_time, departure_time, count(*) AS messages
FROM decoded
WHERE valid AND train_number IS NOT NULL AND station_name IS NOT NULL AND arrival_time IS NOT NULL
GROUP BY train_number, station_name, arrival_time, departure_time"""

RAIL_STREAM_RESTART_SQL = DECODED + """
SELECT partition, "offset", train_number, station_name, arrival_time, departure_time FROM decoded"""

RAIL_STATION_BURSTS_SQL = DECODED + """
, gaps AS (
  SELECT station_name, "timestamp" AS moment,
         coalesce("timestamp" - lag("timestamp") OVER station >= INTERVAL 10 MINUTE, true) AS begins
  FROM decoded WHERE station_name IS NOT NULL WINDOW station AS (PARTITION BY station_name ORDER BY "timestamp")),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY station_name ORDER BY moment) AS burst FROM gaps)
SELECT station_name, min(moment) AS burst_start, max(moment) AS burst_end, count(*) AS messages FROM numbered GROUP BY station_name, burst"""

RAIL_STATION_DWELL_SQL = DECODED + """
, stops AS (
  SELECT DISTINCT train_number, station_name, arrival_time, departure_time FROM decoded
  WHERE train_number IS NOT NULL AND station_name IS NOT NULL
    AND regexp_matches(arrival_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
    AND regexp_matches(departure_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')),
stood AS (
  SELECT station_name, (86400 + date_diff('second', CAST(arrival_time AS TIME), CAST(departure_time AS TIME))) % 86400 AS seconds FROM stops)
SELECT station_name, count(*) AS stops, avg(seconds) / 60 AS mean_minutes, max(seconds) / 60 AS longest_minutes FROM stood GROUP BY 1"""
