"""Plain SQL statements of what the face jobs return (DuckDB, raw rows)."""

FACE_ADULTS_SQL = """
WITH t AS (
  SELECT *, regexp_replace(age, '^\\s+|\\s+$', '', 'g') AS a FROM face_rows),
n AS (
  SELECT *, regexp_matches(a, '^[+-]?[0-9]+(\\.[0-9]+)?$') AS is_num FROM t)
SELECT age, gender, ethnicity, img_name, pixels FROM n
WHERE is_num AND (CASE WHEN starts_with(a, '-') THEN -1
                       ELSE CAST(regexp_extract(a, '^[+]?([0-9]+)', 1) AS HUGEINT) END) > 30
"""

FACE_CSV_TO_PARQUET_COPY_SQL = "SELECT age, gender, ethnicity, img_name, pixels FROM face_rows"
