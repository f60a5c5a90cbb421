"""Plain SQL statements of what the usage and upkeep reports return (DuckDB, raw document tables)."""

from kiln.plans.collections_sql import EVENT_CHECKS, SESSION_CHECKS, TICKET_CHECKS

PEAK_OPEN_SESSIONS_SQL = SESSION_CHECKS + """
, opened AS (SELECT * FROM sessions WHERE end_time > start_time),
moments AS (
  SELECT start_time AS moment FROM opened
  UNION SELECT CAST(unnest(generate_series(CAST(start_time AS DATE) + 1, CAST(end_time AS DATE), INTERVAL 1 DAY)) AS TIMESTAMP) FROM opened),
counted AS (
  SELECT moment, count(*) AS open FROM moments JOIN opened ON start_time <= moment AND moment < end_time GROUP BY moment)
SELECT CAST(moment AS DATE) AS day, max(open) AS peak, arg_max(moment, (open, -epoch_us(moment))) AS peak_at FROM counted GROUP BY 1"""

USER_RETENTION_WEEKS_SQL = SESSION_CHECKS + """
, weeks AS (SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week FROM sessions),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS size FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, count(*) AS users, count(*) / any_value(size) AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week"""

SESSION_TABLE_CHANGES_SQL = SESSION_CHECKS + """
, old AS (
  SELECT session_id, user_id, start_time, end_time, device FROM checked
  WHERE reason IS NULL AND ('0x' || substr(_id, 1, 8))::BIGINT < 1789430400
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id DESC) = 1),
new AS (SELECT * FROM sessions WHERE user_id <> 'user_7')
SELECT session_id, CASE WHEN o IS NULL THEN 'inserted' WHEN n IS NULL THEN 'deleted' ELSE 'changed' END AS change,
       coalesce(n, o).user_id AS user_id, coalesce(n, o).start_time AS start_time, coalesce(n, o).end_time AS end_time, coalesce(n, o).device AS device
FROM (SELECT session_id, old AS o FROM old) FULL JOIN (SELECT session_id, new AS n FROM new) USING (session_id)
WHERE o IS DISTINCT FROM n"""

SUPPORT_STATS_ROLLUP_SQL = TICKET_CHECKS + """
SELECT status, issue_type, CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS tickets_count,
       avg(epoch_us(updated_at) - epoch_us(created_at)) / 3.6e9 AS avg_resolution_hours
FROM latest GROUP BY CUBE (status, issue_type, month)"""

TICKETS_AFTER_SESSIONS_SQL = f"""
WITH s AS ({SESSION_CHECKS} SELECT * FROM sessions), t AS ({TICKET_CHECKS} SELECT * FROM latest)
SELECT ticket_id, t.user_id, session_id, (epoch_us(created_at) - epoch_us(end_time)) / 6e7 AS minutes_after
FROM t LEFT JOIN s ON s.user_id = t.user_id AND created_at BETWEEN end_time AND end_time + INTERVAL 30 MINUTE"""


def _growth(checks: str, key: str, tables: dict[str, str]) -> str:
    """Stored and current rows of a collection's tables; ``tables`` gives the rows of a document in each."""
    sums = ", ".join(f"('{table}', {rows})" for table, rows in tables.items())
    return f"""
SELECT table_name, sum(rows) AS stored_versions, coalesce(sum(rows) FILTER (newest), 0) AS current_rows FROM (
  {checks}
  , daily AS (
    SELECT *, _id = max(_id) OVER (PARTITION BY {key}) AS newest FROM checked WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY {key}, ('0x' || substr(_id, 1, 8))::BIGINT // 86400 ORDER BY _id DESC) = 1)
  SELECT unnest([{sums}]) AS item, item[1] AS table_name, item[2] AS rows, newest FROM daily) GROUP BY table_name"""


_GROWTH = " UNION ALL ".join([
    _growth(SESSION_CHECKS, "session_id", {"user_sessions": "1", "session_pages": "len(pages_visited)", "session_actions": "len(actions)"}),
    _growth(EVENT_CHECKS, "event_id", {"event_logs": "1"}),
    _growth(TICKET_CHECKS, "ticket_id", {"support_tickets": "1", "ticket_messages": "len(messages)"})])

STORED_VERSION_GROWTH_SQL = f"""
SELECT table_name, CAST(stored_versions AS BIGINT) AS stored_versions, CAST(current_rows AS BIGINT) AS current_rows,
       (stored_versions - current_rows) / stored_versions AS droppable_share FROM ({_GROWTH})"""

COMPACT_STORED_TABLES_SQL = f"""
SELECT table_name, CAST(stored_versions AS BIGINT) AS rows_before, CAST(current_rows AS BIGINT) AS rows_after FROM ({_GROWTH})"""

CUSTOMER_PROFILE_SQL = f"""
WITH s AS ({SESSION_CHECKS} SELECT * FROM latest), t AS ({TICKET_CHECKS} SELECT * FROM latest),
visits AS (SELECT user_id, unnest(pages_visited) AS page FROM s),
tops AS (SELECT user_id, first(page ORDER BY n DESC, page) AS top_page FROM (SELECT user_id, page, count(*) AS n FROM visits GROUP BY ALL) GROUP BY 1),
online AS (SELECT user_id, count(*) AS n, max(start_time) AS last_session_at FROM s GROUP BY 1),
asked AS (SELECT user_id, count(*) AS n, count(*) FILTER (status <> 'closed') AS unresolved, max(created_at) AS last_ticket_at FROM t GROUP BY 1)
SELECT user_id, coalesce(online.n, 0) AS sessions_count, last_session_at, top_page, coalesce(asked.n, 0) AS tickets_count,
       coalesce(unresolved, 0) AS unresolved_tickets, last_ticket_at
FROM online FULL JOIN asked USING (user_id) LEFT JOIN tops USING (user_id)"""
