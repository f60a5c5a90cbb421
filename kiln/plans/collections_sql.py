"""Plain SQL statements of what the collection loads and marts return.

DuckDB over the raw ``session_docs``, ``event_docs`` and ``ticket_docs``
tables: validation as a CASE chain, the winning version by ``row_number``
over ``_id``, children by ``unnest`` with ``generate_subscripts``, and the
activity mart as the literal sessions-pages-actions left join.
"""

SESSION_CHECKS = """
WITH checked AS (
  SELECT *, CASE
    WHEN session_id IS NULL THEN 'null_session_id'
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN start_time IS NULL THEN 'null_start_time'
    WHEN end_time IS NULL THEN 'null_end_time'
    WHEN pages_visited IS NULL THEN 'null_pages'
    WHEN actions IS NULL THEN 'null_actions'
    WHEN len(list_filter(pages_visited, lambda x: x IS NULL)) > 0
      OR len(list_filter(actions, lambda x: x IS NULL)) > 0 THEN 'null_element'
    WHEN length(session_id) > 50 THEN 'long_session_id'
    WHEN length(user_id) > 50 THEN 'long_user_id'
    WHEN length(device) > 20 THEN 'long_device'
    WHEN len(list_filter(actions, lambda x: length(x) > 100)) > 0 THEN 'long_action'
  END AS reason
  FROM session_docs),
latest AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY _id DESC) = 1),
sessions AS (SELECT session_id, user_id, start_time, end_time, device FROM latest),
pages AS (
  SELECT session_id, CAST(generate_subscripts(pages_visited, 1) AS INTEGER) AS page_order,
         unnest(pages_visited) AS page_path FROM latest),
actions AS (
  SELECT session_id, CAST(generate_subscripts(actions, 1) AS INTEGER) AS action_order,
         unnest(actions) AS action_name FROM latest)
"""

EVENT_CHECKS = """
WITH checked AS (
  SELECT *, CASE
    WHEN event_id IS NULL THEN 'null_event_id'
    WHEN "timestamp" IS NULL THEN 'null_timestamp'
    WHEN event_type IS NULL THEN 'null_event_type'
    WHEN length(event_id) > 50 THEN 'long_event_id'
    WHEN length(event_type) > 50 THEN 'long_event_type'
  END AS reason
  FROM event_docs),
latest AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _id DESC) = 1)
"""

TICKET_CHECKS = """
WITH checked AS (
  SELECT *, CASE
    WHEN ticket_id IS NULL THEN 'null_ticket_id'
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN status IS NULL THEN 'null_status'
    WHEN issue_type IS NULL THEN 'null_issue_type'
    WHEN created_at IS NULL THEN 'null_created_at'
    WHEN updated_at IS NULL THEN 'null_updated_at'
    WHEN messages IS NULL THEN 'null_messages'
    WHEN len(list_filter(messages, lambda m: m IS NULL OR m.sender IS NULL OR m.message IS NULL
                                             OR m."timestamp" IS NULL)) > 0 THEN 'bad_message'
    WHEN length(ticket_id) > 50 THEN 'long_ticket_id'
    WHEN length(user_id) > 50 THEN 'long_user_id'
    WHEN length(issue_type) > 50 THEN 'long_issue_type'
    WHEN length(status) > 30 THEN 'long_status'
    WHEN len(list_filter(messages, lambda m: length(m.sender) > 30)) > 0 THEN 'long_sender'
  END AS reason
  FROM ticket_docs),
latest AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY _id DESC) = 1),
tickets AS (SELECT ticket_id, user_id, status, issue_type, created_at, updated_at FROM latest)
"""

NORMALIZE_SESSIONS_SQL = SESSION_CHECKS + "SELECT * FROM sessions"
SESSION_PAGES_LOAD_SQL = SESSION_CHECKS + "SELECT * FROM pages"
SESSION_ACTIONS_LOAD_SQL = SESSION_CHECKS + "SELECT * FROM actions"
SESSION_DOC_REJECTS_SQL = SESSION_CHECKS + "SELECT _id, session_id, reason FROM checked WHERE reason IS NOT NULL"

NORMALIZE_EVENTS_SQL = EVENT_CHECKS + """
SELECT event_id, "timestamp" AS event_timestamp, event_type, details FROM latest"""
EVENT_DOC_REJECTS_SQL = EVENT_CHECKS + "SELECT _id, event_id, reason FROM checked WHERE reason IS NOT NULL"

NORMALIZE_TICKETS_SQL = TICKET_CHECKS + "SELECT * FROM tickets"
TICKET_MESSAGES_LOAD_SQL = TICKET_CHECKS + """
, exploded AS (
  SELECT ticket_id, CAST(generate_subscripts(messages, 1) AS INTEGER) AS message_order,
         unnest(messages) AS m FROM latest)
SELECT ticket_id, message_order, m.sender AS sender, m.message AS message,
       m."timestamp" AS message_timestamp FROM exploded"""
TICKET_DOC_REJECTS_SQL = TICKET_CHECKS + "SELECT _id, ticket_id, reason FROM checked WHERE reason IS NOT NULL"

SESSION_VERSION_AUDIT_SQL = SESSION_CHECKS + """
SELECT session_id, count(*) AS versions, count(*) FILTER (WHERE reason IS NULL) AS valid_versions,
       max(_id) FILTER (WHERE reason IS NULL) AS loaded_id,
       coalesce(max(_id) FILTER (WHERE reason IS NULL) = max(_id), false) AS latest_valid
FROM checked WHERE session_id IS NOT NULL GROUP BY session_id"""

COLLECTION_ROW_COUNTS_SQL = """
SELECT 'session_docs' AS collection, count(*) AS documents, count(DISTINCT session_id) AS distinct_keys FROM session_docs
UNION ALL SELECT 'event_docs', count(*), count(DISTINCT event_id) FROM event_docs
UNION ALL SELECT 'ticket_docs', count(*), count(DISTINCT ticket_id) FROM ticket_docs"""

NORMALIZE_ALL_COLLECTIONS_SQL = """
WITH s AS (""" + SESSION_CHECKS + """
  SELECT 'user_sessions' AS table_name, count(*) AS rows FROM sessions
  UNION ALL SELECT 'session_pages', count(*) FROM pages
  UNION ALL SELECT 'session_actions', count(*) FROM actions),
e AS (""" + EVENT_CHECKS + """
  SELECT 'event_logs' AS table_name, count(*) AS rows FROM latest),
t AS (""" + TICKET_CHECKS + """
  , exploded AS (SELECT unnest(messages) AS m FROM latest)
  SELECT 'support_tickets' AS table_name, count(*) AS rows FROM tickets
  UNION ALL SELECT 'ticket_messages', count(*) FROM exploded)
SELECT * FROM s UNION ALL SELECT * FROM e UNION ALL SELECT * FROM t"""

# A session of p pages and a actions weighs max(p, 1) * max(a, 1) in its user's mean length.
USER_ACTIVITY_MART_SQL = SESSION_CHECKS + """
, sizes AS (
  SELECT user_id, epoch_us(end_time) - epoch_us(start_time) AS micros,
         (SELECT count(*) FROM pages WHERE pages.session_id = sessions.session_id) AS page_rows,
         (SELECT count(*) FROM actions WHERE actions.session_id = sessions.session_id) AS action_rows
  FROM sessions)
SELECT user_id, count(*) AS sessions_count,
       CAST(sum(micros * greatest(page_rows, 1) * greatest(action_rows, 1)) AS DOUBLE)
         / CAST(sum(greatest(page_rows, 1) * greatest(action_rows, 1)) AS DOUBLE) / 1e6 AS avg_session_duration_sec,
       CAST(sum(page_rows) AS BIGINT) AS total_pages_visited, CAST(sum(action_rows) AS BIGINT) AS total_actions
FROM sizes GROUP BY user_id"""

USER_ACTIVITY_PLAIN_MEAN_SQL = SESSION_CHECKS + """
, pc AS (SELECT session_id, count(*) AS n FROM pages GROUP BY session_id),
ac AS (SELECT session_id, count(*) AS n FROM actions GROUP BY session_id)
SELECT s.user_id, CAST(count(*) AS BIGINT) AS sessions_count,
       CAST(sum(epoch_us(s.end_time) - epoch_us(s.start_time)) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 1e6
         AS avg_session_duration_sec,
       CAST(coalesce(sum(pc.n), 0) AS BIGINT) AS total_pages_visited,
       CAST(coalesce(sum(ac.n), 0) AS BIGINT) AS total_actions
FROM sessions s LEFT JOIN pc USING (session_id) LEFT JOIN ac USING (session_id)
GROUP BY s.user_id"""

SESSIONS_PER_USER_SQL = SESSION_CHECKS + """
SELECT user_id, count(DISTINCT session_id) AS sessions FROM sessions GROUP BY user_id"""

SESSION_JOIN_FANOUT_SQL = SESSION_CHECKS + """
, pc AS (SELECT session_id, count(*) AS n FROM pages GROUP BY session_id),
ac AS (SELECT session_id, count(*) AS n FROM actions GROUP BY session_id)
SELECT s.session_id, s.user_id, CAST(coalesce(pc.n, 0) AS BIGINT) AS pages,
       CAST(coalesce(ac.n, 0) AS BIGINT) AS actions,
       CAST(greatest(coalesce(pc.n, 0), 1) * greatest(coalesce(ac.n, 0), 1) AS BIGINT) AS joined_rows
FROM sessions s LEFT JOIN pc USING (session_id) LEFT JOIN ac USING (session_id)"""

SESSION_DURATIONS_SQL = SESSION_CHECKS + """
SELECT session_id, user_id,
       CAST((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0 AS DECIMAL(20, 6)) AS duration_sec
FROM sessions"""

TICKET_RESOLUTION_HOURS_SQL = TICKET_CHECKS + """
SELECT ticket_id, status, issue_type,
       CAST(epoch_us(updated_at) - epoch_us(created_at) AS DOUBLE) / 3600000000.0 AS hours
FROM tickets"""

SUPPORT_STATS_MART_SQL = TICKET_CHECKS + """
SELECT status, issue_type, count(*) AS tickets_count,
       CAST(sum(epoch_us(updated_at) - epoch_us(created_at)) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 3.6e9
         AS avg_resolution_hours
FROM tickets GROUP BY status, issue_type"""

SUPPORT_STATS_CREATE_ONCE_SQL = TICKET_CHECKS.replace(
    "FROM ticket_docs)",
    "FROM ticket_docs WHERE ('0x' || substr(_id, 1, 8))::BIGINT < 1789430400)") + """
SELECT status, issue_type, count(*) AS tickets_count,
       CAST(sum(epoch_us(updated_at) - epoch_us(created_at)) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 3.6e9
         AS avg_resolution_hours
FROM tickets GROUP BY status, issue_type"""

DELETE_USER_CASCADE_SQL = SESSION_CHECKS + """
, gone AS (SELECT session_id FROM sessions WHERE user_id = 'user_7')
SELECT 'user_sessions' AS table_name,
       CAST(count(*) FILTER (WHERE session_id IN (SELECT session_id FROM gone)) AS BIGINT) AS deleted_rows,
       CAST(count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM gone)) AS BIGINT) AS remaining_rows
FROM sessions
UNION ALL
SELECT 'session_pages',
       CAST(count(*) FILTER (WHERE session_id IN (SELECT session_id FROM gone)) AS BIGINT),
       CAST(count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM gone)) AS BIGINT)
FROM pages
UNION ALL
SELECT 'session_actions',
       CAST(count(*) FILTER (WHERE session_id IN (SELECT session_id FROM gone)) AS BIGINT),
       CAST(count(*) FILTER (WHERE session_id NOT IN (SELECT session_id FROM gone)) AS BIGINT)
FROM actions"""

SESSIONS_INCREMENTAL_UPSERT_SQL = SESSION_CHECKS + """
, first_batch AS (
  SELECT DISTINCT session_id FROM checked
  WHERE reason IS NULL AND ('0x' || substr(_id, 1, 8))::BIGINT < 1789430400)
SELECT l.session_id,
       CAST(CASE WHEN ('0x' || substr(l._id, 1, 8))::BIGINT < 1789430400 THEN 1 ELSE 2 END AS INTEGER) AS batch,
       (('0x' || substr(l._id, 1, 8))::BIGINT >= 1789430400 AND f.session_id IS NOT NULL) AS replaced
FROM latest l LEFT JOIN first_batch f USING (session_id)"""

SESSIONS_DAILY_REPLAY_SQL = SESSION_CHECKS.replace("WITH checked AS (\n  SELECT *, CASE", "WITH checked AS (\n  SELECT *, CAST(to_timestamp(('0x' || substr(_id, 1, 8))::BIGINT) AT TIME ZONE 'UTC' AS DATE) AS insert_day, CASE", 1) + """
, days AS (SELECT DISTINCT insert_day FROM checked),
upto AS (
  SELECT d.insert_day, c.session_id, arg_max(c, c._id) AS doc
  FROM days d JOIN checked c ON c.insert_day <= d.insert_day AND c.reason IS NULL
  GROUP BY d.insert_day, c.session_id)
SELECT insert_day, count(upto.session_id) AS sessions,
       CAST(coalesce(sum(len(doc.pages_visited)), 0) AS BIGINT) AS pages,
       CAST(coalesce(sum(len(doc.actions)), 0) AS BIGINT) AS actions
FROM days LEFT JOIN upto USING (insert_day)
GROUP BY insert_day"""

EVENT_LOG_DAILY_COUNTS_SQL = EVENT_CHECKS + """
SELECT CAST("timestamp" AS DATE) AS day, event_type, count(*) AS events FROM latest GROUP BY 1, 2"""

TICKET_FIRST_RESPONSE_MINUTES_SQL = TICKET_CHECKS + """
SELECT ticket_id, issue_type,
       CAST(epoch_us(list_min(list_transform(list_filter(messages, lambda m: m.sender = 'support'), lambda m: m."timestamp")))
            - epoch_us(created_at) AS DOUBLE) / 60000000.0 AS first_response_minutes
FROM latest"""

SESSION_PAGE_PATHS_SQL = SESSION_CHECKS + """
, marked AS (
  SELECT session_id, page_path, page_order = 1 AS first,
         page_order = max(page_order) OVER (PARTITION BY session_id) AS last FROM pages)
SELECT page_path, count(*) AS visits, count(DISTINCT session_id) AS sessions,
       count(DISTINCT session_id) FILTER (WHERE first) AS entry_sessions,
       count(DISTINCT session_id) FILTER (WHERE last) AS exit_sessions
FROM marked GROUP BY page_path"""
