from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows, duckdb_over

from kiln.operators.marts import user_activity
from kiln.plans import collections as C
from kiln.plans import collections_sql as S
from kiln.plans import marts as M
from kiln.sinks.store import TableStore

ORACLE_CASES = [
    (C.normalize_sessions, S.NORMALIZE_SESSIONS_SQL),
    (C.session_pages_load, S.SESSION_PAGES_LOAD_SQL),
    (C.session_actions_load, S.SESSION_ACTIONS_LOAD_SQL),
    (C.normalize_events, S.NORMALIZE_EVENTS_SQL),
    (C.normalize_tickets, S.NORMALIZE_TICKETS_SQL),
    (C.ticket_messages_load, S.TICKET_MESSAGES_LOAD_SQL),
    (C.normalize_all_collections, S.NORMALIZE_ALL_COLLECTIONS_SQL),
    (C.session_doc_rejects, S.SESSION_DOC_REJECTS_SQL),
    (C.event_doc_rejects, S.EVENT_DOC_REJECTS_SQL),
    (C.ticket_doc_rejects, S.TICKET_DOC_REJECTS_SQL),
    (C.session_version_audit, S.SESSION_VERSION_AUDIT_SQL),
    (C.collection_row_counts, S.COLLECTION_ROW_COUNTS_SQL),
    (C.sessions_incremental_upsert, S.SESSIONS_INCREMENTAL_UPSERT_SQL),
    (M.user_activity_mart, S.USER_ACTIVITY_MART_SQL),
    (M.user_activity_plain_mean, S.USER_ACTIVITY_PLAIN_MEAN_SQL),
    (M.sessions_per_user, S.SESSIONS_PER_USER_SQL),
    (M.session_join_fanout, S.SESSION_JOIN_FANOUT_SQL),
    (M.session_durations, S.SESSION_DURATIONS_SQL),
    (M.ticket_resolution_hours, S.TICKET_RESOLUTION_HOURS_SQL),
    (M.support_stats_mart, S.SUPPORT_STATS_MART_SQL),
    (M.support_stats_create_once, S.SUPPORT_STATS_CREATE_ONCE_SQL),
    (M.delete_user_cascade, S.DELETE_USER_CASCADE_SQL),
    (M.sessions_daily_replay, S.SESSIONS_DAILY_REPLAY_SQL),
    (M.event_log_daily_counts, S.EVENT_LOG_DAILY_COUNTS_SQL),
    (M.ticket_first_response_minutes, S.TICKET_FIRST_RESPONSE_MINUTES_SQL),
    (M.session_page_paths, S.SESSION_PAGE_PATHS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, sf001, job, sql):
    con = duckdb_over(sf001)
    assert_same_rows(job(spark, sf001), con, sql)


@pytest.mark.parametrize("job,sql", [
    (C.normalize_sessions, S.NORMALIZE_SESSIONS_SQL),
    (C.session_doc_rejects, S.SESSION_DOC_REJECTS_SQL),
    (C.ticket_messages_load, S.TICKET_MESSAGES_LOAD_SQL),
    (M.user_activity_mart, S.USER_ACTIVITY_MART_SQL),
], ids=["sessions", "rejects", "messages", "activity"])
def test_odd_tables_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duckdb_over(odd_dir), sql)


SESSION_SCHEMA = ("_id string, session_id string, user_id string, start_time timestamp_ntz, "
                  "end_time timestamp_ntz, pages_visited array<string>, device string, actions array<string>")
T0 = dt.datetime(2026, 8, 1, 10, 0, 0)


def _doc(oid, sid, user="u1", secs=600, pages=("/a",), actions=("x",), device="mobile"):
    return (oid, sid, user, T0, T0 + dt.timedelta(seconds=secs),
            None if pages is None else list(pages), device, None if actions is None else list(actions))


def _load(spark, store, rows):
    C.load(store, [(C.SESSIONS, spark.createDataFrame(rows, SESSION_SCHEMA))])


def _state(store):
    s = {r.session_id: r for r in C.read_stored(store, C.SESSIONS).collect()}
    p = sorted((r.session_id, r.page_order, r.page_path) for r in C.read_child(store, C.SESSIONS, "session_pages").collect())
    a = sorted((r.session_id, r.action_order, r.action_name) for r in C.read_child(store, C.SESSIONS, "session_actions").collect())
    return s, p, a


def test_latest_version_wins_and_children_are_replaced(spark, scratch):
    store = TableStore(spark, scratch)
    _load(spark, store, [_doc("0001", "s1", pages=("/a", "/b", "/c"), actions=("x", "y")),
                         _doc("0002", "s2", pages=("/a",))])
    _load(spark, store, [_doc("0003", "s1", pages=("/z",), actions=(), device=None)])
    s, p, a = _state(store)
    assert s["s1"].device is None and s["s2"].device == "mobile"
    assert [x for x in p if x[0] == "s1"] == [("s1", 1, "/z")]
    assert [x for x in a if x[0] == "s1"] == []
    assert [x for x in p if x[0] == "s2"] == [("s2", 1, "/a")]
    before = _state(store)
    _load(spark, store, [_doc("0003", "s1", pages=("/z",), actions=(), device=None)])
    _load(spark, store, [_doc("0001", "s1", pages=("/a", "/b", "/c"), actions=("x", "y"))])
    assert _state(store) == before


def test_invalid_documents_load_nothing_and_are_reported(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [_doc("0001", "s1", user=None), _doc("0002", "s2", pages=None),
            _doc("0003", "s3", device="d" * 21), _doc("0004", "s4", pages=("/a", None)),
            _doc("0005", "s5", actions=("a" * 101,)), _doc("0006", "s6"),
            _doc("0007", "s6", user=None)]
    _load(spark, store, rows)
    s, _, _ = _state(store)
    assert set(s) == {"s6"} and s["s6"].user_id == "u1"
    got = {r._id: r.reason for r in C.read_rejects(store, C.SESSIONS).collect()}
    assert got == {"0001": "null_user_id", "0002": "null_pages", "0003": "long_device",
                   "0004": "null_element", "0005": "long_action", "0007": "null_user_id"}


def test_weighted_mean_follows_join_fanout(spark):
    sessions = spark.createDataFrame(
        [("a", "u", T0, T0 + dt.timedelta(seconds=600)), ("b", "u", T0, T0 + dt.timedelta(seconds=1300))],
        "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz")
    pages = spark.createDataFrame([("a", 1, "/p"), ("a", 2, "/p")], "session_id string, page_order int, page_path string")
    actions = spark.createDataFrame([("a", i, "x") for i in (1, 2, 3)],
                                    "session_id string, action_order int, action_name string")
    joined = user_activity(sessions, pages, actions, "join").first()
    plain = user_activity(sessions, pages, actions, "session").first()
    assert (joined.sessions_count, joined.total_pages_visited, joined.total_actions) == (2, 2, 3)
    assert joined.avg_session_duration_sec == 700.0
    assert plain.avg_session_duration_sec == 950.0


def test_store_publishes_tables_together(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.range(3).toDF("x")
    first = store.publish({"t1": store.stage("t1", a), "t2": store.stage("t2", a)})
    staged = store.stage("t1", spark.range(10).toDF("x"))
    assert store.read("t1").count() == 3
    store.publish({"t1": staged})
    assert store.read("t1").count() == 10 and store.read("t2").count() == 3
    assert store.read("t1", version=first).count() == 3


def test_each_insert_day_is_merged_into_the_tables(spark, scratch):
    def oid(day, n):
        import calendar
        secs = calendar.timegm(dt.datetime(2026, 8, day, 12, 0, n).timetuple())
        return f"{secs:08x}" + f"{n:016x}"

    rows = [_doc(oid(1, 1), "s1", pages=("/a", "/b")), _doc(oid(1, 2), "s2", actions=("x", "y", "z")),
            _doc(oid(2, 3), "s1", pages=(), actions=("q",)), _doc(oid(2, 4), "s3", user=None),
            _doc(oid(3, 5), "s2", pages=("/c",) * 4), _doc(oid(3, 6), "s2", pages=("/d",)),
            _doc(oid(4, 7), "s4", device="x" * 30), _doc(oid(6, 8), "s5")]
    store = TableStore(spark, scratch)
    days = M.replay_daily_batches(store, spark.createDataFrame(rows, SESSION_SCHEMA))
    assert store.version() == 5
    # (sessions, pages, actions) after 1, 2, 3, 4 and 6 August
    want = [(2, 3, 4), (2, 1, 4), (2, 1, 2), (2, 1, 2), (3, 2, 3)]
    for version, sizes in enumerate(want, 1):
        tables = ("user_sessions", "session_pages", "session_actions")
        assert tuple(C.read_normalized(store, t, version).count() for t in tables) == sizes
    got = M.daily_table_sizes(store.read("user_sessions", C.SESSIONS.stored_schema), days).orderBy("insert_day").collect()
    assert [(r.insert_day.day, r.sessions, r.pages, r.actions) for r in got] == [
        (day, *sizes) for day, sizes in zip((1, 2, 3, 4, 6), want)]


def test_constraint_report_finds_nothing_after_a_load(spark, sf001):
    rows = C.table_constraint_report(spark, sf001).collect()
    assert len(rows) == 21
    assert all(r.violations == 0 for r in rows), [r for r in rows if r.violations]


def test_constraint_checks_find_planted_violations(spark):
    from kiln.operators.checks import max_length_violations, not_null_violations, orphans, primary_key_violations
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), (None, 2, "z"), ("b", 3, "w" * 5)],
                               "k string, n int, t string")
    assert sorted((r.k or "-", r.rows) for r in primary_key_violations(df, ["k", "n"]).collect()) == [("-", 1), ("a", 2)]
    assert [r.missing_column for r in not_null_violations(df, ["k", "n"]).collect()] == ["k"]
    assert [r.t for r in max_length_violations(df, {"t": 4}).collect()] == ["wwwww"]
    parents = spark.createDataFrame([("a",)], "k string")
    assert sorted(r.k or "-" for r in orphans(df, parents, "k").collect()) == ["-", "b"]


def test_a_batch_over_all_keys_leaves_earlier_files(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    docs = C.docs_table(spark, sf0001, C.SESSIONS)
    C.load(store, [(C.SESSIONS, docs)])
    (first,) = store.tables()["user_sessions"]
    files = sorted(spark.read.parquet(first).inputFiles())
    # a newer version of every session, with one page each
    newer = docs.selectExpr("concat('f', substr(_id, 2)) AS _id", "session_id", "user_id", "start_time", "end_time",
                            "array('/only') AS pages_visited", "device", "actions")
    C.load(store, [(C.SESSIONS, newer)])
    assert store.tables()["user_sessions"][0] == first and len(store.tables()["user_sessions"]) == 2
    assert sorted(spark.read.parquet(first).inputFiles()) == files
    before = _state(store)
    assert {page for _, _, page in before[1]} == {"/only"}
    C.compact(store, C.SESSIONS)
    assert len(store.tables()["user_sessions"]) == 1 and _state(store) == before


def test_deleting_a_user_takes_pages_and_actions_along(spark, scratch):
    rows = [_doc("0001", "s1", user="user_7", pages=("/a", "/b"), actions=()), _doc("0002", "s2", user="user_7"),
            _doc("0003", "s2", user="u", pages=("/a",) * 3), _doc("0004", "s3", user="user_70"), _doc("0005", "s4", user=None)]
    spark.createDataFrame(rows, SESSION_SCHEMA).write.parquet(f"{scratch}/session_docs.parquet")
    got = {r.table_name: (r.deleted_rows, r.remaining_rows) for r in M.delete_user_cascade(spark, scratch).collect()}
    # s2 went to another user with its latest version
    assert got == {"user_sessions": (1, 2), "session_pages": (2, 4), "session_actions": (0, 2)}


def test_two_batches_tell_where_sessions_come_from(spark, scratch):
    early, late = f"{C.SPLIT_SECONDS - 1:08x}", f"{C.SPLIT_SECONDS:08x}"
    rows = [_doc(early + "01", "kept"), _doc(early + "02", "replaced"), _doc(late + "03", "replaced"), _doc(late + "04", "new"),
            _doc(early + "05", "bad newer"), _doc(late + "06", "bad newer", user=None),
            _doc(early + "07", "bad older", pages=None), _doc(late + "08", "bad older")]
    spark.createDataFrame(rows, SESSION_SCHEMA).write.parquet(f"{scratch}/session_docs.parquet")
    got = {r.session_id: (r.batch, r.replaced) for r in C.sessions_incremental_upsert(spark, scratch).collect()}
    assert got == {"kept": (1, False), "replaced": (2, True), "new": (2, False), "bad newer": (1, False), "bad older": (2, False)}


def test_rejects_of_events_and_tickets(spark, scratch):
    events = [("1", None, T0, "click", None), ("2", "e", None, "click", None), ("3", "e", T0, None, None), ("4", "e" * 51, T0, "x", None),
              ("5", "e", T0, "x" * 51, None), ("6", "e", T0, "click", "d" * 999), ("7", None, None, None, None)]
    spark.createDataFrame(events, "_id string, event_id string, timestamp timestamp_ntz, event_type string, details string") \
        .write.parquet(f"{scratch}/event_docs.parquet")
    got = {r._id: r.reason for r in C.event_doc_rejects(spark, scratch).collect()}
    assert got == {"1": "null_event_id", "2": "null_timestamp", "3": "null_event_type", "4": "long_event_id", "5": "long_event_type",
                   "7": "null_event_id"}
    good = [("user", "hi", T0)]
    tickets = [("1", "t", "u", "open", "pay", good, T0, T0), ("2", None, "u", "open", "pay", good, T0, T0),
               ("3", "t", "u", "open", "pay", None, T0, T0), ("4", "t", "u", "open", "pay", [("user", None, T0)], T0, T0),
               ("5", "t", "u", "s" * 31, "pay", [], T0, T0), ("6", "t", "u", "open", "pay", [("u" * 31, "hi", T0)], T0, T0),
               ("7", "t", "u", "open", "pay", good, T0, None)]
    spark.createDataFrame(tickets, TICKET_SCHEMA).write.parquet(f"{scratch}/ticket_docs.parquet")
    got = {r._id: r.reason for r in C.ticket_doc_rejects(spark, scratch).collect()}
    assert got == {"2": "null_ticket_id", "3": "null_messages", "4": "bad_message", "5": "long_status", "6": "long_sender",
                   "7": "null_updated_at"}


def test_first_reply_goes_by_time(spark, scratch):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    # made-up threads: out of order, never answered, answered before creation
    rows = [("1", "a", "u", "open", "pay", [("user", "?", at(1)), ("support", "late", at(90)), ("support", "early", at(30))], T0, at(99)),
            ("2", "b", "u", "open", "pay", [("user", "?", at(1))], T0, at(99)),
            ("3", "c", "u", "closed", "pay", [("support", "!", at(-2))], T0, at(99))]
    spark.createDataFrame(rows, TICKET_SCHEMA).write.parquet(f"{scratch}/ticket_docs.parquet")
    got = {r.ticket_id: r.first_response_minutes for r in M.ticket_first_response_minutes(spark, scratch).collect()}
    assert got == {"a": 30.0, "b": None, "c": -2.0}


def test_failed_load_leaves_previous_state_and_rerun_repairs(spark, sf0001, scratch):
    store = TableStore(spark, scratch)
    docs = C.docs_table(spark, sf0001, C.SESSIONS)
    C.load(store, [(C.SESSIONS, docs.where("_id < '6a9'"))])
    before, version = _state(store), store.version()
    commit = store.publish

    def crash(staged, appended=None):
        # a made-up failure, standing in for a job lost before its commit
        raise RuntimeError("injected failure before the commit")

    store.publish = crash
    with pytest.raises(RuntimeError):
        C.load(store, [(C.SESSIONS, docs)])
    store.publish = commit
    assert store.version() == version and _state(store) == before
    C.load(store, [(C.SESSIONS, docs)])
    batch = C.normalized_frames(docs, C.SESSIONS)
    got = C.read_stored(store, C.SESSIONS)
    assert got.exceptAll(batch["user_sessions"]).isEmpty() and batch["user_sessions"].exceptAll(got).isEmpty()


TICKET_SCHEMA = ("_id string, ticket_id string, user_id string, status string, issue_type string, "
                 "messages array<struct<sender: string, message: string, timestamp: timestamp_ntz>>, "
                 "created_at timestamp_ntz, updated_at timestamp_ntz")


def test_ticket_hours_and_message_order(spark, scratch):
    from kiln.operators.marts import support_stats
    # made-up tickets for the test
    later, earlier = T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=1)
    msgs = [("user", "Привет", later), ("support", "Hello", earlier)]
    rows = [("0001", "t1", "u", "open", "payment", msgs, T0, T0 + dt.timedelta(minutes=90)),
            ("0002", "t2", "u", "open", "payment", [], T0, T0 + dt.timedelta(minutes=30))]
    store = TableStore(spark, scratch)
    C.load(store, [(C.TICKETS, spark.createDataFrame(rows, TICKET_SCHEMA))])
    stats = support_stats(C.read_stored(store, C.TICKETS)).collect()
    assert [(r.status, r.tickets_count, r.avg_resolution_hours) for r in stats] == [("open", 2, 1.0)]
    messages = C.read_child(store, C.TICKETS, "ticket_messages").orderBy("message_order").collect()
    assert [(m.message_order, m.sender, m.message) for m in messages] == [(1, "user", "Привет"), (2, "support", "Hello")]


def test_response_percentiles_are_close_to_exact(spark, sf001):
    status = {r.ticket_id: r.status for r in C.normalize_tickets(spark, sf001).collect()}
    groups: dict = {}
    for r in M.ticket_first_response_minutes(spark, sf001).collect():
        if r.first_response_minutes is not None:
            groups.setdefault((r.issue_type, status[r.ticket_id]), []).append(r.first_response_minutes)
    rows = M.ticket_response_by_issue(spark, sf001).collect()
    assert sum(r.tickets for r in rows) == len(status)
    checked = 0
    for r in rows:
        values = sorted(groups.get((r.issue_type, r.status), []))
        assert r.answered == len(values)
        for q, v in ((0.5, r.median_minutes), (0.9, r.p90_minutes)):
            if not values:
                assert v is None
                continue
            below = sum(x < v for x in values)
            upto = sum(x <= v for x in values)
            assert below <= q * len(values) + 1 and upto >= q * len(values) - 1, (r, q)
            checked += 1
    assert checked > 0
