"""Hand-written sessions and tickets, made up for these tests."""

from __future__ import annotations

import datetime as dt

from kiln.operators.marts import support_rollup
from kiln.plans import collections as C
from kiln.plans import upkeep, usage
from kiln.sinks.store import TableStore


def at(text):
    return dt.datetime.fromisoformat(f"2026-{text}")


def _sessions(spark, rows):
    return spark.createDataFrame([(f"s{i}", u, at(a), at(b), None) for i, (u, a, b) in enumerate(rows)], C.SESSIONS.schema)


def test_peak_of_touching_empty_and_overnight_sessions(spark):
    sessions = _sessions(spark, [
        ("a", "08-01 10:00", "08-01 11:00"), ("b", "08-01 11:00", "08-01 12:00"),           # touch
        ("c", "08-01 10:30", "08-01 10:30"), ("c", "08-01 10:30", "08-01 10:20"),           # never open
        ("d", "08-02 23:00", "08-05 00:00"), ("e", "08-02 23:30", "08-03 00:10"),           # over midnight, to midnight
        ("f", "08-04 09:00:00.000001", "08-04 09:00:00.000002")])
    got = {tuple(r) for r in usage.peak_open(sessions.repartition(4)).collect()}
    assert got == {(dt.date(2026, 8, 1), 1, at("08-01 10:00")), (dt.date(2026, 8, 2), 2, at("08-02 23:30")),
                   (dt.date(2026, 8, 3), 2, at("08-03 00:00")), (dt.date(2026, 8, 4), 2, at("08-04 09:00:00.000001"))}
    assert usage.peak_open(sessions.where("false")).collect() == []


def test_users_of_ranges_count_once(spark):
    rows = [(f"u{i}", f"08-0{day} 10:00", f"08-0{day} 11:00") for day in (1, 2, 5) for i in range(day * 100, day * 100 + 300)]
    sessions = _sessions(spark, rows + rows[:50])
    got = {(r.first_day.day, r.last_day.day): r.users for r in usage.users_of_ranges(usage.daily_users(sessions)).collect()}
    want = {(1, 1): 300, (1, 2): 400, (1, 5): 700, (2, 2): 300, (2, 5): 600, (5, 5): 300}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    assert usage.users_of_ranges(usage.daily_users(sessions.where("false"))).collect() == []


def test_changes_between_versions(spark):
    columns = "session_id string, user_id string, device string"
    old = spark.createDataFrame([("same", "u", None), ("gone", "u", "tv"), ("new device", "u", None), ("new user", "u", "x")], columns)
    new = spark.createDataFrame([("same", "u", None), ("new device", "u", "tv"), ("new user", "U", "x"), ("more", "v", None)], columns)
    got = {tuple(r) for r in usage.table_changes(old, new, "session_id").collect()}
    assert got == {("gone", "deleted", "u", "tv"), ("new device", "changed", "u", "tv"), ("new user", "changed", "U", "x"),
                   ("more", "inserted", "v", None)}


def test_retention_of_weekly_cohorts(spark):
    sessions = _sessions(spark, [("a", "08-03 00:00", "08-03 01:00"), ("a", "08-09 23:59", "08-10 00:10"), ("a", "08-17 10:00", "08-17 11:00"),
                                 ("b", "08-05 10:00", "08-05 11:00"), ("c", "08-10 00:00", "08-10 01:00")])
    got = {tuple(r) for r in usage.retention(sessions).collect()}
    assert got == {(dt.date(2026, 8, 3), 0, 2, 1.0), (dt.date(2026, 8, 3), 2, 1, 0.5), (dt.date(2026, 8, 10), 0, 1, 1.0)}


def test_rollup_tells_subtotals_from_missing_values(spark):
    tickets = spark.createDataFrame([
        ("1", "u", "open", "refund", at("08-31 23:00"), at("09-01 01:00")), ("2", "u", "open", None, at("09-01 00:00"), at("09-01 04:00")),
        ("3", "u", "Open", "refund", at("08-01 00:00"), at("07-31 23:00"))], C.TICKETS.schema)
    got = {(r.status, r.issue_type, r.month and r.month.month, r.totalled): (r.tickets_count, r.avg_resolution_hours)
           for r in support_rollup(tickets).collect()}
    assert got[None, None, None, 7] == (3, 5 / 3)
    assert got["open", None, None, 3] == (2, 3.0) and got["open", None, None, 1] == (1, 4.0)
    assert got[None, "refund", 8, 4] == (2, 0.5) and got["Open", "refund", 8, 0] == (1, -1.0)
    assert support_rollup(tickets.where("false")).collect() == []


def _documents(spark, rows):
    """rows: (insert day of August, place in it, session, pages)"""
    def object_id(day, place):
        return f"{int(dt.datetime(2026, 8, day, tzinfo=dt.timezone.utc).timestamp()):08x}{place:016x}"
    return spark.createDataFrame([(object_id(d, n), s, "u", at("08-01 10:00"), at("08-01 11:00"), pages, None, ["a"]) for d, n, s, pages in rows],
                                 C.SESSIONS.document_schema.replace("device string, ", "")
                                 .replace("pages_visited array<string>", "pages_visited array<string>, device string"))


def test_compaction_keeps_what_readers_see(spark, scratch):
    docs = _documents(spark, [(1, 1, "a", ["x", "y"]), (1, 2, "a", ["x"]), (2, 1, "a", ["x", "y", "z"]), (2, 2, "b", []), (3, 1, "b", None)])
    none = {spec: spark.createDataFrame([], spec.document_schema) for spec in (C.EVENTS, C.TICKETS)}
    store = TableStore(spark, scratch + "/store")
    upkeep.backfill(store, [(C.SESSIONS, docs), *none.items()])
    growth = {r.table_name: tuple(r)[1:] for r in upkeep.version_growth(store).collect()}
    assert growth["user_sessions"] == (3, 2, 1 / 3) and growth["session_pages"] == (4, 3, 0.25) and growth["event_logs"] == (0, 0, None)

    before = sorted(map(tuple, C.read_child(store, C.SESSIONS, "session_pages").collect()))
    folders = store.tables()["user_sessions"]
    assert {tuple(r) for r in upkeep.compact_tables(store).collect() if r.table_name == "user_sessions"} == {("user_sessions", 3, 2)}
    assert sorted(map(tuple, C.read_child(store, C.SESSIONS, "session_pages").collect())) == before
    assert not any(store._fs.exists(store._Path(f)) for f in folders)
    assert all(r.rows_before == r.rows_after for r in upkeep.compact_tables(store).collect())
    C.load(store, [(C.SESSIONS, docs)])  # an old batch again
    assert sorted(map(tuple, C.read_child(store, C.SESSIONS, "session_pages").collect())) == before


def test_reading_sessions_leaves_their_arrays_unread(spark, scratch):
    store = TableStore(spark, scratch + "/store")
    C.load(store, [(C.SESSIONS, _documents(spark, [(1, 1, "a", ["x"])]))])
    plan = C.read_stored(store, C.SESSIONS)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "pages_visited" not in plan and "actions" not in plan
