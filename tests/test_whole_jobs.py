"""Jobs that start from the files users have, and reports over several tables.
All inputs are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from kiln.plans import collections as C
from kiln.plans import food_prices as P
from kiln.plans import marts as M
from kiln.plans import temperature as T
from kiln.sinks.files import write_collection

T0 = dt.datetime(2026, 8, 1, 10, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _sessions(spark, rows):
    """(_id, session, user, start, end, pages, actions)"""
    return spark.createDataFrame([(i, s, u, a, b, p, None, c) for i, s, u, a, b, p, c in rows], C.SESSIONS.document_schema.replace(
        "device string, pages_visited array<string>", "pages_visited array<string>, device string"))


def test_csv_log_is_staged_loaded_and_reconciled(spark, scratch):
    lines = ["id,room_id,noted_date,temp,out/in"]
    lines += [f"r{d}-{i},room,{d}-1-2024 {i}:05,{20 + i % 3},In" for d in range(1, 9) for i in range(5)]
    lines += ["lo,room,1-1-2024 9:00,-127,In", "hi,room,08-01-2024 09:00,255,In", "nan,room,5-1-2024 9:00,NaN,In",
              "out,room,n/a,3,Out", "none,room,,21,In"]
    with open(f"{scratch}/log.csv", "w") as f:
        f.write("\n".join(lines) + "\n")
    for _ in range(2):
        rows = T.load_csv_log(spark, f"{scratch}/log.csv", f"{scratch}/out").collect()
        got = {r.noted_date and r.noted_date.day: (r.indoor_rows, r.staged_rows, r.loaded_rows) for r in rows}
        assert got == {None: (1, 1, 1), 1: (6, 5, 5), 2: (5, 5, 5), 3: (5, 5, 5), 4: (5, 5, 5), 5: (6, 5, 10), 6: (5, 5, 10),
                       7: (5, 5, 10), 8: (6, 5, 10)}
    with open(f"{scratch}/log.csv", "a") as f:
        f.write("bad,room,2024-01-01,21,In\n")
    with pytest.raises(T.BadIndoorDates):
        T.load_csv_log(spark, f"{scratch}/log.csv", f"{scratch}/out")


def test_log_window_is_read_from_the_loaded_table(spark, scratch, monkeypatch):
    """The table keeps its dates apart, so the trailing window needs no further pass over the staged file."""
    with open(f"{scratch}/log.csv", "w") as f:
        f.write("\n".join(["id,room_id,noted_date,temp,out/in", *(f"r{d},room,{d}-1-2024 1:05,20,In" for d in range(1, 9)), "none,room,,20,In"]) + "\n")
    read, append = [], T.append_tail
    monkeypatch.setattr(T, "append_tail", lambda rows, path: (read.extend(rows.inputFiles()), append(rows, path)))
    T.load_csv_log(spark, f"{scratch}/log.csv", f"{scratch}/out")
    assert read and all(f"{scratch}/out/table/noted_date=" in path for path in read)


@pytest.mark.parametrize("line, want", [("a,room,n/a,20,Out", []), ("a,room,,20,In", [(None, 1, 1, 1)]), ("a,room,1-1-2024 1:05,,In", [(dt.date(2024, 1, 1), 1, 0, 0)])])
def test_log_without_staged_dates(spark, scratch, line, want):
    with open(f"{scratch}/log.csv", "w") as f:
        f.write(f"id,room_id,noted_date,temp,out/in\n{line}\n")
    for _ in range(2):
        assert [tuple(r) for r in T.load_csv_log(spark, f"{scratch}/log.csv", f"{scratch}/out").collect()] == want


def test_exports_become_plain_tables_and_marts(spark, scratch):
    sessions = _sessions(spark, [("1", "a", "u", T0, at(10), ["/x", "/y"], ["c"]), ("2", "b", "u", T0, at(20), [], []),
                                 ("3", "bad", None, T0, T0, [], [])])
    events = spark.createDataFrame([("1", "e", T0, "click", None)], C.EVENTS.document_schema)
    tickets = spark.createDataFrame([("1", "t", "u", "open", "pay", T0, at(90), [("user", "Ünïcode \"x\"", at(1))])], C.TICKETS.document_schema)
    exports = {name: write_collection(df, f"{scratch}/{name}") for name, df in
               (("session_docs", sessions), ("event_docs", events), ("ticket_docs", tickets))}
    for _ in range(2):
        rows = [tuple(r) for r in M.publish_marts(spark, exports, f"{scratch}/out").collect()]
        # the first session weighs 2 x 1, the second 1
        assert sorted(rows) == [("support_stats", None, "open", "pay", None, None, None, None, 1, 1.5),
                                ("user_activity", "u", None, None, 2, 800.0, 2, 1, None, None)]
    sizes = {t: spark.read.parquet(f"{scratch}/out/{t}").count() for t in C.TABLE_CONSTRAINTS}
    assert sizes == {"user_sessions": 2, "session_pages": 2, "session_actions": 1, "event_logs": 1, "support_tickets": 1, "ticket_messages": 1}
    assert spark.read.parquet(f"{scratch}/out/ticket_messages").first().message == "Ünïcode \"x\""


def test_latest_session_before_each_ticket(spark):
    days = 24 * 60
    sessions = spark.createDataFrame([
        ("s1", "u", at(0), at(30), ["/a", "/b"]), ("s2", "u", at(10), at(12), []), ("s3", "u", at(10), at(40), ["/c"]),
        ("s4", "u", at(5 * days), at(5 * days + 1), ["/late"]), ("s5", "v", at(0), at(1), ["/v"])],
        "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, pages_visited array<string>")
    tickets = spark.createDataFrame([
        ("before", "u", "pay", at(-1)), ("at start", "u", "pay", at(0)), ("tie", "u", "pay", at(15.5)),
        ("days later", "u", "pay", at(3 * days)), ("same day", "u", "pay", at(5 * days + 1)), ("nobody", "w", "pay", at(1))],
        "ticket_id string, user_id string, issue_type string, created_at timestamp_ntz")
    got = {r.ticket_id: (r.session_id, r.minutes_since_start, r.in_session, r.last_page) for r in M.preceding_sessions(tickets, sessions).collect()}
    assert got == {"before": (None, None, None, None), "at start": ("s1", 0.0, True, "/b"), "tie": ("s3", 5.5, True, "/c"),
                   "days later": ("s3", 3.0 * days - 10, False, "/c"), "same day": ("s4", 1.0, True, "/late"), "nobody": (None, None, None, None)}


def test_page_moves(spark, scratch):
    _sessions(spark, [("1", "a", "u", T0, T0, ["/x", "/x", "/y", "/x", "/y"], []), ("2", "b", "u", T0, T0, ["/x", "/y"], []),
                      ("3", "c", "u", T0, T0, ["/x"], []), ("4", "d", "u", T0, T0, [], [])]).write.parquet(f"{scratch}/session_docs.parquet")
    got = {(r.from_page, r.to_page): (r.moves, r.sessions, r.share) for r in M.page_transitions(spark, scratch).collect()}
    assert got == {("/x", "/x"): (1, 1, 0.25), ("/x", "/y"): (3, 2, 0.75), ("/y", "/x"): (1, 1, 1.0)}


def test_hourly_profile(spark, scratch):
    events = [(str(i), f"e{i}", T0 + dt.timedelta(days=i, hours=h), kind, None) for i, (h, kind) in enumerate(
        [(0, "click"), (0, "click"), (3, "click"), (0, "Click"), (0, "x" * 60)])]
    spark.createDataFrame(events, C.EVENTS.document_schema).write.parquet(f"{scratch}/event_docs.parquet")
    got = {(r.event_type, r.hour): (r.events, r.share) for r in M.event_type_hourly_profile(spark, scratch).collect()}
    assert got == {("click", 10): (2, 0.5), ("click", 13): (1, 0.25), ("Click", 10): (1, 0.25)}


def test_yearly_price_change(spark):
    rows = [("Z", "2015-01-15", "Rice", " 10 "), ("Z", "2015-02-15", "Rice", "+20.0"), ("Z", "2020-01-15", "Rice", "30"), ("Z", "2020-02-30", "Rice", "99"),
            ("Z", "2021-01-15", "Rice", "1e3"), ("Z", "2021-1-15", "Rice", "5"), ("Z", "2020-01-15", "Oil", "0"), ("Z", "2021-01-15", "Oil", "4"), (None, "2020-01-15", "Oil", "7")]
    table = spark.createDataFrame([(c, d, n, "KG", "Retail", "ZAL", p) for c, d, n, p in rows],
                                  "countryiso3 string, date string, commodity string, unit string, pricetype string, currency string, price string")
    got = {(r.countryiso3, r.commodity, r.year): (r.prices, r.mean_price, r.previous_year, r.ratio) for r in P.yearly_change(table).collect()}
    assert got == {("Z", "Rice", 2015): (2, 15.0, None, None), ("Z", "Rice", 2020): (1, 30.0, 2015, 2.0), ("Z", "Oil", 2020): (1, 0.0, None, None),
                   ("Z", "Oil", 2021): (1, 4.0, 2020, None), (None, "Oil", 2020): (1, 7.0, None, None)}


def test_csv_readers_keep_line_breaks_in_fields(spark, scratch):
    from kiln.plans.faces import filter_csv_to_parquet
    with open(f"{scratch}/faces.csv", "w", newline="") as f:
        f.write('age,gender,ethnicity,img_name,pixels\n31,0,1,"a\nb.jpg", 1 2 \n"40 ",1,"",c.jpg,3\n30.9,0,0,d.jpg,4\n')
    got = filter_csv_to_parquet(spark, f"{scratch}/faces.csv", f"{scratch}/adults").collect()
    assert sorted(map(tuple, got)) == [("31", "0", "1", "a\nb.jpg", " 1 2 "), ("40 ", "1", "", "c.jpg", "3")]
    with open(f"{scratch}/prices_2015.csv", "w", newline="") as f:
        f.write(",".join(P.COLUMNS) + '\nZ,2015-01-15,,,"North\nMarket",007' + "," * 11 + "\n")
    (row,) = P.read_price_files(spark, f"{scratch}/prices_2015.csv").collect()
    assert (row.market, row.market_id, row.admin2, row.source_file) == ("North\nMarket", "007", None, "prices_2015.csv")
