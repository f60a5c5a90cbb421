"""Hand-written room temperatures, made up for these tests."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics

from kiln.plans import sensors

ROWS = "id string, room_id string, noted_at timestamp_ntz, temp double"


def at(day, hour, minute=0):
    return dt.datetime(2026, 8, day, hour, minute)


def test_hours_carry_the_last_reading(spark):
    rows = [("a", "r", at(1, 21, 5), 20.0), ("c", "r", at(1, 21, 50), 21.0), ("b", "r", at(1, 21, 50), 99.0), ("d", "r", at(2, 6), 5.0),
            ("d", "r", at(2, 6), 5.0), ("e", "other", at(1, 0, 59), -3.5)]
    got = [tuple(r) for r in sensors.hourly_filled(spark.createDataFrame(rows, ROWS)).orderBy("room_id", "hour").collect()]
    start = at(1, 21)
    assert got == [("other", at(1, 0), -3.5, 0), *(("r", start + dt.timedelta(hours=h), 21.0, h) for h in range(7)),
                   ("r", at(2, 4), None, None), ("r", at(2, 5), None, None), ("r", at(2, 6), 5.0, 0)]


def test_outliers_equal_a_median_of_each_window(spark):
    rng = random.Random(2)
    rows = [(f"{room}{i}", room, at(1, 0) + dt.timedelta(minutes=rng.randrange(4 * 1440)), rng.choice([20.0, 20.5, 21.0, 31.0, 31.5, -40.0, 150.0]))
            for room in "xy" for i in range(400)]
    rows += [("first", "z", at(1, 12), 0.0), ("edge", "z", at(2, 12), 10.0), ("far", "z", at(2, 12, 1), 20.1), ("late", "z", at(3, 12, 2), 99.0)]
    want = set()
    for i, room, when, temp in rows:
        window = [t for _, r, w, t in rows if r == room and dt.timedelta(0) < when - w <= dt.timedelta(days=1)]
        if window and abs(temp - statistics.median(window)) > 10 + 1e-9:
            want.add((i, room, when, temp, statistics.median(window)))
    table = spark.createDataFrame(rows + rows[:30], ROWS).repartition(5)
    got = sensors.rolling_outliers(table).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {r.id for r in got if r.room_id == "z"} == {"far"}


def test_odd_readings_among_outliers(spark):
    inf = math.inf
    rows = [("a", "r", at(1, 1), 20.0), ("b", "r", at(1, 2), inf), ("c", "s", at(1, 1), inf), ("d", "s", at(1, 2), inf), ("e", "s", at(2, 3), 0.0),
            ("f", None, at(1, 1), 20.0), ("g", None, at(1, 2), 50.0), ("h", "t", at(1, 1), 20.0), ("h", "t", at(1, 1), 20.0), ("i", "t", at(1, 1), 60.0),
            ("j", "t", at(1, 2), 60.0), ("j", "t", at(1, 2), 60.0)]
    got = {r.id: r.median_temp for r in sensors.rolling_outliers(spark.createDataFrame(rows, ROWS)).collect()}
    # a difference of two infinities is no number, which Spark ranks above every other; h counts once
    assert got == {"b": 20.0, "d": inf, "j": 40.0}


def test_readings_are_dealt_out_once_for_outliers(spark):
    rows = [(f"r{i}", "r", at(1, i), 20.0 + 30 * (i == 9)) for i in range(12)]
    found = sensors.rolling_outliers(spark.createDataFrame(rows, ROWS))
    plan = found._jdf.queryExecution().executedPlan()
    # the readings, for either side of the join; the counts of each day and the day after; the few medians
    assert len(re.findall(r"^\W*Exchange ", plan.toString(), re.MULTILINE)) == 4
    assert [r.id for r in found.collect()] == ["r9"]
    assert "ReusedExchange" in plan.toString()  # both sides take the same readings


def test_no_rows(spark):
    none = spark.createDataFrame([], ROWS)
    assert sensors.hourly_filled(none).collect() == [] and sensors.rolling_outliers(none).collect() == []
