from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows, duckdb_over
from pyspark.sql import functions as F

from kiln.functions.time import parse_day_first
from kiln.plans import temperature as T
from kiln.plans import temperature_sql as S

ORACLE_CASES = [
    (T.indoor_temp_quantiles, S.INDOOR_TEMP_QUANTILES_SQL),
    (T.temperature_clean, S.TEMPERATURE_CLEAN_SQL),
    (T.daily_indoor_mean, S.DAILY_INDOOR_MEAN_SQL),
    (T.hottest_days, S.HOTTEST_DAYS_SQL),
    (T.coldest_days, S.COLDEST_DAYS_SQL),
    (T.temperature_extremes, S.TEMPERATURE_EXTREMES_SQL),
    (T.room_daily_trimmed_mean, S.ROOM_DAILY_TRIMMED_MEAN_SQL),
    (T.reading_drop_report, S.READING_DROP_REPORT_SQL),
    (T.trailing_window_bounds, S.TRAILING_WINDOW_BOUNDS_SQL),
    (T.reading_date_failures, S.READING_DATE_FAILURES_SQL),
    (T.temperature_full_load, S.TEMPERATURE_FULL_LOAD_SQL),
    (T.temperature_tail_append, S.TEMPERATURE_TAIL_APPEND_SQL),
    (T.temperature_tail_replace, S.TEMPERATURE_TAIL_REPLACE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
def test_matches_sql(spark, sf001, job, sql):
    con = duckdb_over(sf001)
    assert assert_same_rows(job(spark, sf001), con, sql) > 0


def _write_readings(spark, folder, rows):
    schema = "id string, room_id string, noted_date string, temp double, out_in string"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/sensor_readings.parquet")
    return folder


def test_quantiles_interpolate_and_trim(spark, scratch):
    rows = [(f"r{i}", "room", "1-1-2024 10:00", t, "In") for i, t in enumerate([10.0, 20.0, 30.0, 40.0])]
    rows += [("o1", "room", "bad", 500.0, "Out"), ("n1", "room", "2-1-2024 0:00", float("nan"), "In"),
             ("n2", "room", None, None, "In"), ("l1", "room", "1-1-2024 1:00", 1000.0, "in")]
    d = _write_readings(spark, scratch, rows)
    q = T.indoor_temp_quantiles(spark, d).first()
    assert (q.readings, q.q05, q.q95) == (4, 11.5, 38.5)
    kept = sorted(r.temp for r in T.temperature_clean(spark, d).collect())
    assert kept == [20.0, 30.0]
    report = {r.reason: r.rows for r in T.reading_drop_report(spark, d).collect()}
    assert report == {"kept": 2, "below_band": 1, "above_band": 1, "no_temp": 2, "not_indoor": 2}


def test_constant_column_keeps_every_row(spark, scratch):
    rows = [(f"r{i}", "room", "3-4-2020 9:05", 21.0, "In") for i in range(7)]
    d = _write_readings(spark, scratch, rows)
    assert T.temperature_clean(spark, d).count() == 7
    day = T.daily_indoor_mean(spark, d).first()
    assert day.noted_date == dt.date(2020, 4, 3) and day.temp == 21.0


def test_bad_indoor_date_fails_but_outdoor_does_not(spark, scratch):
    good = [(f"r{i}", "room", "03-04-2020 10:00", 20.0 + i, "In") for i in range(5)]
    d = _write_readings(spark, scratch, good + [("x", "room", "2020-04-03 10:00", 1.0, "Out")])
    assert T.hottest_days(spark, d).count() == 1
    d2 = _write_readings(spark, scratch, good + [("x", "room", "31-02-2020 10:00", 1.0, "In")])
    with pytest.raises(T.BadIndoorDates):
        T.hottest_days(spark, d2)
    fails = T.reading_date_failures(spark, d2).collect()
    assert [(r.id, r.indoor) for r in fails] == [("x", True)]


def test_ties_go_to_earlier_dates(spark, scratch):
    rows = [(f"r{i}", "room", f"{i}-1-2024 12:00", 30.0, "In") for i in range(1, 7)]
    d = _write_readings(spark, scratch, rows)
    hot = T.hottest_days(spark, d).orderBy("rank").collect()
    assert [r.noted_date.day for r in hot] == [1, 2, 3, 4, 5]
    assert [r.rank for r in hot] == [1, 2, 3, 4, 5]


def test_tail_append_duplicates_and_replace_is_idempotent(spark, scratch):
    rows = [(f"r{i}", "room", f"{i}-1-2024 12:00", 30.0, "In") for i in range(1, 11)]
    d = _write_readings(spark, scratch, rows)
    assert T.temperature_tail_append(spark, d).count() == 14
    assert T.temperature_tail_replace(spark, d).count() == 10
    b = T.trailing_window_bounds(spark, d).first()
    assert (b.latest_date, b.border_date, b.window_rows) == (dt.date(2024, 1, 10), dt.date(2024, 1, 7), 4)


def test_exact_quantiles_of_many_distinct_values(spark):
    from kiln.operators.series import exact_quantiles
    df = spark.range(0, 200_001).selectExpr("cast(id * 7 % 200001 as double) as v")
    n, (q05, q95, q) = exact_quantiles(df, "v", [0.05, 0.95, 0.333])
    assert (n, q05, q95) == (200_001, 10_000.0, 190_000.0)
    assert abs(q - 66_600.0) < 1e-9


def test_exact_quantile_between_heavy_ties(spark):
    from kiln.operators.series import exact_quantiles
    # 50,000 rows of 1.0 below the 5 % position and 950,000 of 2.0 above it
    df = spark.range(0, 1_000_000).selectExpr("if(id < 50000, 1.0D, 2.0D) as v")
    n, (q,) = exact_quantiles(df, "v", [0.05])
    assert n == 1_000_000 and abs(q - 1.95) < 1e-9


def test_days_with_equal_readings_rank_by_date(spark, scratch):
    # sums of these doubles depend on their order
    orders = [(0.1, 0.2, 0.3), (0.3, 0.2, 0.1), (0.2, 0.3, 0.1), (0.1, 0.3, 0.2), (0.3, 0.1, 0.2), (0.2, 0.1, 0.3)]
    rows = [(f"r{day}-{i}", "room", f"{day}-1-2024 1{i}:00", temp, "In")
            for day, temps in enumerate(orders, 1) for i, temp in enumerate(temps)]
    d = _write_readings(spark, scratch, rows)
    for days in (T.hottest_days(spark, d), T.coldest_days(spark, d)):
        assert [(r.rank, r.noted_date.day) for r in days.orderBy("rank").collect()] == [(i, i) for i in range(1, 6)]


def test_extreme_day_files(spark, scratch, monkeypatch):
    folder = f"{scratch}/extremes"
    monkeypatch.setattr(T, "new_run_dir", lambda *_: folder)
    rows = [(f"r{day}", "room", f"{day}-1-2024 12:00", 20.0 + min(day, 6), "In") for day in range(1, 9)]
    rows += [("lo", "room", "1-1-2024 13:00", -90.0, "In"), ("hi", "room", "8-1-2024 13:00", 90.0, "In")]  # trimmed
    T.temperature_extremes(spark, _write_readings(spark, scratch, rows)).collect()
    hot, cold = ([tuple(r) for r in spark.read.csv(f"{folder}/{name}", header=True).collect()] for name in ("hottest_days", "coldest_days"))
    assert hot == [("2024-01-06", "26.0"), ("2024-01-07", "26.0"), ("2024-01-08", "26.0"), ("2024-01-05", "25.0"), ("2024-01-04", "24.0")]
    assert cold == [("2024-01-01", "21.0"), ("2024-01-02", "22.0"), ("2024-01-03", "23.0"), ("2024-01-04", "24.0"), ("2024-01-05", "25.0")]


def test_replacing_the_tail_clears_dates_without_new_rows(spark, scratch):
    day = dt.date(2024, 1, 1)
    old = spark.createDataFrame([(float(n), day + dt.timedelta(days=n)) for n in range(10)], "temp double, noted_date date")
    T.full_load(spark, old, f"{scratch}/table")
    new = spark.createDataFrame([(70.0, dt.date(2024, 1, 8)), (71.0, dt.date(2024, 1, 10)), (72.0, dt.date(2024, 1, 2))],
                                "temp double, noted_date date")
    for _ in range(2):
        T.replace_tail(new, f"{scratch}/table")
        got = {r.noted_date.day: r.temp for r in T._read_temperature_table(spark, f"{scratch}/table").collect()}
        # 7 to 10 January is the window; 7 and 9 have no new rows, 2 lies outside
        assert got == {1: 0.0, 2: 1.0, 3: 2.0, 4: 3.0, 5: 4.0, 6: 5.0, 8: 70.0, 10: 71.0}


def test_window_bounds_without_cleaned_dates(spark, scratch):
    d = _write_readings(spark, scratch, [("o", "room", "1-1-2024 10:00", 20.0, "Out")])
    b = T.trailing_window_bounds(spark, d).collect()
    assert [(r.latest_date, r.border_date, r.window_rows) for r in b] == [(None, None, 0)]
    assert T.temperature_tail_append(spark, d).count() == 0


def test_day_first_text_is_matched_once_and_cut_without_patterns(spark):
    texts = {"1-2-2024 3:04": "2024-02-01 03:04:00", "29-02-2024 23:59": "2024-02-29 23:59:00", "29-2-2023 1:1": None, "1-1-2024 24:00": None,
             "1-1-2024 1:60": None, "1-1-2024  1:1": None, "1-1-2024 1:1\n": None, "1-1-2024-1:1": None, "1-1-2024": None, " ": None, "": None, None: None}
    parsed = spark.createDataFrame([(t,) for t in texts], "noted string").select("noted", parse_day_first(F.col("noted")).cast("string").alias("at"))
    assert {r.noted: r["at"] for r in parsed.collect()} == texts
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "split(" not in plan
