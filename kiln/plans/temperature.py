"""Indoor temperature jobs over the sensor reading log.

The log has one row per CSV line: ``id, room_id, noted_date, temp, out_in``.
A reading is indoor only when ``out_in`` is exactly ``In``; ``noted_date`` is
day-first text (``d-M-yyyy H:m``); NaN temperatures count as missing; a resent
line repeats a row and every copy counts.

Cleaning keeps indoor readings whose temperature lies inside the global
5%-95% quantile band (inclusive, linear interpolation), after checking that
every indoor date parses; one unparseable indoor date fails the job before
anything is written.  The daily means, extremes, loads and reports below all
start from that cleaning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.time import day_first_is_bad, parse_day_first
from kiln.operators.series import (approx_quantiles, daily_mean, quantiles_of_counts, top_k,
                                   trailing_window, value_counts, within_band)
from kiln.sinks.files import write_csv, write_date_partitions
from kiln.sources.files import read_csv
from kiln.workspace import new_run_dir, path_exists, read_table

LOWER_Q, UPPER_Q = 0.05, 0.95
WINDOW_DAYS = 3
TOP_DAYS = 5
INDOOR_LABEL = "In"


class BadIndoorDates(ValueError):
    """Raised when an indoor reading carries a date that does not parse."""


def readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def read_readings_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Readings exported as headed CSV, types inferred; the ``out/in`` column
    of such exports is renamed ``out_in``.  ``noted_date`` stays text, so the
    strict day-first check still sees what was written."""
    df = read_csv(spark, path, infer=True, options={"mode": "PERMISSIVE"})
    if "out/in" in df.columns:
        df = df.withColumnRenamed("out/in", "out_in")
    return df.withColumn("noted_date", F.col("noted_date").cast("string")) \
             .withColumn("temp", F.col("temp").cast("double"))


def is_indoor(out_in: Column) -> Column:
    return F.coalesce(out_in == F.lit(INDOOR_LABEL), F.lit(False))


def clean_temp(temp: Column) -> Column:
    """NaN counts as a missing reading."""
    return F.when(~F.isnan(temp), temp)


def indoor_readings(readings: DataFrame) -> DataFrame:
    return (readings.where(F.col("out_in") == F.lit(INDOOR_LABEL))
                    .withColumn("temp", clean_temp(F.col("temp"))))


@dataclass
class Cleaned:
    """Cleaned indoor readings plus the trim band they were cut with."""

    rows: DataFrame          # id, room_id, noted_date (date), temp, out_in
    readings: int            # indoor rows with a temperature
    q05: float | None
    q95: float | None


def indoor_band(readings: DataFrame, check_dates: bool) -> tuple[int, float | None, float | None]:
    """Count indoor temperatures, optionally gate on their dates, and find the
    band; one scan of the log does all three."""
    checks = {"bad": F.count_if(day_first_is_bad(F.col("noted_date")))} if check_dates else {}
    counts = value_counts(indoor_readings(readings), "temp", **checks)
    if check_dates and (bad := counts.agg(F.sum("bad")).first()[0]):
        raise BadIndoorDates(f"{bad} indoor readings have an unparseable noted_date")
    n, (q05, q95) = quantiles_of_counts(counts, [LOWER_Q, UPPER_Q])
    return n, q05, q95


def clean_readings(readings: DataFrame) -> Cleaned:
    """Indoor filter, date check, 5-95% trim; every column kept, date as a date."""
    n, q05, q95 = indoor_band(readings, check_dates=True)
    rows = (indoor_readings(readings)
            .where(within_band(F.col("temp"), q05, q95))
            .select("id", "room_id",
                    parse_day_first(F.col("noted_date")).cast("date").alias("noted_date"),
                    "temp", "out_in"))
    return Cleaned(rows, n, q05, q95)


# --------------------------------------------------------------------------- reports

def indoor_temp_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 5% and 95% quantiles of all indoor temperatures: the trim band."""
    readings = readings_table(spark, tables_dir)
    band = indoor_band(readings, check_dates=False)
    return spark.createDataFrame([band], "readings bigint, q05 double, q95 double")


def approx_indoor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass sketch of the trim band for very large logs (1% rank error)."""
    indoor = indoor_readings(readings_table(spark, tables_dir))
    q = approx_quantiles(indoor, "temp", [LOWER_Q, UPPER_Q], accuracy=1000)
    return q.select(F.col("readings").cast("bigint"),
                    F.when(F.col("readings") > 0, F.col("q0")).alias("q05"),
                    F.when(F.col("readings") > 0, F.col("q1")).alias("q95"))


def temperature_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage cleaned indoor readings as a headed CSV; return the cleaned rows."""
    cleaned = clean_readings(readings_table(spark, tables_dir)).rows
    write_csv(cleaned, new_run_dir(spark, "temperature-clean"))
    return cleaned


def daily_indoor_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned indoor temperature per calendar day."""
    cleaned = clean_readings(readings_table(spark, tables_dir)).rows
    return daily_mean(cleaned, "noted_date", "temp").select("noted_date", "temp")


def room_daily_trimmed_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cleaned indoor temperature and reading count per room and day;
    the trim band is global over all rooms."""
    cleaned = clean_readings(readings_table(spark, tables_dir)).rows
    return (daily_mean(cleaned, "noted_date", "temp", "room_id")
            .select("room_id", "noted_date", "temp", F.col("readings").cast("bigint")))


def _extreme_days(cleaned: DataFrame, hottest: bool) -> DataFrame:
    daily = daily_mean(cleaned, "noted_date", "temp")
    return top_k(daily, "temp", TOP_DAYS, descending=hottest, tie_break="noted_date") \
        .select("rank", "noted_date", "temp")


def hottest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five days with the highest trimmed daily mean (ties: earlier first)."""
    return _extreme_days(clean_readings(readings_table(spark, tables_dir)).rows, hottest=True)


def coldest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five days with the lowest trimmed daily mean (ties: earlier first)."""
    return _extreme_days(clean_readings(readings_table(spark, tables_dir)).rows, hottest=False)


def temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole job: clean, average by day, write the hottest and coldest five days
    as two CSV files (``noted_date,temp``) and return both, tagged by ``kind``."""
    cleaned = clean_readings(readings_table(spark, tables_dir)).rows
    out = new_run_dir(spark, "temperature-extremes")
    # one row per day: staged once, then ranked twice without rescanning the log
    daily_mean(cleaned, "noted_date", "temp").select("noted_date", "temp").write.parquet(f"{out}/daily")
    daily = spark.read.parquet(f"{out}/daily")
    hot = top_k(daily, "temp", TOP_DAYS, descending=True, tie_break="noted_date")
    cold = top_k(daily, "temp", TOP_DAYS, descending=False, tie_break="noted_date")
    for name, days in (("hottest_days", hot), ("coldest_days", cold)):
        write_csv(days.select("rank", "noted_date", "temp"), f"{out}/{name}", single_file=True,
                  order_by=["rank"], columns=["noted_date", "temp"])
    return (hot.select(F.lit("hottest").alias("kind"), "rank", "noted_date", "temp")
            .unionByName(cold.select(F.lit("coldest").alias("kind"), "rank", "noted_date", "temp")))


def reading_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading counted under what the cleaning does with it."""
    readings = readings_table(spark, tables_dir)
    _, q05, q95 = indoor_band(readings, check_dates=False)
    temp = clean_temp(F.col("temp"))
    reason = (F.when(~is_indoor(F.col("out_in")), "not_indoor")
               .when(temp.isNull(), "no_temp")
               .when(temp < F.lit(q05), "below_band")
               .when(temp > F.lit(q95), "above_band")
               .otherwise("kept"))
    return readings.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def trailing_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest cleaned date, the window border three days earlier, and how many
    cleaned rows fall in the window."""
    cleaned = clean_readings(readings_table(spark, tables_dir)).rows
    dated = cleaned.where(F.col("noted_date").isNotNull()).select("noted_date")
    window, latest = trailing_window(dated, "noted_date", WINDOW_DAYS)
    return window.agg(F.count(F.lit(1)).cast("bigint").alias("window_rows")).select(
        latest.alias("latest_date"), F.date_sub(latest, WINDOW_DAYS).alias("border_date"), "window_rows")


def reading_date_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading whose present noted_date is not a valid day-first timestamp."""
    readings = readings_table(spark, tables_dir)
    return readings.where(day_first_is_bad(F.col("noted_date"))).select(
        "id", "noted_date", "out_in", is_indoor(F.col("out_in")).alias("indoor"))


# --------------------------------------------------------------------------- loads

TABLE_SCHEMA = "temp double, noted_date date"


def _read_temperature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(path).select("noted_date", "temp")


def create_temperature_table(spark: SparkSession, path: str) -> None:
    """Create the (date-partitioned) temperature table if it is absent."""
    if not path_exists(spark, path):
        spark.createDataFrame([], TABLE_SCHEMA).write.mode("ignore").partitionBy("noted_date").parquet(path)


def full_load(spark: SparkSession, cleaned: DataFrame, path: str) -> None:
    """Create if absent, truncate, and load every cleaned ``(noted_date, temp)``."""
    create_temperature_table(spark, path)
    write_date_partitions(cleaned.select("temp", "noted_date"), path, "noted_date", mode="overwrite")


def tail_rows(cleaned: DataFrame) -> DataFrame:
    rows, _ = trailing_window(cleaned.where(F.col("noted_date").isNotNull()), "noted_date", WINDOW_DAYS)
    return rows.select("temp", "noted_date")


def append_tail(cleaned: DataFrame, path: str) -> None:
    """Append the trailing window again (the window rows end up twice)."""
    write_date_partitions(tail_rows(cleaned), path, "noted_date", mode="append")


def replace_tail(cleaned: DataFrame, path: str) -> None:
    """Replace all dates of the trailing window by the cleaned rows for them;
    idempotent.  A date of the window without cleaned rows ends up empty."""
    spark, rows = cleaned.sparkSession, tail_rows(cleaned)
    write_date_partitions(rows, path, "noted_date", mode="overwrite", replace_partitions_only=True)
    loaded = {r.noted_date for r in rows.select("noted_date").distinct().collect()}  # at most the window's dates
    for day in (max(loaded) - timedelta(days=n) for n in range(WINDOW_DAYS + 1)) if loaded else ():
        partition = f"{path}/noted_date={day}"
        if day not in loaded and path_exists(spark, partition):
            spark.createDataFrame([], "temp double").write.mode("overwrite").parquet(partition)


def staged_cleaning(spark: SparkSession, readings: DataFrame, folder: str) -> DataFrame:
    """Clean once and keep ``(noted_date, temp)`` in ``folder``; the full and
    window loads then read this small copy instead of rescanning the log."""
    clean_readings(readings).rows.select("noted_date", "temp").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def temperature_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load of cleaned readings into the temperature table; returns its contents."""
    path = new_run_dir(spark, "temperature-table")
    cleaned = staged_cleaning(spark, readings_table(spark, tables_dir), f"{path}-cleaned")
    full_load(spark, cleaned, path)
    return _read_temperature_table(spark, path)


def temperature_tail_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then append the last four dates again (window rows twice)."""
    path = new_run_dir(spark, "temperature-table")
    cleaned = staged_cleaning(spark, readings_table(spark, tables_dir), f"{path}-cleaned")
    full_load(spark, cleaned, path)
    append_tail(cleaned, path)
    return _read_temperature_table(spark, path)


def temperature_tail_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full load, then the idempotent window load (run twice to show it)."""
    path = new_run_dir(spark, "temperature-table")
    cleaned = staged_cleaning(spark, readings_table(spark, tables_dir), f"{path}-cleaned")
    full_load(spark, cleaned, path)
    replace_tail(cleaned, path)
    replace_tail(cleaned, path)
    return _read_temperature_table(spark, path)


STAGED_SCHEMA = "id string, room_id string, noted_date date, temp double, out_in string"


def load_csv_log(spark: SparkSession, log: str, out: str) -> DataFrame:
    """Whole job: read a headed CSV log, stage the cleaned rows as CSV with ISO
    dates, load the temperature table from that file alone and append the
    trailing window again.  Returns, for each date of the indoor rows, how many
    were read, staged and loaded."""
    readings = read_readings_csv(spark, log)
    write_csv(clean_readings(readings).rows, f"{out}/staged")
    staged = read_csv(spark, f"{out}/staged", STAGED_SCHEMA, options={"dateFormat": "yyyy-MM-dd"})
    full_load(spark, staged, f"{out}/table")
    # the table now holds the staged rows by date, so only its last dates are read for the window
    append_tail(_read_temperature_table(spark, f"{out}/table"), f"{out}/table")

    indoor = indoor_readings(readings).select(parse_day_first(F.col("noted_date")).cast("date").alias("noted_date"))
    counted = None
    for name, rows in (("indoor", indoor), ("staged", staged), ("loaded", _read_temperature_table(spark, f"{out}/table"))):
        part = rows.select("noted_date", F.lit(name).alias("step"))
        counted = part if counted is None else counted.unionByName(part)
    return counted.groupBy("noted_date").agg(*[F.count_if(F.col("step") == name).alias(f"{name}_rows") for name in ("indoor", "staged", "loaded")])
