"""Room temperatures by the hour, and readings that do not fit their room.

Both jobs first reduce the log to what a room can hold per minute or hour of the
calendar, so a room with very many readings is no large group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.time import parse_day_first
from kiln.plans.temperature import indoor_readings, readings_table

CARRIED_HOURS = 6
WINDOW_MINUTES = 24 * 60
FAR = 10.0
#: Room for rounding when a difference is compared with ``FAR``.
ROUNDING = 1e-9

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def room_temperatures(readings: DataFrame) -> DataFrame:
    """Indoor readings that name a room, a valid time and a temperature.  A resent
    line repeats its row, so an id may stand here more than once."""
    rows = indoor_readings(readings).withColumn("noted_at", parse_day_first(F.col("noted_date")))
    return rows.where("room_id IS NOT NULL AND noted_at IS NOT NULL AND temp IS NOT NULL").select("id", "room_id", "noted_at", "temp")


def _day(at: str) -> Column:
    return F.unix_date(F.to_date(at))


def hourly_filled(rows: DataFrame) -> DataFrame:
    """One row per room and hour from its first to its last reading: room_id, hour, temp
    and hours_carried.

    An hour has its latest reading, the greatest id among those of one minute; an
    empty hour repeats the last one for up to six hours, and is null after that."""
    hour = (_day("noted_at") * 24 + F.hour("noted_at")).alias("n")
    last = rows.groupBy("room_id", hour).agg(F.max_by("temp", F.struct("noted_at", "id")).alias("temp"))
    following = F.lead("n").over(Window.partitionBy("room_id").orderBy("n"))
    hours = last.withColumn("empty", F.coalesce(following - F.col("n") - 1, F.lit(0))).withColumn("later", F.explode(F.sequence(F.lit(0), "empty")))
    held = F.col("later") <= CARRIED_HOURS
    return hours.select("room_id", (F.expr(_EPOCH) + F.make_dt_interval(hours=F.col("n") + F.col("later"))).alias("hour"),
                        F.when(held, F.col("temp")).alias("temp"), F.when(held, F.col("later")).alias("hours_carried"))


def sensor_hourly_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indoor temperature of every room and hour, without gaps."""
    return hourly_filled(room_temperatures(readings_table(spark, tables_dir)))


def _far_medians(part: pa.Table) -> pa.Table:
    """Median of the preceding 24 hours for each minute of one room's day that holds a
    temperature far from it.  ``part`` counts the readings of each minute and
    temperature, the day before included."""
    part = part.sort_by("minute")
    room, day = part["room_id"][0], part["day"][0].as_py()
    minutes, counts, temps = (part[c].to_numpy() for c in ("minute", "n", "temp"))
    values, place = np.unique(temps, return_inverse=True)
    today = minutes >= day * WINDOW_MINUTES
    asked, row_of = np.unique(minutes[today], return_inverse=True)
    medians, filled = np.zeros(len(asked)), np.zeros(len(asked), dtype=bool)
    held, low, high = np.zeros(len(values), dtype=np.int64), 0, 0
    for i, (leave, enter) in enumerate(zip(np.searchsorted(minutes, asked - WINDOW_MINUTES), np.searchsorted(minutes, asked))):
        np.add.at(held, place[high:enter], counts[high:enter])
        np.subtract.at(held, place[low:leave], counts[low:leave])
        low, high = leave, enter
        running = np.cumsum(held)
        if running[-1]:
            middle = np.searchsorted(running, [(running[-1] - 1) // 2, running[-1] // 2], side="right")
            medians[i], filled[i] = values[middle].mean(), True
    # as in Spark, a difference that is no number (of two infinities) is a large one
    far = filled[row_of] & ~(np.abs(temps[today] - medians[row_of]) <= FAR + ROUNDING)
    found = np.unique(row_of[far])
    return pa.table([pa.array([room.as_py()] * len(found), pa.string()), pa.array(asked[found], pa.int64()), pa.array(medians[found], pa.float64())],
                    names=["room_id", "minute", "median_temp"])


def rolling_outliers(rows: DataFrame) -> DataFrame:
    """Readings more than ten degrees from the median of their room's preceding 24
    hours: id, room_id, noted_at, temp, median_temp.

    The readings are dealt out once, by room and minute.  There the copies of a reading
    meet, and there the medians come back, of the few minutes with a far reading.  Each
    day of a room is a group of its own that also holds the day before it."""
    at = (_day("noted_at").cast("long") * WINDOW_MINUTES + F.hour("noted_at") * 60 + F.minute("noted_at")).alias("minute")
    rows = rows.select("*", at).where("room_id IS NOT NULL AND minute IS NOT NULL").repartition("room_id", "minute")
    # copies of a reading count once
    copy = F.row_number().over(Window.partitionBy("room_id", "minute", "id").orderBy("noted_at", "temp"))
    rows = rows.withColumn("copy", copy).where("copy = 1").drop("copy")
    counts = rows.groupBy("room_id", "minute", "temp").agg(F.count(F.lit(1)).alias("n"))
    day = F.floor(F.col("minute") / WINDOW_MINUTES)
    slices = counts.withColumn("day", F.explode(F.array(day, day + 1)))
    medians = slices.groupBy("room_id", "day").applyInArrow(_far_medians, "room_id string, minute long, median_temp double")
    far = F.abs(F.col("temp") - F.col("median_temp")) > FAR + ROUNDING
    return rows.join(medians, ["room_id", "minute"]).where(far).select("id", "room_id", "noted_at", "temp", "median_temp")


def room_rolling_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspicious indoor readings of the whole log."""
    return rolling_outliers(room_temperatures(readings_table(spark, tables_dir)))
