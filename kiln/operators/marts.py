"""Aggregate marts over the normalized session and ticket tables.

The activity mart was first defined as sessions LEFT JOIN pages LEFT JOIN
actions followed by ``AVG(duration)``, which weights each session by
``max(pages, 1) * max(actions, 1)``, the rows it contributes to that join.
Building the join multiplies rows, so these functions count pages and actions
per session first (one shuffle of the three tables, unioned and combined on
the map side) and apply the weight arithmetically: same numbers, no
row expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.functions.time import interval_micros


def session_fanout(sessions: DataFrame, pages: DataFrame, actions: DataFrame,
                   key: str = "session_id") -> DataFrame:
    """Per session: user, times, page rows, action rows and join fan-out."""
    parts = (sessions.select(key, F.struct("user_id", "start_time", "end_time").alias("s"),
                             F.lit(0).alias("p"), F.lit(0).alias("a"))
             .unionByName(pages.select(key, F.lit(None).cast(
                 "struct<user_id:string,start_time:timestamp_ntz,end_time:timestamp_ntz>").alias("s"),
                 F.lit(1).alias("p"), F.lit(0).alias("a")))
             .unionByName(actions.select(key, F.lit(None).cast(
                 "struct<user_id:string,start_time:timestamp_ntz,end_time:timestamp_ntz>").alias("s"),
                 F.lit(0).alias("p"), F.lit(1).alias("a"))))
    per = (parts.groupBy(key)
           .agg(F.max("s").alias("s"), F.sum("p").cast("bigint").alias("pages"),
                F.sum("a").cast("bigint").alias("actions"))
           .where(F.col("s").isNotNull()))
    w = F.greatest(F.col("pages"), F.lit(1)) * F.greatest(F.col("actions"), F.lit(1))
    return per.select(key, "s.user_id", "s.start_time", "s.end_time", "pages", "actions",
                      w.cast("bigint").alias("joined_rows"))


def fanout_from_arrays(winners: DataFrame, pages_col: str, actions_col: str,
                       key: str = "session_id") -> DataFrame:
    """The same per-session counts straight from each session's arrays, for
    callers that still hold the documents: no explode, no extra shuffle."""
    pages = F.size(pages_col).cast("bigint")
    actions = F.size(actions_col).cast("bigint")
    w = F.greatest(pages, F.lit(1)) * F.greatest(actions, F.lit(1))
    return winners.select(key, "user_id", "start_time", "end_time", pages.alias("pages"),
                          actions.alias("actions"), w.cast("bigint").alias("joined_rows"))


def user_activity(sessions: DataFrame, pages: DataFrame, actions: DataFrame,
                  weighting: str = "join") -> DataFrame:
    """Per user: sessions, mean session seconds, pages visited, actions.

    ``weighting="join"`` reproduces the join-weighted mean
    ``sum(d * w) / sum(w)``; ``weighting="session"`` is the plain mean.
    Durations are summed as exact microseconds and divided once at the end.
    """
    return activity_from_fanout(session_fanout(sessions, pages, actions), weighting)


def activity_from_fanout(per: DataFrame, weighting: str = "join") -> DataFrame:
    """Per-user activity from per-session counts (see ``user_activity``)."""
    micros = interval_micros(F.col("start_time"), F.col("end_time")).cast("decimal(38,0)")
    weight = F.col("joined_rows") if weighting == "join" else F.lit(1)
    if weighting not in ("join", "session"):
        raise ValueError(f"unknown weighting {weighting!r}")
    return (per.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("sessions_count"),
                 F.sum(micros * weight).alias("_dw"),
                 F.sum(weight.cast("decimal(38,0)")).alias("_w"),
                 F.sum("pages").alias("total_pages_visited"),
                 F.sum("actions").alias("total_actions"))
            .select("user_id", "sessions_count",
                    (F.col("_dw").cast("double") / F.col("_w").cast("double") / F.lit(1e6))
                    .alias("avg_session_duration_sec"),
                    F.col("total_pages_visited").cast("bigint"),
                    F.col("total_actions").cast("bigint")))


def resolution_hours(tickets: DataFrame) -> DataFrame:
    """Hours from creation to last update, exact to the microsecond."""
    micros = interval_micros(F.col("created_at"), F.col("updated_at"))
    return tickets.withColumn("_micros", micros)


def support_stats(tickets: DataFrame) -> DataFrame:
    """Per status and issue type: tickets and mean hours to last update.
    Few groups, so partial aggregation leaves one small row per task."""
    return (resolution_hours(tickets)
            .groupBy("status", "issue_type")
            .agg(F.count(F.lit(1)).alias("tickets_count"),
                 F.sum(F.col("_micros").cast("decimal(38,0)")).alias("_us"))
            .select("status", "issue_type", "tickets_count",
                    (F.col("_us").cast("double") / F.col("tickets_count").cast("double")
                     / F.lit(3.6e9)).alias("avg_resolution_hours")))


def support_rollup(tickets: DataFrame) -> DataFrame:
    """Tickets and mean hours to last update for every combination of status, issue type
    and month of creation, and for every subset of these columns.

    A column left out of a subset is null.  ``totalled`` tells these nulls from a null in
    the tickets: its bits 4, 2 and 1 mark the columns left out.  The tickets are summed once,
    and the subtotals are built from those few sums."""
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    sums = resolution_hours(tickets).groupBy("status", "issue_type", month).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_micros").cast("decimal(38,0)")).alias("us"))
    return sums.cube("status", "issue_type", "month").agg(
        F.sum("n").alias("tickets_count"), (F.sum("us").cast("double") / F.sum("n") / F.lit(3.6e9)).alias("avg_resolution_hours"),
        F.grouping_id().cast("int").alias("totalled")).where("tickets_count > 0")
