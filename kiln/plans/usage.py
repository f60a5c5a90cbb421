"""How the service is used over time: open sessions, active users, returning users, changes.

All reports read the stored sessions table.  Days, weeks and minutes of the
calendar are few, whatever the number of sessions; sums over them may run in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.plans.collections import (SESSIONS, SPLIT_SECONDS, TICKETS, delete_parents, docs_table, expose_tables, fresh_store,
                                    inserted_before, load, read_stored)
from kiln.plans.marts import refresh_mart
from kiln.sinks.store import TableStore
from kiln.sources.files import read_source_table

#: Size of a day's user sketch as a power of two; counts are off by about 0.8 %.
SKETCH_SIZE = 14


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = fresh_store(spark, "usage")
    load(store, [(SESSIONS, docs_table(spark, tables_dir, SESSIONS))])
    return read_stored(store, SESSIONS)


def peak_open(sessions: DataFrame) -> DataFrame:
    """day, peak and peak_at: the most sessions open at one moment of each day.

    A session is open from ``start_time`` up to, not including, ``end_time``.  Starts
    and ends are summed by moment, and the sums run on within each minute from
    what the minutes before it left open, so a busy day uses many tasks.
    """
    def step(at: Column, change: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"))

    real = sessions.where("end_time > start_time")
    steps = real.select(F.explode(F.array(step(F.col("start_time"), 1), step(F.col("end_time"), -1))).alias("s")).select("s.*")
    span = real.agg(F.to_date(F.min("start_time")).alias("first"), F.to_date(F.max("end_time")).alias("last"))
    # sessions that stay open over midnight count from the start of the new day
    midnights = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    steps = steps.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumns(
        {"day": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})

    minute = ["day", "minute"]
    before = Window.orderBy(*minute).rowsBetween(Window.unboundedPreceding, -1)
    carried = steps.groupBy(*minute).agg(F.sum("change").alias("total")).select(
        *minute, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy(*minute).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = steps.join(carried, minute).withColumn("open", F.col("carried") + F.sum("change").over(within)).where("open > 0")
    return counts.groupBy("day").agg(F.max("open").alias("peak"), F.min_by("at", F.struct(-F.col("open"), "at")).alias("peak_at"))


def peak_open_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most sessions open at the same time on each day, and when."""
    return peak_open(_sessions(spark, tables_dir))


def daily_users(sessions: DataFrame) -> DataFrame:
    """One small sketch of the distinct users for each day with sessions."""
    return sessions.groupBy(F.to_date("start_time").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("users"))


def users_of_ranges(summaries: DataFrame) -> DataFrame:
    """first_day, last_day and the estimated distinct users for every range between
    two days of ``summaries``; the sketches of a range are merged day by day."""
    days = sorted(r.day for r in summaries.select("day").collect())
    starts = F.filter(F.lit(days), lambda first: first <= F.col("day")) if days else F.array().cast("array<date>")
    from_start = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = summaries.select(F.explode(starts).alias("first_day"), "day", "users")
    return ranges.select("first_day", F.col("day").alias("last_day"),
                         F.hll_sketch_estimate(F.hll_union_agg("users").over(from_start)).alias("users"))


def active_users_any_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users of every range of days, from stored daily sketches alone."""
    store = fresh_store(spark, "daily-users")
    return users_of_ranges(store.replace("daily_users", daily_users(_sessions(spark, tables_dir))))


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that turn ``old`` into ``new``: the key, change (inserted, changed or
    deleted) and the new values, or the old ones of a deleted row."""
    values = [c for c in new.columns if c != key]
    both = old.select(key, F.struct(*values).alias("old")).join(new.select(key, F.struct(*values).alias("new")), key, "full")
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    found = both.withColumn("change", change).where("change IS NOT NULL").withColumn("row", F.coalesce("new", "old"))
    return found.select(key, "change", *[F.col(f"row.{c}").alias(c) for c in values])


def changes_between(store: TableStore, old: int, new: int) -> DataFrame:
    """Changes of the stored sessions from one commit to another."""
    return table_changes(read_stored(store, SESSIONS, old), read_stored(store, SESSIONS, new), SESSIONS.key)


def session_table_changes(spark: SparkSession, tables_dir: str, user_id: str = "user_7") -> DataFrame:
    """What a second batch of documents and the removal of one user change in the sessions table."""
    docs = docs_table(spark, tables_dir, SESSIONS)
    store = fresh_store(spark, "session-changes")
    load(store, [(SESSIONS, docs.where(inserted_before(SPLIT_SECONDS)))])
    first = store.version()
    load(store, [(SESSIONS, docs.where(~inserted_before(SPLIT_SECONDS)))])
    delete_parents(store, SESSIONS, read_stored(store, SESSIONS).where(F.col("user_id") == user_id))
    return changes_between(store, first, store.version())


def retention(sessions: DataFrame) -> DataFrame:
    """cohort_week, weeks_later, users and share: who of the users that first came in
    one week came back in a later one.  Weeks start on Monday."""
    day = F.to_date("start_time")
    monday = F.date_sub(day, F.weekday(day))
    # one row for each user and week, so a busy user is no large group
    weeks = sessions.select("user_id", monday.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("users"))
    later = F.datediff("week", "cohort_week") / 7
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("users"))).over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", later.cast("int").alias("weeks_later"), "users", (F.col("users") / size).alias("share"))


def user_retention_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of each weekly cohort of users."""
    return retention(_sessions(spark, tables_dir))


PROFILE_SCHEMA = ("user_id string, sessions_count bigint, last_session_at timestamp_ntz, top_page string, tickets_count bigint, "
                  "unresolved_tickets bigint, last_ticket_at timestamp_ntz")


def customer_profiles(sessions: DataFrame, pages: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per user of sessions or tickets: how many, the latest, the page visited most (the
    smaller path of equals), and tickets not closed.  Counts of a side without rows are 0."""
    visits = pages.join(sessions.select("session_id", "user_id"), "session_id").groupBy("user_id", "page_path").agg(F.count(F.lit(1)).alias("n"))
    top = visits.groupBy("user_id").agg(F.min_by("page_path", F.struct(-F.col("n"), "page_path")).alias("top_page"))
    online = sessions.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions_count"), F.max("start_time").alias("last_session_at"))
    asked = tickets.groupBy("user_id").agg(F.count(F.lit(1)).alias("tickets_count"), F.count_if(F.col("status") != "closed").alias("unresolved_tickets"),
                                           F.max("created_at").alias("last_ticket_at"))
    return online.join(top, "user_id", "left").join(asked, "user_id", "full").na.fill(0, ["sessions_count", "tickets_count", "unresolved_tickets"])


def customer_profile_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sessions and tickets, then build the support desk's mart from the stored tables."""
    store = fresh_store(spark, "customer-profiles")
    load(store, [(spec, docs_table(spark, tables_dir, spec)) for spec in (SESSIONS, TICKETS)])
    expose_tables(store, "stored")
    tables = [read_source_table(spark, f"stored_{name}") for name in ("user_sessions", "session_pages", "support_tickets")]
    return refresh_mart(store, "customer_profiles", PROFILE_SCHEMA, customer_profiles(*tables))
