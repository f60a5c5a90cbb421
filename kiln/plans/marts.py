"""Marts and reports over the normalized session and ticket tables.

The two marts (user activity, support statistics) are loaded, then rebuilt
from the stored tables and replaced on every run; the create-once variant
keeps the first build.  Reports that only read the normalized tables compute
them in-plan from the documents, the same frames a load into empty tables
stores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.functions.time import duration_hours, duration_seconds, interval_micros, object_id_day
from kiln.operators.marts import activity_from_fanout, fanout_from_arrays, support_rollup, support_stats, user_activity
from kiln.operators.merge import latest
from kiln.plans.collections import (EVENTS, SESSIONS, SPLIT_SECONDS, TICKETS, VERSION, docs_table,
                                    fresh_store, inserted_before, load, load_in_order, normalized_frames,
                                    current, delete_parents, read_normalized, read_stored, winners)
from kiln.sinks.files import write_date_partitions, write_parquet
from kiln.sinks.store import TableStore
from kiln.sources.files import read_collection
from kiln.workspace import new_run_dir

USER_ACTIVITY_SCHEMA = ("user_id string, sessions_count bigint, avg_session_duration_sec double, "
                        "total_pages_visited bigint, total_actions bigint")
SUPPORT_STATS_SCHEMA = "status string, issue_type string, tickets_count bigint, avg_resolution_hours double"


def _session_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded version of every session, arrays included (one aggregation)."""
    return winners(docs_table(spark, tables_dir, SESSIONS), SESSIONS)


def _session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fanout_from_arrays(_session_winners(spark, tables_dir), "pages_visited", "actions")


def _tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_frames(docs_table(spark, tables_dir, TICKETS), TICKETS)["support_tickets"]


def refresh_mart(store: TableStore, name: str, schema: str, mart: DataFrame) -> DataFrame:
    """Create the mart if absent, then replace its whole content."""
    store.create_if_absent({name: schema})
    return store.replace(name, mart.select(*[c.split(" ")[0] for c in schema.split(", ")]))


def _loaded_sessions(spark: SparkSession, tables_dir: str) -> TableStore:
    store = fresh_store(spark, "session-marts")
    load(store, [(SESSIONS, docs_table(spark, tables_dir, SESSIONS))])
    return store


def user_activity_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user activity mart with the join-weighted mean session length,
    rebuilt from the stored tables and replaced on every run."""
    store = _loaded_sessions(spark, tables_dir)
    fanout = fanout_from_arrays(current(store, SESSIONS), "pages_visited", "actions")
    return refresh_mart(store, "user_activity", USER_ACTIVITY_SCHEMA, activity_from_fanout(fanout, weighting="join"))


def user_activity_plain_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity mart with each session counted once in the mean."""
    return activity_from_fanout(_session_counts(spark, tables_dir), weighting="session")


def support_stats_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and mean resolution hours per status and issue type."""
    store = fresh_store(spark, "support-marts")
    load(store, [(TICKETS, docs_table(spark, tables_dir, TICKETS))])
    return refresh_mart(store, "support_stats", SUPPORT_STATS_SCHEMA,
                        support_stats(read_stored(store, TICKETS)))


def support_stats_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The support mart by month of creation, with all subtotals and the grand total."""
    store = fresh_store(spark, "support-rollup")
    load(store, [(TICKETS, docs_table(spark, tables_dir, TICKETS))])
    return support_rollup(read_stored(store, TICKETS)).drop("totalled")


def support_stats_create_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create-if-absent mart: built after the first load, left stale by the
    second (documents inserted after the split point)."""
    docs = docs_table(spark, tables_dir, TICKETS)
    store = fresh_store(spark, "support-create-once")
    for part in (docs.where(inserted_before(SPLIT_SECONDS)), docs.where(~inserted_before(SPLIT_SECONDS))):
        load(store, [(TICKETS, part)])
        if not store.exists("support_stats"):
            store.replace("support_stats", support_stats(read_stored(store, TICKETS)))
    return store.read("support_stats", SUPPORT_STATS_SCHEMA)


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loaded sessions per user.  Sessions are unique by key, so a
    plain count is the distinct count and combines on the map side."""
    return _session_winners(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions"))


def session_join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: page rows, action rows and its rows in the left join."""
    return _session_counts(spark, tables_dir).select("session_id", "user_id", "pages", "actions", "joined_rows")


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed session length in seconds, exact to the microsecond."""
    return _session_winners(spark, tables_dir).select("session_id", "user_id",
                           duration_seconds(F.col("start_time"), F.col("end_time")).alias("duration_sec"))


def ticket_resolution_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from creation to last update of every loaded ticket."""
    return _tickets(spark, tables_dir).select(
        "ticket_id", "status", "issue_type",
        duration_hours(F.col("created_at"), F.col("updated_at")).alias("hours"))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per start day (exact) and distinct users (HyperLogLog++, ~1% error)."""
    return (_session_winners(spark, tables_dir).groupBy(F.to_date("start_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", 0.01).cast("bigint").alias("users"),
                 F.count(F.lit(1)).alias("sessions")))


def delete_user_cascade(spark: SparkSession, tables_dir: str, user_id: str = "user_7") -> DataFrame:
    """Delete one user's sessions with their pages and actions in one commit;
    report deleted and remaining rows per table."""
    store = _loaded_sessions(spark, tables_dir)
    sessions = read_stored(store, SESSIONS)
    doomed = sessions.where(F.col("user_id") == F.lit(user_id)).select("session_id")
    doomed = spark.read.parquet(store.stage("_deleted_sessions", doomed))
    before = store.version()
    delete_parents(store, SESSIONS, doomed)
    out = None
    for name in [SESSIONS.table] + [c.table for c in SESSIONS.children]:
        old = read_normalized(store, name, before).select(F.lit(1).alias("o"), F.lit(0).alias("n"))
        new = read_normalized(store, name).select(F.lit(0).alias("o"), F.lit(1).alias("n"))
        one = old.unionByName(new).agg(F.sum("o").alias("o"), F.sum("n").alias("n")).select(
            F.lit(name).alias("table_name"),
            (F.coalesce(F.col("o"), F.lit(0)) - F.coalesce(F.col("n"), F.lit(0))).cast("bigint").alias("deleted_rows"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("remaining_rows"))
        out = one if out is None else out.unionByName(one)
    return out


def replay_daily_batches(store: TableStore, docs: DataFrame) -> DataFrame:
    """Upsert the documents of each insert day as a batch of its own, in order of
    the days; returns the days that had documents.

    The documents are dealt out by day once, so that each batch reads its own."""
    folder = new_run_dir(docs.sparkSession, "by-insert-day")
    write_date_partitions(docs.withColumn("insert_day", object_id_day(F.col(VERSION))), folder, "insert_day", mode="overwrite")
    dated = docs.sparkSession.read.parquet(folder)
    days = dated.select("insert_day").distinct()
    load_in_order(store, SESSIONS, [dated.where(F.col("insert_day") == F.lit(r.insert_day))
                                    for r in days.orderBy("insert_day").collect()])
    return days


def daily_table_sizes(versions: DataFrame, days: DataFrame) -> DataFrame:
    """Sizes of the three session tables after each of ``days``, from the stored
    ``versions`` of daily batches.

    A session changes the sizes only on days that stored a version of it, by the
    day's latest: ``lag`` over these gives the change in rows, and a running sum
    over the days the sizes.
    """
    daily = latest(versions.withColumn("insert_day", object_id_day(F.col(VERSION))), [SESSIONS.key, "insert_day"], F.col(VERSION))
    w = Window.partitionBy(SESSIONS.key).orderBy(VERSION)

    def change(size: Column) -> Column:
        return size - F.coalesce(F.lag(size).over(w), F.lit(0))

    deltas = daily.select("insert_day", change(F.lit(1)).alias("ds"),
                             change(F.size("pages_visited")).alias("dp"), change(F.size("actions")).alias("da"))
    by_day = deltas.groupBy("insert_day").agg(F.sum("ds").alias("ds"), F.sum("dp").alias("dp"), F.sum("da").alias("da"))
    # one row per calendar day of inserts: a small, bounded running sum
    running = Window.orderBy("insert_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(by_day, "insert_day", "left").na.fill(0).select(
        "insert_day", F.sum("ds").over(running).cast("bigint").alias("sessions"),
        F.sum("dp").over(running).cast("bigint").alias("pages"),
        F.sum("da").over(running).cast("bigint").alias("actions"))


def sessions_daily_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the session documents as one batch per insert day and report the
    table sizes after each."""
    store = fresh_store(spark, "sessions-daily")
    days = replay_daily_batches(store, docs_table(spark, tables_dir, SESSIONS))
    return daily_table_sizes(store.read(SESSIONS.table, SESSIONS.stored_schema), days)


def event_log_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per calendar day and event type in the loaded event log."""
    events = normalized_frames(docs_table(spark, tables_dir, EVENTS), EVENTS)["event_logs"]
    return (events.groupBy(F.to_date("event_timestamp").alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def _first_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded tickets with the minutes from creation to the earliest message by
    support (null when support never wrote)."""
    best = winners(docs_table(spark, tables_dir, TICKETS), TICKETS)
    replies = F.transform(F.filter("messages", lambda m: m["sender"] == F.lit("support")), lambda m: m["timestamp"])
    minutes = interval_micros(F.col("created_at"), F.array_min(replies)).cast("double") / F.lit(60_000_000.0)
    return best.select("ticket_id", "issue_type", "status", minutes.alias("first_response_minutes"))


def ticket_first_response_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded ticket, minutes from creation to the first reply by support,
    by the messages' times and not their order in the thread."""
    return _first_responses(spark, tables_dir).drop("status")


def session_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page path: visits, distinct sessions visiting it, and how many
    sessions started or ended on it, from the loaded pages."""
    pages = normalized_frames(docs_table(spark, tables_dir, SESSIONS), SESSIONS)["session_pages"]
    last = F.max("page_order").over(Window.partitionBy("session_id"))
    marked = pages.select("session_id", "page_path", (F.col("page_order") == 1).alias("first"),
                          (F.col("page_order") == last).alias("last"))
    per_session = (marked.groupBy("page_path", "session_id")
                   .agg(F.count(F.lit(1)).alias("visits"), F.max("first").alias("first"),
                        F.max("last").alias("last")))
    return per_session.groupBy("page_path").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("sessions"),
        F.count_if("first").alias("entry_sessions"), F.count_if("last").alias("exit_sessions"))


def ticket_response_by_issue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per issue type and status: tickets, tickets support answered, and the
    median and 90th percentile of minutes to the first support reply.  The
    percentiles are mergeable sketches (rank error at most 0.01 %), so a hot
    group is combined per task rather than gathered whole."""
    q = F.percentile_approx("first_response_minutes", [0.5, 0.9], 10_000)
    return (_first_responses(spark, tables_dir).groupBy("issue_type", "status")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count("first_response_minutes").alias("answered"), q.alias("q"))
            .select("issue_type", "status", "tickets", "answered",
                    F.col("q")[0].alias("median_minutes"), F.col("q")[1].alias("p90_minutes")))


def event_type_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event type and hour of day, its events and their share of the whole event log."""
    events = normalized_frames(docs_table(spark, tables_dir, EVENTS), EVENTS)["event_logs"]
    counts = events.groupBy("event_type", F.hour("event_timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn("share", F.col("events") / counts.agg(F.sum("events")).scalar())


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors move from each page to the next, by how many sessions,
    and the share of all moves from that page."""
    pages = F.col("pages_visited")
    steps = F.zip_with(F.slice(pages, 1, F.greatest(F.size(pages) - 1, F.lit(0))),
                       F.slice(pages, 2, F.greatest(F.size(pages) - 1, F.lit(0))),
                       lambda a, b: F.struct(a.alias("from_page"), b.alias("to_page")))
    moves = _session_winners(spark, tables_dir).select("session_id", F.explode(steps).alias("m")).select("session_id", "m.*")
    pairs = (moves.groupBy("from_page", "to_page", "session_id").agg(F.count(F.lit(1)).alias("moves"))
             .groupBy("from_page", "to_page").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("sessions")))
    return pairs.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page")))


def preceding_sessions(tickets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each ticket with its user's latest session begun before it.

    Sessions and tickets meet per user and day, so that a busy user's rows are
    spread over many tasks; what earlier days hand on is one session per day."""
    last_page = F.when(F.size("pages_visited") > 0, F.element_at("pages_visited", -1))
    begun = F.struct("start_time", "session_id", "end_time", last_page.alias("last_page"))
    rows = sessions.select("user_id", F.col("start_time").alias("at"), begun.alias("begun"), F.lit(None).cast("string").alias("ticket_id"),
                           F.lit(None).cast("string").alias("issue_type")).unionByName(
        tickets.select("user_id", F.col("created_at").alias("at"), "ticket_id", "issue_type"), allowMissingColumns=True)
    rows = rows.withColumn("day", F.to_date("at"))
    # at the same moment the session comes first; the greatest start so far is the latest
    so_far = Window.partitionBy("user_id", "day").orderBy("at", F.col("ticket_id").isNotNull()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    today = rows.withColumn("today", F.max("begun").over(so_far)).where("ticket_id IS NOT NULL")
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    daily = rows.groupBy("user_id", "day").agg(F.max("begun").alias("latest")).select(
        "user_id", "day", F.max("latest").over(earlier_days).alias("earlier"))
    found = today.join(daily, ["user_id", "day"]).withColumn("s", F.coalesce("today", "earlier"))
    return found.select("ticket_id", "user_id", "issue_type", "s.session_id",
                        (interval_micros(F.col("s.start_time"), F.col("at")).cast("double") / 60_000_000.0).alias("minutes_since_start"),
                        (F.col("at") <= F.col("s.end_time")).alias("in_session"), "s.last_page")


def ticket_preceding_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each ticket's user was doing before asking for help."""
    return preceding_sessions(_tickets(spark, tables_dir), _session_winners(spark, tables_dir))


def publish_marts(spark: SparkSession, exports: dict[str, str], out: str) -> DataFrame:
    """Load exported collections (a folder of JSON lines for each source name) and
    publish the six relational tables and both marts as plain Parquet folders
    ``out/<table>``, replaced on every run.  Returns both marts, stacked."""
    store = TableStore(spark, f"{out}/_store")
    load(store, [(spec, read_collection(spark, exports[spec.source], spec.document_schema)) for spec in (SESSIONS, EVENTS, TICKETS)])
    for spec in (SESSIONS, EVENTS, TICKETS):
        for table in (spec.table, *(c.table for c in spec.children)):
            write_parquet(read_normalized(store, table), f"{out}/{table}")

    def published(table: str) -> DataFrame:
        return spark.read.parquet(f"{out}/{table}")

    marts = {"user_activity": user_activity(*map(published, ("user_sessions", "session_pages", "session_actions")), weighting="join"),
             "support_stats": support_stats(published("support_tickets"))}
    stacked = None
    for name, mart in marts.items():
        write_parquet(mart, f"{out}/{name}")
        rows = published(name).withColumn("mart", F.lit(name))
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select("mart", "user_id", "status", "issue_type", "sessions_count", "avg_session_duration_sec",
                          "total_pages_visited", "total_actions", "tickets_count", "avg_resolution_hours")
