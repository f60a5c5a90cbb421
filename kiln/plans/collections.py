"""Normalize the session, event and ticket collections into relational tables.

Each collection document may arrive several times (re-inserted versions).  A
load validates every document against its collection's rules, quarantines the
failures with their first failed rule, keeps the greatest-``_id`` valid
version per key and merges it into the stored tables:

* ``session_docs`` -> ``user_sessions`` + ``session_pages`` + ``session_actions``
* ``event_docs``   -> ``event_logs``
* ``ticket_docs``  -> ``support_tickets`` + ``ticket_messages``

A load checks its batch in one pass and appends the valid versions, each with its
children as arrays; the tables show the greatest version of each key.  So a load
costs what its batch costs, the children change together with their parent, and
reloading any batch changes nothing.  ``compact`` drops what later versions replaced.  All
tables touched by one load are staged first and published in one commit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.time import object_id_seconds
from kiln.operators.checks import (max_length_violations, not_null_violations, orphans,
                                   primary_key_violations)
from kiln.operators.merge import child_rows, latest
from kiln.operators.versions import Rule, first_failure, latest_valid, rejects, too_long, version_audit
from kiln.sinks.store import TableStore
from kiln.workspace import new_run_dir, read_table

VERSION = "_id"
DELETED = "_deleted"


@dataclass(frozen=True)
class Child:
    table: str
    array_col: str
    order_col: str
    fields: tuple[tuple[str, str | None], ...]   # (column, path inside the element)
    array_type: str


@dataclass(frozen=True)
class Collection:
    source: str
    key: str
    table: str
    columns: tuple[tuple[str, str], ...]      # (stored name, document field)
    schema: str
    rules: Callable[[], list[Rule]]
    children: tuple[Child, ...] = ()

    @property
    def output_columns(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def rejects_table(self) -> str:
        return f"{self.source}_rejects"

    @property
    def rejects_schema(self) -> str:
        return f"{VERSION} string, {self.key} string, reason string"

    @property
    def document_schema(self) -> str:
        """Of the collection's documents."""
        types = [part.split(" ", 1)[1] for part in self.schema.split(", ")]
        fields = [f"{source} {kind}" for (_, source), kind in zip(self.columns, types)]
        return ", ".join([f"{VERSION} string", *fields, *(f"{c.array_col} {c.array_type}" for c in self.children)])

    @property
    def stored_schema(self) -> str:
        """Of the stored versions: the row, its children, its version, and whether it deletes its key."""
        arrays = "".join(f", {c.array_col} {c.array_type}" for c in self.children)
        return f"{self.schema}{arrays}, {VERSION} string, {DELETED} boolean"


def _null(c: str) -> Column:
    return F.col(c).isNull()


def _any(array_col: str, pred: Callable[[Column], Column]) -> Column:
    return F.exists(F.col(array_col), pred)


def session_rules() -> list[Rule]:
    return [
        ("null_session_id", _null("session_id")),
        ("null_user_id", _null("user_id")),
        ("null_start_time", _null("start_time")),
        ("null_end_time", _null("end_time")),
        ("null_pages", _null("pages_visited")),
        ("null_actions", _null("actions")),
        ("null_element", _any("pages_visited", lambda x: x.isNull()) | _any("actions", lambda x: x.isNull())),
        ("long_session_id", too_long("session_id", 50)),
        ("long_user_id", too_long("user_id", 50)),
        ("long_device", too_long("device", 20)),
        ("long_action", _any("actions", lambda x: F.length(x) > 100)),
    ]


def event_rules() -> list[Rule]:
    return [
        ("null_event_id", _null("event_id")),
        ("null_timestamp", _null("timestamp")),
        ("null_event_type", _null("event_type")),
        ("long_event_id", too_long("event_id", 50)),
        ("long_event_type", too_long("event_type", 50)),
    ]


def ticket_rules() -> list[Rule]:
    bad_message = _any("messages", lambda m: m.isNull() | m["sender"].isNull()
                       | m["message"].isNull() | m["timestamp"].isNull())
    return [
        ("null_ticket_id", _null("ticket_id")),
        ("null_user_id", _null("user_id")),
        ("null_status", _null("status")),
        ("null_issue_type", _null("issue_type")),
        ("null_created_at", _null("created_at")),
        ("null_updated_at", _null("updated_at")),
        ("null_messages", _null("messages")),
        ("bad_message", bad_message),
        ("long_ticket_id", too_long("ticket_id", 50)),
        ("long_user_id", too_long("user_id", 50)),
        ("long_issue_type", too_long("issue_type", 50)),
        ("long_status", too_long("status", 30)),
        ("long_sender", _any("messages", lambda m: F.length(m["sender"]) > 30)),
    ]


SESSIONS = Collection(
    source="session_docs", key="session_id", table="user_sessions",
    columns=(("session_id", "session_id"), ("user_id", "user_id"), ("start_time", "start_time"),
             ("end_time", "end_time"), ("device", "device")),
    schema="session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
           "device string",
    rules=session_rules,
    children=(
        Child("session_pages", "pages_visited", "page_order", (("page_path", None),),
              "array<string>"),
        Child("session_actions", "actions", "action_order", (("action_name", None),),
              "array<string>"),
    ),
)

EVENTS = Collection(
    source="event_docs", key="event_id", table="event_logs",
    columns=(("event_id", "event_id"), ("event_timestamp", "timestamp"), ("event_type", "event_type"),
             ("details", "details")),
    schema="event_id string, event_timestamp timestamp_ntz, event_type string, details string",
    rules=event_rules,
)

TICKETS = Collection(
    source="ticket_docs", key="ticket_id", table="support_tickets",
    columns=(("ticket_id", "ticket_id"), ("user_id", "user_id"), ("status", "status"),
             ("issue_type", "issue_type"), ("created_at", "created_at"), ("updated_at", "updated_at")),
    schema="ticket_id string, user_id string, status string, issue_type string, "
           "created_at timestamp_ntz, updated_at timestamp_ntz",
    rules=ticket_rules,
    children=(
        Child("ticket_messages", "messages", "message_order",
              (("sender", "sender"), ("message", "message"), ("message_timestamp", "timestamp")),
              "array<struct<sender: string, message: string, timestamp: timestamp_ntz>>"),
    ),
)

# --------------------------------------------------------------------------- frames

def winners(docs: DataFrame, spec: Collection) -> DataFrame:
    """Greatest-``_id`` valid version per key, in stored column names plus the
    child arrays."""
    best = latest_valid(docs, spec.rules(), spec.key, VERSION)
    cols = [F.col(src).alias(name) for name, src in spec.columns]
    cols += [F.col(VERSION)] + [F.col(c.array_col) for c in spec.children]
    return best.select(*cols)


def children_of(parents: DataFrame, spec: Collection) -> dict[str, DataFrame]:
    return {c.table: child_rows(parents, spec.key, c.array_col, c.order_col, c.fields)
            for c in spec.children}


def normalized_frames(docs: DataFrame, spec: Collection) -> dict[str, DataFrame]:
    """What a load into empty tables produces, as frames (nothing written)."""
    best = winners(docs, spec)
    out = {spec.table: best.select(*spec.output_columns)}
    out.update(children_of(best, spec))
    return out


# --------------------------------------------------------------------------- loads

def stage_load(store: TableStore, docs: DataFrame, spec: Collection) -> dict[str, str]:
    """Stage the valid versions and the rejects of ``docs`` in one pass, without a
    shuffle; returns the folders for ``TableStore.publish``."""
    reason = first_failure(spec.rules())
    rows = docs.select(*[F.col(src).alias(name) for name, src in spec.columns], *[c.array_col for c in spec.children],
                       VERSION, F.lit(False).alias(DELETED), reason.alias("reason"), reason.isNull().alias("valid"))
    tables = {"true": spec.table, "false": spec.rejects_table}
    return {tables[valid]: folder for valid, folder in store.stage_parts(spec.table, rows, "valid").items()}


def load(store: TableStore, batches: Sequence[tuple[Collection, DataFrame]]) -> int:
    """Merge every batch and publish all touched tables in one commit.

    Batches of different collections are independent, so they are staged
    from parallel threads and Spark runs their jobs side by side; nothing is
    visible until the single commit at the end."""
    with ThreadPoolExecutor(max_workers=len(batches)) as pool:
        staged = list(pool.map(lambda b: stage_load(store, b[1], b[0]), batches))
    return store.publish({}, {name: folder for appended in staged for name, folder in appended.items()})


def load_in_order(store: TableStore, spec: Collection, batches: Sequence[DataFrame], at_once: int = 8) -> None:
    """Merge one batch after the other, each with a commit of its own.  As a load
    only appends, the next batches are staged while earlier ones publish."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        for appended in pool.map(lambda docs: stage_load(store, docs, spec), batches):
            store.publish({}, appended)


def read_rejects(store: TableStore, spec: Collection) -> DataFrame:
    """Every rejected document once, however often it was loaded."""
    return store.read(spec.rejects_table, spec.rejects_schema).distinct()


def current(store: TableStore, spec: Collection, version: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """The latest stored version of each key that is not deleted: ``columns``, or all with the
    children.  Only what is asked for is read and compared."""
    versions = store.read(spec.table, spec.stored_schema, version)
    if columns:
        versions = versions.select(*dict.fromkeys([spec.key, *columns, VERSION, DELETED]))
    rows = latest(versions, spec.key, F.struct(VERSION, DELETED)).where(~F.col(DELETED))
    return rows.select(*columns) if columns else rows


def compact(store: TableStore, spec: Collection) -> None:
    """Rewrite the stored versions as the latest ones only."""
    store.replace(spec.table, current(store, spec))


def delete_parents(store: TableStore, spec: Collection, doomed: DataFrame) -> int:
    """Delete the rows whose keys are in ``doomed`` and, with them, their
    children: one appended mark for each, in one commit."""
    marks = current(store, spec).join(doomed.select(spec.key), spec.key, "left_semi").withColumns(
        {DELETED: F.lit(True), **{c.array_col: F.lit(None).cast(c.array_type) for c in spec.children}})
    return store.append({spec.table: marks})


def read_stored(store: TableStore, spec: Collection, version: int | None = None) -> DataFrame:
    return current(store, spec, version, spec.output_columns)


def read_child(store: TableStore, spec: Collection, table: str, version: int | None = None) -> DataFrame:
    child = next(c for c in spec.children if c.table == table)
    return child_rows(current(store, spec, version, [spec.key, child.array_col]), spec.key, child.array_col, child.order_col, child.fields)


def read_normalized(store: TableStore, table: str, version: int | None = None) -> DataFrame:
    """Any of the six relational tables."""
    for spec in (SESSIONS, EVENTS, TICKETS):
        if table == spec.table:
            return read_stored(store, spec, version)
        if table in {c.table for c in spec.children}:
            return read_child(store, spec, table, version)
    raise KeyError(table)


def expose_tables(store: TableStore, prefix: str) -> None:
    """Let SQL read the stored tables of this session as ``prefix_<table>``."""
    for spec in (SESSIONS, EVENTS, TICKETS):
        for table in (spec.table, *(c.table for c in spec.children)):
            read_normalized(store, table).createOrReplaceTempView(f"{prefix}_{table}")


def docs_table(spark: SparkSession, tables_dir: str, spec: Collection) -> DataFrame:
    return read_table(spark, tables_dir, spec.source)


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def _load_one(spark: SparkSession, tables_dir: str, spec: Collection) -> TableStore:
    store = fresh_store(spark, spec.table)
    load(store, [(spec, docs_table(spark, tables_dir, spec))])
    return store


# --------------------------------------------------------------------------- queries

def normalize_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load session documents into sessions, pages and actions; return sessions."""
    return read_stored(_load_one(spark, tables_dir, SESSIONS), SESSIONS)


def session_pages_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pages table of a session load: visit order numbered from 1."""
    return read_child(_load_one(spark, tables_dir, SESSIONS), SESSIONS, "session_pages")


def session_actions_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actions table of a session load: action order numbered from 1."""
    return read_child(_load_one(spark, tables_dir, SESSIONS), SESSIONS, "session_actions")


def normalize_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load event documents into the event log, ``timestamp`` renamed."""
    return read_stored(_load_one(spark, tables_dir, EVENTS), EVENTS)


def normalize_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ticket documents into tickets and messages; return tickets."""
    return read_stored(_load_one(spark, tables_dir, TICKETS), TICKETS)


def ticket_messages_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages table of a ticket load, in array order."""
    return read_child(_load_one(spark, tables_dir, TICKETS), TICKETS, "ticket_messages")


def normalize_all_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all three collections into six tables with one commit; report sizes."""
    store = fresh_store(spark, "all-collections")
    specs = (SESSIONS, EVENTS, TICKETS)
    load(store, [(s, docs_table(spark, tables_dir, s)) for s in specs])
    names = [t for s in specs for t in [s.table] + [c.table for c in s.children]]
    frames = [read_normalized(store, n).select(F.lit(n).alias("table_name")) for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def _rejects_report(spark: SparkSession, tables_dir: str, spec: Collection) -> DataFrame:
    return rejects(docs_table(spark, tables_dir, spec), spec.rules(), VERSION, spec.key)


def session_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session documents that fail validation, with the first failed rule."""
    return _rejects_report(spark, tables_dir, SESSIONS)


def event_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event documents that fail validation, with the first failed rule."""
    return _rejects_report(spark, tables_dir, EVENTS)


def ticket_doc_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket documents that fail validation, with the first failed rule."""
    return _rejects_report(spark, tables_dir, TICKETS)


def session_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session: versions received, valid versions, the loaded one."""
    docs = docs_table(spark, tables_dir, SESSIONS)
    return version_audit(docs, SESSIONS.rules(), SESSIONS.key, VERSION)


def collection_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and distinct keys of each source collection."""
    out = None
    for spec in (SESSIONS, EVENTS, TICKETS):
        docs = docs_table(spark, tables_dir, spec)
        one = docs.agg(F.count(F.lit(1)).alias("documents"),
                       F.count_distinct(spec.key).alias("distinct_keys")) \
            .select(F.lit(spec.source).alias("collection"), "documents", "distinct_keys")
        out = one if out is None else out.unionByName(one)
    return out


# --------------------------------------------------------------------------- batches

def inserted_before(cutoff_epoch_seconds: int) -> Column:
    """Documents whose store id encodes an insert time before the cutoff."""
    return object_id_seconds(F.col(VERSION)) < F.lit(cutoff_epoch_seconds)


SPLIT_SECONDS = 1_789_430_400   # 2026-09-15 00:00:00 UTC, the two-batch split point


def sessions_incremental_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load sessions in two batches split by insert time; report which batch
    stored each session and whether the second batch replaced the first's."""
    docs = docs_table(spark, tables_dir, SESSIONS)
    store = fresh_store(spark, "sessions-two-batches")
    load(store, [(SESSIONS, docs.where(inserted_before(SPLIT_SECONDS)))])
    first = store.version()
    load(store, [(SESSIONS, docs.where(~inserted_before(SPLIT_SECONDS)))])
    after_first = current(store, SESSIONS, first).select(SESSIONS.key, F.lit(True).alias("_had"))
    final = current(store, SESSIONS)
    batch = F.when(object_id_seconds(F.col(VERSION)) < F.lit(SPLIT_SECONDS), 1).otherwise(2).cast("int")
    return (final.join(after_first, SESSIONS.key, "left")
            .select(SESSIONS.key, batch.alias("batch"),
                    ((batch == 2) & F.coalesce(F.col("_had"), F.lit(False))).alias("replaced")))


# --------------------------------------------------------------------------- constraints

@dataclass(frozen=True)
class Constraints:
    key: tuple[str, ...]
    required: tuple[str, ...]
    lengths: tuple[tuple[str, int], ...] = ()
    parent: tuple[str, str] | None = None      # (parent table, key column)


# The declared constraints of the six relational tables.
TABLE_CONSTRAINTS = {
    "user_sessions": Constraints(("session_id",), ("session_id", "user_id", "start_time", "end_time"),
                                 (("session_id", 50), ("user_id", 50), ("device", 20))),
    "session_pages": Constraints(("session_id", "page_order"), ("session_id", "page_order"),
                                 (("session_id", 50),), ("user_sessions", "session_id")),
    "session_actions": Constraints(("session_id", "action_order"), ("session_id", "action_order"),
                                   (("session_id", 50), ("action_name", 100)), ("user_sessions", "session_id")),
    "event_logs": Constraints(("event_id",), ("event_id", "event_timestamp", "event_type"),
                              (("event_id", 50), ("event_type", 50))),
    "support_tickets": Constraints(("ticket_id",), ("ticket_id", "user_id", "status", "issue_type",
                                                    "created_at", "updated_at"),
                                   (("ticket_id", 50), ("user_id", 50), ("status", 30), ("issue_type", 50))),
    "ticket_messages": Constraints(("ticket_id", "message_order"),
                                   ("ticket_id", "message_order", "sender", "message", "message_timestamp"),
                                   (("ticket_id", 50), ("sender", 30)), ("support_tickets", "ticket_id")),
}


def constraint_violations(store: TableStore) -> DataFrame:
    """Violating row counts of every declared constraint of the stored tables."""
    out = []
    for table, c in TABLE_CONSTRAINTS.items():
        df = read_normalized(store, table)
        checks = [("primary_key", primary_key_violations(df, c.key)),
                  ("not_null", not_null_violations(df, c.required)),
                  ("max_length", max_length_violations(df, dict(c.lengths)))]
        if c.parent:
            checks.append(("foreign_key", orphans(df, read_normalized(store, c.parent[0]), c.parent[1])))
        for name, bad in checks:
            out.append(bad.agg(F.count(F.lit(1)).alias("violations"))
                       .select(F.lit(table).alias("table_name"), F.lit(name).alias("constraint_name"),
                               "violations"))
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def table_constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all three collections, then check every declared key, required
    column, text length and parent link of the six tables."""
    store = fresh_store(spark, "constraint-report")
    load(store, [(s, docs_table(spark, tables_dir, s)) for s in (SESSIONS, EVENTS, TICKETS)])
    return constraint_violations(store)
