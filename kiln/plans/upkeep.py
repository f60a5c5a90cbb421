"""Upkeep of the stored relational tables: how much of them is outdated, and dropping it.

A load only appends, so storage also holds rows that later loads replaced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.time import object_id_day
from kiln.operators.merge import latest
from kiln.operators.versions import first_failure
from kiln.plans.collections import (DELETED, EVENTS, SESSIONS, TICKETS, VERSION, Collection, current, docs_table,
                                    fresh_store)
from kiln.sinks.store import TableStore

COLLECTIONS = (SESSIONS, EVENTS, TICKETS)


def backfill(store: TableStore, batches: list[tuple[Collection, DataFrame]]) -> int:
    """Store what a load on every insert day would have left: each day's latest valid
    version of each key.  All days are written in one pass and published together."""
    history = {}
    for spec, docs in batches:
        rows = docs.where(first_failure(spec.rules()).isNull()).withColumn("insert_day", object_id_day(F.col(VERSION)))
        daily = latest(rows, [spec.key, "insert_day"], F.col(VERSION))
        history[spec.table] = daily.select(*[F.col(source).alias(name) for name, source in spec.columns],
                                           *[c.array_col for c in spec.children], VERSION, F.lit(False).alias(DELETED))
    return store.append(history)


def _table_rows(versions: DataFrame, spec: Collection) -> DataFrame:
    """table_name and rows of a table and its children, counted in one pass."""
    sizes = [F.count(F.lit(1)), *(F.coalesce(F.sum(F.size(c.array_col)), F.lit(0)) for c in spec.children)]
    names = [spec.table, *(c.table for c in spec.children)]
    totals = versions.agg(F.array(*[F.struct(F.lit(n).alias("table_name"), s.cast("bigint").alias("rows")) for n, s in zip(names, sizes)]).alias("t"))
    return totals.select(F.explode("t").alias("t")).select("t.*")


def _all_tables(store: TableStore, stored: bool, version: int | None = None) -> DataFrame:
    """Rows of all six tables: those in storage, or those that a reader sees."""
    def rows(spec: Collection) -> DataFrame:
        if stored:
            return store.read(spec.table, spec.stored_schema, version).where(~F.col(DELETED))
        return current(store, spec, version, [spec.key, *(c.array_col for c in spec.children)])

    first, *others = (_table_rows(rows(spec), spec) for spec in COLLECTIONS)
    for other in others:
        first = first.unionByName(other)
    return first


def version_growth(store: TableStore) -> DataFrame:
    """table_name, stored_versions, current_rows and the share that ``compact`` would drop."""
    stored = _all_tables(store, stored=True).withColumnRenamed("rows", "stored_versions")
    seen = _all_tables(store, stored=False).withColumnRenamed("rows", "current_rows")
    outdated = (F.col("stored_versions") - F.col("current_rows")) / F.nullif("stored_versions", F.lit(0))
    return stored.join(seen, "table_name").withColumn("droppable_share", outdated)


def _with_history(spark: SparkSession, tables_dir: str) -> TableStore:
    store = fresh_store(spark, "upkeep")
    backfill(store, [(spec, docs_table(spark, tables_dir, spec)) for spec in COLLECTIONS])
    return store


def stored_version_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and current rows of the six tables after daily loads."""
    return version_growth(_with_history(spark, tables_dir))


def compact_tables(store: TableStore) -> DataFrame:
    """Compact all tables and free their old folders: table_name, rows_before, rows_after."""
    before = {r.table_name: r.rows for r in _all_tables(store, stored=True).collect()}
    with ThreadPoolExecutor(max_workers=len(COLLECTIONS)) as pool:
        staged = dict(pool.map(lambda spec: (spec.table, store.stage(spec.table, current(store, spec))), COLLECTIONS))
    old = [folder for name in staged for folder in store.tables().get(name, [])]
    store.publish(staged)
    for folder in old:
        store.discard(folder)
    after = _all_tables(store, stored=True)
    known = store.spark.createDataFrame(list(before.items()), "table_name string, rows_before bigint")
    return known.join(after.withColumnRenamed("rows", "rows_after"), "table_name")


def compact_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop what daily loads left behind in the six tables."""
    return compact_tables(_with_history(spark, tables_dir))
