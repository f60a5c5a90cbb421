"""Time-series steps: quantile trim, daily means, top-k days, trailing windows.

Exact quantiles
---------------
A quantile is interpolated at position ``(n - 1) * q`` of the sorted values,
the definition pandas and DuckDB's ``quantile_cont`` use.  One scan counts the
rows of each distinct value; the counts are dealt out by value ranges and
staged.  The ranges' totals, one number each, tell which range holds a wanted
rank, and a running sum inside that range finds its value.  The steps are the
same for any number of rows, and no task holds more than one range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.workspace import new_run_dir

SKETCH_ACCURACY = 10_000


def value_counts(df: DataFrame, column: str, **also: Column) -> DataFrame:
    """Stage the number of rows ``c`` of each value ``x`` of ``column``, null
    included, with the aggregates in ``also``, in ranges of ``x`` numbered
    ``part``."""
    counts = df.groupBy(F.col(column).cast("double").alias("x")).agg(
        F.count(F.lit(1)).alias("c"), *[v.alias(k) for k, v in also.items()])
    path = new_run_dir(df.sparkSession, "value-counts")
    counts.repartitionByRange("x").withColumn("part", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _values_at(counts: DataFrame, totals: dict[int, int], ranks: set[int]) -> dict[int, float]:
    """The values at 0-based ``ranks`` of all counted rows in order."""
    ends = list(accumulate(totals[part] for part in sorted(totals)))
    before = {part: end - totals[part] for part, end in zip(sorted(totals), ends)}
    places = {r: next(p for p in sorted(totals) if r < before[p] + totals[p]) for r in ranks}
    upto = F.sum("c").over(Window.partitionBy("part").orderBy("x"))
    running = counts.where(F.col("part").isin(*set(places.values()))).withColumn("upto", upto)
    wanted = F.lit(False)
    for rank, part in places.items():
        inside = rank - before[part]
        wanted = wanted | ((F.col("part") == part) & (F.col("upto") > inside) & (F.col("upto") - F.col("c") <= inside))
    rows = running.where(wanted).collect()
    return {rank: row.x for rank, part in places.items() for row in rows
            if row.part == part and row.upto - row.c <= rank - before[part] < row.upto}


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """``(n, quantiles)`` of the values counted by ``value_counts``; null is no
    value, and without values every quantile is None."""
    present = counts.where(F.col("x").isNotNull())
    totals = {r.part: r.n for r in present.groupBy("part").agg(F.sum("c").alias("n")).collect()}
    n = sum(totals.values())
    if n == 0:
        return 0, [None for _ in probs]
    positions = [(n - 1) * q for q in probs]
    found = _values_at(present, totals, {r for p in positions for r in (math.floor(p), math.ceil(p))})
    return n, [found[math.floor(p)] + (found[math.ceil(p)] - found[math.floor(p)]) * (p - math.floor(p)) for p in positions]


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> tuple[int, list[float | None]]:
    """Number of non-null values of ``column`` and their exact quantiles."""
    return quantiles_of_counts(value_counts(df, column), probs)


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One-pass sketch quantiles: one row ``readings, q...`` with rank error at
    most ``n / accuracy``.  Mergeable, so each task keeps a bounded sketch."""
    x = F.col(column).cast("double")
    agg = df.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(x, list(probs), accuracy).alias("q"),
    )
    return agg.select("readings", *[F.col("q")[i].alias(f"q{i}") for i in range(len(probs))])


def within_band(value: Column, lower: float | None, upper: float | None) -> Column:
    """Inclusive band test; rows with a null value never pass."""
    if lower is None or upper is None:
        return F.lit(False)
    return value.isNotNull() & (value >= F.lit(lower)) & (value <= F.lit(upper))


def daily_mean(df: DataFrame, date_col: str, value_col: str, *keys: str) -> DataFrame:
    """Mean of ``value_col`` per calendar date (and optional extra keys).
    Rows with a null date form no group.

    Values are summed as decimals and divided once, so that days with the same
    values have the same mean in whatever order their rows arrive."""
    total = F.sum(F.col(value_col).cast("decimal(28,10)")).cast("double")
    return (df.where(F.col(date_col).isNotNull())
              .groupBy(*keys, date_col)
              .agg((total / F.count(value_col)).alias(value_col), F.count(F.lit(1)).alias("readings")))


def top_k(df: DataFrame, by: str, k: int, descending: bool, tie_break: str) -> DataFrame:
    """The ``k`` rows with the highest (or lowest) ``by``; ties go to the
    smaller ``tie_break``.  Adds ``rank`` 1..k.  Planned as a bounded
    take-ordered per task, so no full sort happens."""
    primary = F.col(by).desc_nulls_last() if descending else F.col(by).asc_nulls_last()
    head = df.orderBy(primary, F.col(tie_break).asc()).limit(k)
    w = Window.orderBy(primary, F.col(tie_break).asc())
    return head.withColumn("rank", F.row_number().over(w).cast("int"))


def trailing_window(df: DataFrame, date_col: str, days: int) -> tuple[DataFrame, Column]:
    """Rows dated from ``max(date) - days`` through ``max(date)``.

    Returns ``(rows, latest)``: ``latest`` is the maximum date as a scalar
    subquery, so it stays inside the plan (computed once, no join).
    """
    latest = df.agg(F.max(date_col)).scalar()
    rows = df.where(F.col(date_col).between(F.date_sub(latest, days), latest))
    return rows, latest
