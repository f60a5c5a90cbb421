"""Table integrity checks: each returns the violating rows, so a load can
fail (or quarantine) when any exist, and a report can show them.

* primary key: key values held by more than one row, or with a null part;
* not null: rows missing a required column (one scan for all columns);
* max length: text longer than its declared length;
* foreign key: child rows whose parent key is absent (an anti join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys held by several rows or with a null part, with their row count.
    Counting is a partial aggregation, so a hot key costs one row per task."""
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    null_part = F.lit(False)
    for k in key:
        null_part = null_part | F.col(k).isNull()
    return counted.where((F.col("rows") > 1) | null_part)


def not_null_violations(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows missing any required column, with the first missing column."""
    missing = None
    for c in required:
        missing = (F.when(F.col(c).isNull(), F.lit(c)) if missing is None
                   else missing.when(F.col(c).isNull(), F.lit(c)))
    return df.withColumn("missing_column", missing).where(F.col("missing_column").isNotNull())


def max_length_violations(df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Rows with text longer than its column's limit (characters)."""
    too_long = F.lit(False)
    for c, n in limits.items():
        too_long = too_long | F.coalesce(F.length(F.col(c)) > F.lit(n), F.lit(False))
    return df.where(too_long)


def orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Child rows whose key has no parent row."""
    return children.join(parents.select(key).distinct(), key, "left_anti")
