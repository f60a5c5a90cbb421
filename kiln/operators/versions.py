"""Validation rules and document versions.

A collection may hold several documents for one key (re-inserted versions).
Rules decide whether a document may load; among the valid versions of a key
the one with the greatest store id wins.  Both steps are single-pass
aggregations: the winner is ``max_by`` per key, which Spark combines on the
map side, so a key holding millions of versions never lands whole in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule whose condition holds, else null."""
    expr = None
    for reason, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def with_reason(docs: DataFrame, rules: Sequence[Rule], name: str = "reason") -> DataFrame:
    return docs.withColumn(name, first_failure(rules))


def rejects(docs: DataFrame, rules: Sequence[Rule], id_col: str, key: str) -> DataFrame:
    """One row per failing document: its id, its key and the first failed rule."""
    return (with_reason(docs, rules).where(F.col("reason").isNotNull())
            .select(id_col, key, "reason"))


def latest_valid(docs: DataFrame, rules: Sequence[Rule], key: str, version_col: str) -> DataFrame:
    """The greatest-``version_col`` valid document per key, all columns kept."""
    valid = with_reason(docs, rules).where(F.col("reason").isNull()).drop("reason")
    cols = valid.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(version_col)).alias("w")
    return valid.groupBy(key).agg(winner).select("w.*")


def version_audit(docs: DataFrame, rules: Sequence[Rule], key: str, version_col: str) -> DataFrame:
    """Per key: versions, valid versions, the loaded version and whether it is
    also the newest version overall."""
    ok = first_failure(rules).isNull()
    return (docs.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_if(ok).alias("valid_versions"),
                 F.max(F.when(ok, F.col(version_col))).alias("loaded_id"),
                 F.max(version_col).alias("_newest"))
            .select(key, "versions", "valid_versions", "loaded_id",
                    F.coalesce(F.col("loaded_id") == F.col("_newest"), F.lit(False)).alias("latest_valid")))


def too_long(col: str, limit: int) -> Column:
    return F.length(F.col(col)) > F.lit(limit)
