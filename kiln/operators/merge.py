"""Keyed upserts without rewriting, and numbered child rows.

A table keeps every version of a row that a load brought; ``latest`` reads the
greatest one of each key.  So an upsert only appends its batch, whatever the
size of the table, and loading the same or an older batch again changes
nothing.  The children of a row are an array inside it, which replaces them
together with their parent; ``child_rows`` turns them into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(versions: DataFrame, key: str | list[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` of each key.  Combined on the map
    side, so a key with millions of versions never lands whole in a task."""
    row = F.struct(*[F.col(c) for c in versions.columns])
    return versions.groupBy(*([key] if isinstance(key, str) else key)).agg(F.max_by(row, order).alias("w")).select("w.*")


def child_rows(parents: DataFrame, key: str, array_col: str, order_col: str,
               fields: Sequence[tuple[str, str | None]]) -> DataFrame:
    """One row per array element, numbered 1..n in array order.

    ``fields`` lists output columns with the field path inside the element;
    ``None`` takes the element itself.  Empty arrays give no rows.
    """
    exploded = parents.select(key, F.posexplode(array_col).alias("_pos", "_elem"))
    cols = [F.col(key), (F.col("_pos") + 1).cast("int").alias(order_col)]
    for name, path in fields:
        cols.append((F.col("_elem") if path is None else F.col(f"_elem.{path}")).alias(name))
    return exploded.select(*cols)
