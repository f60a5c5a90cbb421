"""Exact duplicates by text digest, with frequent digests settled map-side.

Texts are equal when they are identical after white space is deleted.  A
digest that many rows share would land in one task of an ordinary shuffle.
A Misra-Gries summary (``freqItems``) finds every digest that may hold more
than ``1 / FREQUENT`` of all rows; their exact counts and the rows that stay
are aggregated and broadcast (at most ``FREQUENT`` rows), so that frequent
groups are resolved where their rows lie.  The remaining digests, none of them
frequent, are grouped by an ordinary shuffle.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.steps import stored
from kiln.llm.words import SEPARATORS
from kiln.workspace import read_table

#: Most digests that the summary tracks, and so the most rows that are broadcast.
FREQUENT = 1000


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), SEPARATORS, "").cast("binary"), 256)


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One narrow row per document: id, hex SHA-256 of the text without white
    space, and the original text's length in code points."""
    return docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                       F.coalesce(F.char_length(text_col), F.lit(0)).cast("long").alias("size"),
                       F.monotonically_increasing_id().alias("row"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256,
    n_chars (code points of the original text).

    Of equal texts the longest original stays, then the smallest id; a null id
    ranks last, and of wholly equal rows exactly one stays.  A null text counts
    as empty.  Other columns of ``docs`` are ignored; an empty table gives an
    empty result.
    """
    rows = stored(text_digests(docs, id_col, text_col), "text-digests")
    best = F.min(F.struct((-F.col("size")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    size = F.count(F.lit(1))

    suspects = (rows.stat.freqItems(["digest"], 1 / FREQUENT)
                .select(F.explode("digest_freqItems").alias("digest")))
    winners = (rows.join(F.broadcast(suspects), "digest", "left_semi")
               .groupBy("digest").agg(best.alias("best"), size.alias("group_size")))
    frequent = rows.join(F.broadcast(winners), "digest")
    alike = Window.partitionBy("digest")
    others = (rows.join(F.broadcast(winners), "digest", "left_anti")
              .withColumns({"best": best.over(alike), "group_size": size.over(alike)}))
    return frequent.unionByName(others).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"), F.col("size").alias("n_chars"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact duplicate groups of the whole ``documents`` table."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"))


#: The same result as a statement over the table ``documents``.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS place,
           first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM digests
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256, size AS n_chars FROM ranked
"""
