"""A training corpus from raw documents, in five stages.

Each stage works on all that the one before it kept and is written before the next
one reads it: low-quality documents go, then exact copies, then near copies; the
rest is mixed to the sources' target weights, and the mix is packed into sequences.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm import exact_dedup, mixing, near_dedup, packing, quality
from kiln.llm.steps import stored
from kiln.workspace import read_table

#: The columns that every stage but the last hands on.
DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]


def _key(doc_id: Column, *text: Column) -> Column:
    """Names a document by id and what tells its text apart, as ids may be null or repeat."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("-")), *(c.cast("string") for c in text))


def _one_row_each(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """One row of ``docs`` (with a column ``key_``) for each distinct ``key_`` of ``chosen``."""
    # the merge join leaves equal keys side by side, so that counting them needs no further shuffle
    found = docs.join(chosen.select("key_").distinct().hint("merge"), "key_")
    place = F.row_number().over(Window.partitionBy("key_").orderBy("key_"))
    return found.withColumn("place_", place).where("place_ = 1").select(DOCUMENT)


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps; it learns from the table ``labels``."""
    evidence = quality.learn_evidence(docs, read_table(spark, tables_dir, "labels"))
    scored = quality.score_quality(docs, evidence, *quality.document_site(docs))
    bad = scored.where("NOT kept").select(_key(F.col("doc_id"), F.col("text_print")).alias("key_"))
    return docs.withColumn("key_", _key(F.col("doc_id"), F.xxhash64("text"))).join(bad, "key_", "left_anti").select(DOCUMENT)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The longest original of each group of exact copies."""
    groups = exact_dedup.duplicate_groups(docs).where("kept")
    chars = F.coalesce(F.char_length("text"), F.lit(0))
    return _one_row_each(docs.withColumn("key_", _key(F.col("doc_id"), exact_dedup.text_digest(F.col("text")), chars)),
                         groups.select(_key(F.col("doc_id"), F.col("text_sha256"), F.col("n_chars")).alias("key_")))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    classes = near_dedup.near_duplicate_classes(docs).where("kept")
    return _one_row_each(docs.withColumn("key_", _key(F.col("doc_id"), F.xxhash64("text"))),
                         classes.select(_key(F.col("doc_id"), F.col("text_print")).alias("key_")))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources: a document stands in it as often as it is taken."""
    mix = mixing.mix_sources(docs, F.array("source"), mixing.repeating_weights).where("taken > 0")
    copies = mix.select(_key(F.col("doc_id"), F.col("text_print")).alias("key_"),
                        F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")).alias("copies_"))
    return (docs.withColumn("key_", _key(F.col("doc_id"), F.xxhash64("text"))).join(copies, "key_")
            .withColumn("copy_", F.explode("copies_")).select(DOCUMENT))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, a row for each piece of a document."""
    return packing.packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
