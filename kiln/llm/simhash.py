"""Near duplicates by SimHash fingerprints and multi-index hashing.

A text's fingerprint sums up the hashes of its three-word shingles: a bit is set
if more than half of them set it.  Fingerprints that differ in at most two bits
are linked.  Such a pair differs in at most one bit of the upper half, or has equal
lower halves.  So each half has a table of its own: a fingerprint asks the table
of upper halves for its own half and all halves one bit away, the table of lower
halves for its own only, and the complete distance of every match is verified.

A half that very many fingerprints share would make its matches grow with their
square.  There the other half joins the key: a member asks for every value one bit
away from its own, and whatever meets under one key is within two bits.

Fingerprints, not documents, are matched, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.components import components
from kiln.llm.steps import stored
from kiln.workspace import read_table

SHINGLE_WORDS = 3
SEED = 42
#: Most fingerprints under one half that are compared one by one.
CROWD = 100
#: A fingerprint of more than one row in so many is joined without a shuffle, so at most as many are broadcast.
FREQUENT = 1000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``width`` words, repeats included; a text of fewer words is one run."""
    words = text.translate(_LOWER).split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())]
    return np.array(hashes, dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes set."""
    counts = np.zeros((8, 8), dtype=np.int64)
    # eight counters of a byte each are added at once, and emptied before one can overflow
    for first in range(0, len(hashes), 255):
        part = hashes[first:first + 255]
        sums = np.array([((part >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64) for bit in range(8)])
        counts += sums.astype("<u8").view(np.uint8).reshape(8, 8)
    return sum(1 << (8 * int(lane) + int(bit)) for bit, lane in np.argwhere(2 * counts > len(hashes)))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [majority_bits(shingle_hashes(text or b"")) for text in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))],
                                         names=["doc_id", "print"])


def _neighbours(half: Column) -> Column:
    """The half itself and the 32 values one bit away from it."""
    flipped = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda bit: half.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
    return F.concat(F.array(half), flipped)


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct 64-bit values of the column ``print`` that
    connect the same values as all pairs at most two bits apart."""
    upper = F.shiftrightunsigned("print", 32)
    lower = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    tables = prints.select("print", F.explode(F.array(
        F.struct(F.lit(0).alias("table"), upper.alias("half"), lower.alias("other")),
        F.struct(F.lit(1).alias("table"), lower.alias("half"), upper.alias("other")))).alias("entry")).select("print", "entry.*")
    # of two halves one bit apart, the one without the bit asks
    larger = F.filter(_neighbours(upper), lambda value: value > upper)
    questions = prints.select("print", F.lit(0).alias("table"), F.explode(larger).alias("half"), lower.alias("other"))

    key = ["table", "half"]
    crowded = stored(tables.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD).drop("n"), "crowded-halves")
    asked = questions.unionByName(tables).withColumnRenamed("print", "a")
    matches = (tables.join(crowded, key, "left_anti").select(*key, F.col("print").alias("b")).join(asked, key)
               .where("a <> b AND bit_count(a ^ b) <= 2").select("a", "b"))

    members = tables.join(crowded, key, "left_semi").withColumn("other", F.explode(_neighbours(F.col("other"))))
    members = members.unionByName(questions.join(crowded, key, "left_semi"))
    first = members.groupBy(*key, "other").agg(F.min("print").alias("b"), F.max("print").alias("last")).where("b < last")
    return matches.unionByName(members.join(first, [*key, "other"]).where("print <> b").select(F.col("print").alias("a"), "b"))


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest id that links of at most two differing bits reach.

    Only A-Z are lower-cased.  A text of one or two words is one shingle; one
    without words, null included, has fingerprint zero and is linked like any other.
    Repeated rows are all returned.  A row without id belongs to a component but
    never names it; a component without any id has none.  A text of any length is one
    fingerprint.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = stored(texts.mapInArrow(_fingerprints, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, print long"), "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")), "distinct-fingerprints")
    labels = components(close_pairs(prints.select("print")))
    prints = prints.join(labels.withColumnRenamed("node", "print"), "print", "left").withColumn("label", F.coalesce("label", "print"))
    prints = stored(prints, "labelled-fingerprints")
    named = prints.join(prints.groupBy("label").agg(F.min("least").alias("component_id")), "label").select("print", "component_id", "n")

    often = F.col("n") > (prints.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    frequent = F.broadcast(named.where(often).drop("n"))
    found = rows.join(frequent, "print").unionByName(
        rows.join(frequent, "print", "left_anti").join(named.where(~often).drop("n"), "print"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint components of the whole ``documents`` table."""
    return fingerprint_components(read_table(spark, tables_dir, "documents"))
