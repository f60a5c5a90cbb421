"""How the sources of a language differ in their words.

Each language keeps the terms that stand in enough of its documents.  The common
ones of all languages form one vocabulary, a minimal acyclic transducer of
bounded size that every task holds; the texts run through it once more and leave
counts by ordinal.  Kept terms beyond that bound are counted by an ordinary
shuffle, placed between the ordinals.  Either way ordinals settle ties.

Shares are smoothed and scaled to a thousand million, and all sums are of integers.
Two sources are compared over the terms that both use; what only one of them uses is
added from the number of its terms with each count, and the rest is equal for all.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.steps import stored
from kiln.llm.transducer import Transducer
from kiln.workspace import read_table

LEAST_DOCUMENTS = 10
TOP_TERMS = 10
#: Most terms in the transducer, and most bytes of one; together they bound what each task holds.
COMMON_TERMS, TERM_BYTES = 1_000_000, 64
#: Different words that a task counts before it hands its counts on.
COUNTED_TOGETHER = 500_000

#: A term is a run of A-Z, a-z and characters beyond ASCII; all others part terms.
_TERM_BYTES = bytes(32 if b < 65 or 90 < b < 97 or 122 < b < 128 else b + 32 if b < 97 else b for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def _counted(batches: Iterator[pa.RecordBatch], distinct: bool) -> Iterator[dict[tuple, Counter]]:
    """Term counts of each group in columns (text, group...), handed on when they grow large."""
    counts: dict[tuple, Counter] = {}
    for batch in batches:
        text, *group = (column.cast(pa.binary()).to_pylist() for column in batch.columns)
        for words, *own in zip(map(terms_of, text), *group):
            counts.setdefault(tuple(own), Counter()).update(set(words) if distinct else words)
        if sum(map(len, counts.values())) > COUNTED_TOGETHER:
            yield counts
            counts = {}
    yield counts


def _strings(values: pa.Array | bytes, size: int = 0) -> pa.Array:
    return (pa.repeat(pa.scalar(values, pa.binary()), size) if isinstance(values, bytes) else values).cast(pa.string())


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for counts in _counted(batches, distinct=True):
        for (lang,), terms in counts.items():
            yield pa.RecordBatch.from_arrays([_strings(lang, len(terms)), _strings(pa.array(terms.keys(), pa.binary())),
                                              pa.array(terms.values(), pa.int64())], names=["lang", "term", "n"])


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term and n, the documents with it, for terms in at least so many of the language's documents."""
    partial = docs.select("text", "lang").mapInArrow(_document_counts, "lang string, term string, n long")
    return partial.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def occurrences(docs: DataFrame, kept: DataFrame) -> tuple[DataFrame, Transducer]:
    """How often each source uses each kept term: lang, source, ordinal, term, n.

    A term of the returned transducer has its ordinal and an empty ``term``.  Any other has
    the ordinal of the next larger one, and stands before it.
    """
    common = kept.where(F.octet_length("term") <= TERM_BYTES).orderBy(F.desc("n"), "lang", "term").limit(COMMON_TERMS)
    keys = common.select(F.concat(F.col("lang").cast("binary"), F.lit(b"\0"), F.col("term").cast("binary")).alias("key")).toArrow()["key"]
    vocabulary = Transducer(sorted(keys.to_pylist()))
    complete = len(vocabulary) == kept.count()

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in _counted(batches, distinct=False):
            places: dict[bytes, dict[bytes, int]] = {}
            for lang in {lang for lang, _ in counts}:
                words = list(set().union(*(terms for (own, _), terms in counts.items() if own == lang)))
                smaller, known = vocabulary.places([lang + b"\0" + word for word in words])
                places[lang] = dict(zip(words, (2 * smaller + known).tolist()))
            for (lang, source), terms in counts.items():
                found = np.fromiter(map(places[lang].__getitem__, terms), dtype=np.int64, count=len(terms))
                known = pa.array(found % 2 == 1)
                others = pc.if_else(known, b"", pa.array(terms.keys(), pa.binary()))
                part = pa.RecordBatch.from_arrays(
                    [_strings(lang, len(terms)), _strings(source, len(terms)), pa.array(found // 2), _strings(others), pa.array(terms.values(), pa.int64())],
                    names=["lang", "source", "ordinal", "term", "n"])
                yield part.filter(known) if complete else part

    counts = docs.select("text", "lang", "source").mapInArrow(recount, "lang string, source string, ordinal long, term string, n long")
    counts = stored(counts.groupBy("lang", "source", "ordinal", "term").agg(F.sum("n").alias("n")), "term-counts")
    if not complete:
        rare = counts.where("term <> ''").join(kept.select("lang", "term"), ["lang", "term"], "left_semi")
        counts = stored(counts.where("term = ''").unionByName(rare), "kept-term-counts")
    return counts, vocabulary


def _share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10^9 (n + 2) / (total + 2 terms)); 1 where there are no terms."""
    above = (n.cast("decimal(20,0)") + 2) * F.lit(10**9).cast("decimal(10,0)")
    below = total.cast("decimal(20,0)") + 2 * terms
    return F.when(terms == 0, F.lit(1).cast("long")).otherwise(1 + F.call_function("div", above, below))


def _gap(p: Column | str, q: Column | str) -> Column:
    """floor((p - q)^2 / (p + q)) of two shares."""
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) DIV (({p}) + ({q}))")


def audit_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare each source of a language with the others and with the whole language.

    ``docs`` has text, lang and source; a null of these counts as ''.  Result: lang,
    source, part, item, value, rank.  Part ``pair`` has a row for each other source of the
    language, by how much the shares of all kept terms differ.  Part ``term`` has
    the ``top`` terms that the source uses more than the language does.  Ties
    go to the smaller item in UTF-8 order.

    Repeated rows count each.  A source without terms is compared too; where a language keeps
    no term all values are 0.  A text is counted whole, whatever its length.  Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    kept = stored(kept_terms(docs, least), "kept-terms")
    counts, vocabulary = occurrences(docs, kept)

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["terms", "total"]).withColumn("none", _share(F.lit(0), F.col("total"), F.col("terms")))
    groups = stored(groups, "source-totals")
    used = stored(counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms"))), "term-shares")

    whole = counts.groupBy("lang", "ordinal", "term").agg(F.sum("n").alias("n"))
    sums = groups.groupBy("lang", "terms").agg(F.sum("total").alias("total"))
    whole = whole.join(sums, "lang").select("lang", "ordinal", "term", _share(F.col("n"), F.col("total"), F.col("terms")).alias("q"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal", F.col("term") == "", "term"))
    terms = (used.select("lang", "source", "ordinal", "term", "p").join(whole, ["lang", "ordinal", "term"]).where("p > q")
             .withColumn("value", _gap("p", "q")).withColumn("rank", rank).where(F.col("rank") <= top))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            items = [term or vocabulary.term(ordinal).rpartition(b"\0")[2].decode() for ordinal, term in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(items, pa.string()), batch.column(4), batch.column(5)],
                                             names=["lang", "source", "item", "value", "rank"])

    terms = terms.select("lang", "source", "ordinal", "term", "value", "rank").mapInArrow(
        name, "lang string, source string, item string, value long, rank int")

    pairs = _pair_values(groups, used)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.withColumn("rank", rank)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def _pair_values(groups: DataFrame, used: DataFrame) -> DataFrame:
    """lang, source, item (another source) and value, the gap over all kept terms."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other_none"))
    # as if neither used any term ...
    base = groups.join(other, "lang").where("source < item").select("lang", "source", "item", (F.col("terms") * _gap("none", "other_none")).alias("value"))
    # ... then what changes with each term that one uses, and again where both do
    alike = used.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("n"))
    single = alike.join(other, "lang").where("source <> item").select(
        "lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
        (F.col("n") * (_gap("p", "other_none") - _gap("none", "other_none"))).alias("value"))
    right = used.select("lang", "ordinal", "term", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("other_none"))
    both = used.select("lang", "ordinal", "term", "source", "p", "none").join(right, ["lang", "ordinal", "term"]).where("source < item").select(
        "lang", "source", "item", (_gap("p", "q") - _gap("p", "other_none") - _gap("none", "q") + _gap("none", "other_none")).alias("value"))
    total = base.unionByName(single).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return total.select("lang", "value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")).select("lang", "pair.*", "value")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of the whole ``documents`` table."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


#: The same result as a statement over the table ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), words AS (
    SELECT row, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 10
), sizes AS (
    SELECT lang, count(*) AS v FROM kept GROUP BY ALL
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), cells AS (
    SELECT g.lang, g.source, term, coalesce(n, 0) AS n,
           1 + (1000000000::HUGEINT * (coalesce(n, 0) + 2)) // (sum(coalesce(n, 0)) OVER (PARTITION BY g.lang, g.source) + 2 * v) AS p
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN kept USING (lang) JOIN sizes USING (lang) LEFT JOIN counts USING (lang, source, term)
), whole AS (
    SELECT lang, term, 1 + (1000000000::HUGEINT * (sum(n) + 2)) // (sum(sum(n)) OVER (PARTITION BY lang) + 2 * any_value(v)) AS q
    FROM counts JOIN sizes USING (lang) GROUP BY lang, term
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
               FROM cells x JOIN cells y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) s
      ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM cells JOIN whole USING (lang, term) WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS place FROM found
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(place AS INTEGER) AS rank FROM ranked WHERE part = 'pair' OR place <= 10
"""
