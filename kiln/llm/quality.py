"""Document quality by hierarchical empirical Bayes.

A logistic model of a text's form (shares of capitals, symbols and repeats,
word lengths) gives each document its own evidence.  Sites differ in how much of
their text is good: grouped sums of the evidence give every host, and every path
on it, a share of good documents, where a path with few documents leans on
its host and a host with few on the whole corpus.  How much they lean is
estimated from how much sites differ.  A document's posterior odds are its own
evidence times what its site's share says against the corpus's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.labelled import Logistic, fit_logistic, labelled_texts
from kiln.llm.steps import stored
from kiln.llm.words import text_steps, word_names, word_spans
from kiln.workspace import read_table, spread

#: Most texts of each label that the evidence is learned from.
TRAINING_TEXTS = 4000
#: Least and most documents that the broader level may count for when a site's share is estimated.
PRIOR_RANGE = 1.0, 1e6

_KINDS = np.zeros(256, dtype=np.int8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?!'\"()-", b" \t\n\r"), 1):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 6


#: Numbers that ``form_features`` gives for each text.
FEATURES = 13


def form_features(texts: pa.Array) -> np.ndarray:
    """Numbers that describe the form of each whole text, language aside."""
    parts = []
    for _, data, offsets in text_steps(texts):
        rows_count = len(offsets) - 1
        size = np.maximum(np.diff(offsets), 1)
        kinds = _KINDS[data]

        def share(mask: np.ndarray, rows: np.ndarray, total: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mask)])[rows]) / total

        starts, ends, rows = word_spans(data, offsets)
        counts = np.diff(rows)
        words = np.maximum(counts, 1)
        names = word_names(data, starts, ends)
        owner = np.repeat(np.arange(rows_count), counts)
        letters = np.concatenate([[0], np.cumsum((kinds == 1) | (kinds == 2) | (kinds == 6))])
        again = np.zeros(len(names), dtype=bool)
        again[1:] = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
        doubled = np.zeros(len(names), dtype=bool)
        long_enough = ends - starts > 1
        doubled[long_enough] = (data[ends[long_enough] - 1] == data[ends[long_enough] - 2]) & (
            np.isin(kinds[ends[long_enough] - 1], (0, 4)))
        order = np.lexsort((names, owner))
        distinct = np.ones(len(names), dtype=bool)
        distinct[1:] = (names[order][1:] != names[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        parts.append(np.column_stack([
            share(kinds == 2, offsets, size), share(kinds == 3, offsets, size), share(kinds == 4, offsets, size),
            share(kinds == 0, offsets, size), share(kinds == 5, offsets, size),
            share(letters[ends] == letters[starts], rows, words), share(again, rows, words), share(doubled, rows, words),
            share(distinct, rows, words), share(distinct, rows, words) * np.log1p(counts),
            share(ends - starts, rows, words), share(ends - starts > 20, rows, words), np.log1p(counts)]))
    return np.concatenate(parts) if parts else np.zeros((0, FEATURES))


def learn_evidence(docs: DataFrame, labels: DataFrame) -> Logistic:
    """Learn which form good texts have from the 0/1 column ``quality``."""
    sizes, sample = labelled_texts(docs, labels, "quality", TRAINING_TEXTS)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(form_features(batch.column(0))), pa.list_(pa.float64())), batch.column(1)],
                                             names=["features", "label"])

    rows = sample.mapInArrow(describe, "features array<double>, label int").collect()
    return fit_logistic(np.array([r.features for r in rows]).reshape(len(rows), FEATURES), np.array([r.label for r in rows]), sizes)


def prior_documents(squares: float, inner: float, outer: float, groups: int, parents: int, total: int, overlap: float) -> float:
    """For how many documents of its own a group's parent should count.

    This is the variance of the evidence inside groups over the variance of the
    groups' true shares around their parents', both estimated by moments.
    ``squares`` sums the squared evidence, ``inner`` (``outer``) the squared sum of
    evidence of each group (parent) over its documents, and ``overlap`` the squared
    documents of each group over those of its parent.
    """
    within = max(squares - inner, 0) / max(total - groups, 1)
    between = (inner - outer - (groups - parents) * within) / max(total - overlap, 1)
    least, most = PRIOR_RANGE
    return most if between * most <= within else max(least, within / between)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def score_quality(docs: DataFrame, evidence: Logistic, host: Column, path: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Posterior probability that each document is good: doc_id, host, path,
    evidence, path_share, quality, kept (quality of at least a half) and
    text_print (xxhash64 of the text).

    ``host`` and ``path`` name a document's site; null is a site of its own.  A null text
    counts as empty.  Every row, repeated ones too, gives one row, so an empty table
    gives none; other columns are ignored.
    """
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = evidence.log_odds(form_features(batch.column(4)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))],
                                             names=["doc_id", "host", "path", "text_print", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    sites = docs.select(F.col(id_col).alias("doc_id"), host.cast("string").alias("host"), path.cast("string").alias("path"),
                        F.xxhash64(text_col).alias("text_print"), F.col(text_col).alias("text"))
    rows = stored(spread(sites).mapInArrow(
        weigh, f"doc_id {id_type}, host string, path string, text_print long, evidence double"), "evidence")

    squared = F.col("good") * F.col("good") / F.col("n")
    paths = rows.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("good"),
                                             F.sum(F.col("evidence") * F.col("evidence")).alias("squares"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"), F.sum("squares").alias("squares"),
                                      F.sum(squared).alias("inner"), F.count(F.lit(1)).alias("paths"),
                                      (F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n")).alias("overlap"))
    whole = hosts.agg(
        F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.sum("squares").alias("squares"), F.sum("inner").alias("inner"),
        F.sum(F.col("host_good") * F.col("host_good") / F.col("host_n")).alias("outer"), F.sum("paths").alias("paths"),
        F.count(F.lit(1)).alias("hosts"), F.sum("overlap").alias("overlap"), F.sum(F.col("host_n").cast("double") * F.col("host_n")).alias("sizes")).first()
    corpus, for_host, for_path = 0.5, *PRIOR_RANGE
    if whole.n:
        corpus = (whole.good + 0.5) / (whole.n + 1)
        for_host = prior_documents(whole.squares, whole.outer, whole.good**2 / whole.n, whole.hosts, 1, whole.n, whole.sizes / whole.n)
        for_path = prior_documents(whole.squares, whole.inner, whole.outer, whole.paths, whole.hosts, whole.n, whole.overlap)
    hosts = hosts.select("host", "host_n", "host_good")
    host_share = (F.col("host_good") + for_host * corpus) / (F.col("host_n") + for_host)
    shares = (paths.join(hosts, paths.host.eqNullSafe(hosts.host)).drop(hosts.host)
              .select(F.col("host").alias("h"), F.col("path").alias("p"),
                      ((F.col("good") + for_path * host_share) / (F.col("n") + for_path)).alias("path_share")))
    own = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("evidence")))
    odds = _odds(own) + _odds(F.col("path_share")) - _odds(F.lit(corpus))
    return (rows.join(shares, rows.host.eqNullSafe(F.col("h")) & rows.path.eqNullSafe(F.col("p")))
            .withColumn("quality", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "host", "path", "evidence", "path_share", "quality", (F.col("quality") >= 0.5).alias("kept"), "text_print"))


def document_site(docs: DataFrame) -> tuple[Column, Column]:
    """Host and path of the table ``documents``: a source, and its section in one language."""
    return F.col("source"), F.concat_ws("/", "source", "lang")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every text in ``documents``, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    evidence = learn_evidence(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, evidence, *document_site(docs)).drop("text_print")
