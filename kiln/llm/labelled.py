"""Splitting and sampling labelled rows for learning."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def bounded_sample(rows: DataFrame, most: int) -> tuple[dict, DataFrame]:
    """About ``most`` distinct texts of each value of the column ``label`` (all, if
    fewer), chosen by a hash of the text, with the number of rows there are of each.
    The sample is small: it is dealt over a few tasks only."""
    texts = rows.groupBy("label", F.xxhash64("text").alias("print")).agg(F.count(F.lit(1)).alias("n"))
    counts = texts.groupBy("label").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("texts")).collect()
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for r in counts:
        chosen = chosen | ((F.col("label") == r.label) & (place < min(1.0, most / r.texts)))
    sample = rows.where(chosen).dropDuplicates(["label", "text"])
    return {r.label: r.n for r in counts}, sample.repartition(max(1, min(8, rows.sparkSession.sparkContext.defaultParallelism)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int) -> tuple[dict, DataFrame]:
    """Distinct texts outside the held-out fifth with their 0/1 label, about ``most`` of
    each label, and the number of labels there are of each value."""
    known = (labels.where(~held_out(F.col("doc_id")) & F.col(label_col).isin(0, 1))
             .select("doc_id", F.col(label_col).cast("int").alias("label")).dropDuplicates(["doc_id"]))
    sizes = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.lit(False)
    for label, n in sizes.items():
        chosen = chosen | ((F.col("label") == label) & (place < min(1.0, most / n)))
    # at most about twice ``most`` ids, whatever the corpus
    return sizes, docs.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id").select("text", "label").dropDuplicates(["text"])


class Logistic(NamedTuple):
    """A logistic model over standardised features."""

    weights: np.ndarray
    centre: np.ndarray
    width: np.ndarray
    offset: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.width, -20, 20) @ self.weights + self.offset


def fit_logistic(features: np.ndarray, labels: np.ndarray, sizes: dict, penalty: float = 1.0) -> Logistic:
    """Newton's method with a quadratic penalty.  The offset is corrected for a
    sample in which the labels are not as frequent as ``sizes`` says.  Without
    both labels every score is that label's share."""
    share = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    prior = float(np.log(share / (1 - share)))
    count = features.shape[1]
    if len(np.unique(labels)) < 2:
        return Logistic(np.zeros(count), np.zeros(count), np.ones(count), prior)
    centre, width = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.clip((features - centre) / width, -20, 20), np.ones(len(features))])
    w = np.zeros(count + 1)
    cost = np.diag([penalty] * count + [1e-6])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + cost, x.T @ (labels - p) - cost @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    sampled = labels.mean()
    return Logistic(w[:-1], centre, width, float(w[-1] + prior - np.log(sampled / (1 - sampled))))
