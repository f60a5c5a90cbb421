"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.
A word can be cut into pieces in many ways; its probability is the sum over
all of them, which a forward pass over the word computes.  A text gets the
language under which its words are most probable.  The piece probabilities are
learned by expectation maximisation from labelled texts, again over all
segmentations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.labelled import bounded_sample, held_out
from kiln.llm.pieces import Trie, trie
from kiln.llm.tokens import tokenizer_file
from kiln.llm.words import lower_case, text_steps, word_names, word_spans
from kiln.workspace import read_table, spread

VOCABULARY = "piece_bpe_32k.model"
#: Most texts of each language that the probabilities are learned from.
TRAINING_TEXTS = 500
ROUNDS = 3
#: Words of up to so many bytes are summed side by side, longer ones each by itself.  Learning takes
#: a longer word as runs of this size.
RUN_BYTES = 24
#: Words whose segmentations are summed side by side.
SUMMED_TOGETHER = 20_000
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    shares: np.ndarray  # of the languages among the labelled texts
    pieces: np.ndarray  # probability by piece and language
    vocabulary_path: str


def _runs(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut words into runs: first byte, length, word."""
    parts = -(-(ends - starts) // RUN_BYTES)
    word = np.repeat(np.arange(len(starts)), parts)
    first = starts[word] + RUN_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    return first, np.minimum(ends[word] - first, RUN_BYTES), word


def _forward(pieces: Trie, chances: np.ndarray, data: np.ndarray, first: np.ndarray, length: np.ndarray,
             opens: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Probability of every prefix of every run under each language, and the
    steps that lead there.  Place 0 lies before the word mark, place 1 after it."""
    sums = np.zeros((len(first), int(length.max()) + 2, chances.shape[1]))
    sums[opens, 0] = 1
    sums[~opens, 1] = 1
    steps = []

    def walk(run: np.ndarray, place: int, node: np.ndarray) -> None:
        at = max(place - 1, 0)
        while len(run):
            piece = pieces.piece[node]
            ends = piece >= 0
            if at > place - 1 or place == 0:  # the root is no piece, the word mark is
                own, which = run[ends], piece[ends]
                if len(own):
                    sums[own, at + 1] += sums[own, place] * chances[which]
                    steps.append((place, at + 1, own, which))
            inside = length[run] > at
            run, node = run[inside], node[inside]
            node = pieces.child[node * 256 + data[first[run] + at]].astype(np.int64)
            run, node, at = run[node > 0], node[node > 0], at + 1

    own = np.flatnonzero(opens)
    walk(own, 0, np.full(len(own), pieces.word_start, dtype=np.int64))
    for place in range(1, int(length.max()) + 1):
        own = np.flatnonzero(length >= place)
        walk(own, place, np.zeros(len(own), dtype=np.int64))
    return sums, steps


def _long_word(pieces: Trie, chances: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Log probability of one word of any length under each language.  The sums are
    rescaled on the way, so they stay above zero."""
    size = len(word)
    # every piece in the word: where it starts, where it ends, which it is
    begin, node, found = np.arange(size), np.zeros(size, dtype=np.int64), []
    end = begin.copy()
    while len(begin):
        node = pieces.child[node * 256 + word[end]].astype(np.int64)
        begin, end, node = begin[node > 0], end[node > 0] + 1, node[node > 0]
        whole = pieces.piece[node] >= 0
        found.append((begin[whole], end[whole], pieces.piece[node[whole]]))
        begin, end, node = begin[end < size], end[end < size], node[end < size]
    begin, end, piece = map(np.concatenate, zip(*found))
    order = np.argsort(begin, kind="stable")
    end, piece = end[order], piece[order]
    cuts = np.searchsorted(begin[order], np.arange(size + 1)).tolist()

    sums = np.zeros((size + 1, chances.shape[1]))
    first, at = pieces.word_start, 0
    while True:  # pieces that begin with the word mark
        if pieces.piece[first] >= 0:
            sums[at] += chances[pieces.piece[first]]
        first = pieces.child[first * 256 + int(word[at])] if at < size else 0
        if not first:
            break
        at += 1
    scale, longest = np.zeros(chances.shape[1]), int(pieces.depth.max())
    for place in range(size):
        if place % RUN_BYTES == 0:
            ahead = sums[place:place + longest + 1]
            peak = ahead.max(axis=0)
            ahead /= peak
            scale += np.log(peak)
        own = slice(cuts[place], cuts[place + 1])
        sums[end[own]] += sums[place] * chances[piece[own]]
    return scale + np.log(sums[size])


def word_log_likelihoods(pieces: Trie, chances: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log probability of every word under each language (words x languages)."""
    total = np.zeros((len(starts), chances.shape[1]))
    length = ends - starts
    by_length = np.argsort(length, kind="stable")
    short = int((length <= RUN_BYTES).sum())
    for a in range(0, short, SUMMED_TOGETHER):
        own = by_length[a:min(a + SUMMED_TOGETHER, short)]
        sums, _ = _forward(pieces, chances, data, starts[own], length[own], np.ones(len(own), dtype=bool))
        total[own] = np.log(sums[np.arange(len(own)), length[own] + 1])
    for word in by_length[short:]:
        total[word] = _long_word(pieces, chances, data[starts[word]:ends[word]])
    return total


def _expected_counts(pieces: Trie, chances: np.ndarray, texts: pa.Array) -> np.ndarray:
    """How often each piece is expected in ``texts`` under one language."""
    counts = np.zeros(len(chances))
    for _, data, offsets in text_steps(texts):
        data = lower_case(data)
        starts, ends, _ = word_spans(data, offsets)
        _, first_use, times = np.unique(word_names(data, starts, ends), return_index=True, return_counts=True)
        first, length, word = _runs(starts[first_use], ends[first_use])
        for a in range(0, len(first), SUMMED_TOGETHER):
            own = slice(a, a + SUMMED_TOGETHER)
            opens = first[own] == starts[first_use][word[own]]
            sums, steps = _forward(pieces, chances[:, None], data, first[own], length[own], opens)
            runs = np.arange(len(opens))
            after = np.zeros(sums.shape[:2])
            after[runs, length[own] + 1] = 1
            share = times[word[own]] / sums[runs, length[own] + 1, 0]
            for place, end, run, which in reversed(steps):
                through = chances[which] * after[run, end]
                after[run, place] += through
                counts += np.bincount(which, sums[run, place, 0] * through * share[run], len(counts))
    return counts


def learn_languages(texts: DataFrame, vocabulary_path: str, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from labelled texts, at most ``TRAINING_TEXTS`` of each language."""
    labelled = texts.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes, sample = bounded_sample(labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("label")),
                                   TRAINING_TEXTS)
    languages = sorted(sizes)
    chances = np.full((trie(vocabulary_path).piece.max() + 1, len(languages)), 1e-4)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = trie(vocabulary_path)
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), dtype=object)
            for at, language in enumerate(languages):
                own = batch.column(0).filter(pa.array(labels == language))
                if len(own):
                    counts = _expected_counts(vocabulary, chances[:, at], own)
                    yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([counts.tobytes()], pa.binary())], names=["at", "counts"])

    for _ in range(ROUNDS):
        totals = np.full(chances.shape, 0.01)
        for r in sample.mapInArrow(expect, "at long, counts binary").collect():
            totals[:, r.at] += np.frombuffer(r.counts)
        chances = totals / totals.sum(axis=0)
    shares = np.array([sizes[x] for x in languages], dtype=float)
    return LanguageModel(languages, shares / max(shares.sum(), 1), chances, vocabulary_path)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most probable language of every whole text: doc_id, lang_pred, score
    (its probability among the learned languages).

    A text that is null or holds no letter is ``und`` with score 0, and so is
    every text if no language was learned.  Other columns are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = trie(model.vocabulary_path)
        for batch in batches:
            for first, data, offsets in text_steps(batch.column(1)):
                data = lower_case(data)
                starts, ends, rows = word_spans(data, offsets)
                _, first_use, word = np.unique(word_names(data, starts, ends), return_index=True, return_inverse=True)
                found = np.log(model.shares) + np.zeros((len(offsets) - 1, len(model.languages)))
                if len(first_use):
                    likely = word_log_likelihoods(vocabulary, model.pieces, data, starts[first_use], ends[first_use])[word]
                    found += np.diff(np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0)])[rows], axis=0)
                best = found.argmax(axis=1)
                score = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
                part = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([model.languages[i] for i in best], pa.string()), pa.array(score)],
                    names=["doc_id", "readable", "lang_pred", "score"])

    rows = docs.select(id_col, text_col, F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("readable"))
    if not model.languages:
        return rows.select(F.col(id_col).alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = docs.schema[id_col].dataType.simpleString()
    found = spread(rows).mapInArrow(identify, f"doc_id {id_type}, readable boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every text in ``documents``, learned from the labelled
    texts outside the held-out fifth: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))), tokenizer_file(VOCABULARY))
    return identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
