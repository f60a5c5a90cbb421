"""Toxicity from a weighted finite-state grammar over clauses.

Words are read as classes: insults, threats, targets (whom one speaks to or of),
negations, verbs of reporting, and the rest.  Transducers read each clause: one
marks what a negation denies, one what is only reported, others which insults and
threats are aimed at somebody.  An insult may have its target before it ("you are a
...") or soon after; a threat must have it after ("kill you").  Two compositions, one
for each direction of reading, turn a clause into matches such as "insult, aimed" or
"threat, denied".  Labelled texts teach which
word stems insult, since these differ by language and fashion, and how much each
kind of match weighs; a text is judged by its matches, not by single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.labelled import Logistic, fit_logistic, held_out, labelled_texts
from kiln.llm.words import lower_case, text_steps, word_names, word_spans
from kiln.workspace import read_table, spread

#: Most texts of each label that stems and weights are learned from.
TRAINING_TEXTS = 4000
#: Bytes of the word beginnings that may become stems, besides whole words.
STEM_BYTES = range(4, 9)
#: A stem must stand in so many toxic texts, and its log odds, less their standard error, must reach so much.
LEAST_TEXTS, LEAST_ODDS = 4, 2.5

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Common words of each class in English, German, French and Spanish.
COMMON_WORDS = {
    THREAT: "kill murder hurt destroy burn stab shoot beat töten umbringen schlagen tuer détruire frapper matar destruir golpear",
    TARGET: "you your he she they him her them du dich dir ihr ihn euch sie tu te toi vous ils elles eux usted ustedes ellos ellas",
    NEGATION: "not no never none nor isn't aren't don't nicht kein keine nie ne pas jamais aucun nunca jamás ningún",
    REPORT: "said says called wrote claimed reported quoted sagte schrieb nannte behauptete dit écrit appelé dijo escribió llamó",
}
#: What may be said of a match.
DENIED, REPORTED, AIMED = 1, 2, 4
#: The words over which a negation reaches, and how many words after an insult or a threat its target may stand.
NEGATION_REACH, INSULT_REACH, THREAT_REACH = 3, 2, 3


class Transducer(NamedTuple):
    """``next[state, symbol]``, and ``mark[state, symbol]`` given to the word read."""

    next: np.ndarray
    mark: np.ndarray


def _within(reach: int, symbol: int, mark: int, *marked: int) -> Transducer:
    """Marks words of the classes ``marked`` at most ``reach`` words after ``symbol``."""
    states = np.tile(np.maximum(np.arange(reach + 1) - 1, 0)[:, None], (1, 6))
    states[:, symbol] = reach
    marks = np.zeros((reach + 1, 6), dtype=np.int64)
    marks[1:, marked] = mark
    return Transducer(states, marks)


def _after(symbol: int, mark: int, *marked: int) -> Transducer:
    """Marks words of the classes ``marked`` anywhere after ``symbol``."""
    states = np.tile(np.arange(2)[:, None], (1, 6))
    states[:, symbol] = 1
    marks = np.zeros((2, 6), dtype=np.int64)
    marks[1, marked] = mark
    return Transducer(states, marks)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that reads as both do side by side and gives both marks."""
    pairs = list(product(range(len(first.next)), range(len(second.next))))
    states = np.array([first.next[a] * len(second.next) + second.next[b] for a, b in pairs])
    return Transducer(states, np.array([first.mark[a] | second.mark[b] for a, b in pairs]))


#: Negation, reported speech and addressed insults, read forwards.
FORWARDS = compose(compose(_within(NEGATION_REACH, NEGATION, DENIED, INSULT, THREAT), _after(REPORT, REPORTED, INSULT, THREAT)),
                   _after(TARGET, AIMED, INSULT))
#: Insults and threats with a target behind them, read backwards.
BACKWARDS = compose(_within(INSULT_REACH, TARGET, AIMED, INSULT), _within(THREAT_REACH, TARGET, AIMED, THREAT))
#: Kinds of match: an insult or a threat with any of the marks.
KINDS = 16

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[list(b".,;:!?\n|()\"")] = True
_APART = np.ones(256, dtype=bool)
_APART[list(b"abcdefghijklmnopqrstuvwxyz'")] = False
_APART[128:] = False


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of letters in lower case: bytes, starts, ends, first word of each row."""
    data = lower_case(data)
    plain = np.where(_APART[data], np.uint8(32), data)
    return plain, *word_spans(plain, offsets)


def _stems(plain: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Names of all whole words (their first byte's place added) and beginnings."""
    yield np.arange(len(starts)), word_names(plain, starts, ends) ^ np.uint64(1)
    for size in STEM_BYTES:
        own = np.flatnonzero(ends - starts > size)
        yield own, word_names(plain, starts[own], starts[own] + size)


def _name(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_names(data, np.array([0]), np.array([len(data)]))[0] ^ np.uint64(1))


def learn_stems(sample: DataFrame, toxic: int, clean: int) -> dict[int, float]:
    """Stems that set toxic texts apart, with their log odds less the standard error."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array(batch.column(1))
            for first, data, offsets in text_steps(batch.column(0)):
                plain, starts, ends, rows = _words(data, offsets)
                owner = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
                found = [(owner[own], names) for own, names in _stems(plain, starts, ends)]
                texts, names = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((texts, names))
                texts, names = texts[order], names[order]
                once = np.ones(len(names), dtype=bool)
                once[1:] = (names[1:] != names[:-1]) | (texts[1:] != texts[:-1])
                names, is_toxic = names[once], labels[first + texts[once]] == 1
                names, which = np.unique(names, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names.view(np.int64)), pa.array(np.bincount(which, is_toxic, len(names)).astype(np.int64)),
                     pa.array(np.bincount(which, ~is_toxic, len(names)).astype(np.int64))], names=["stem", "toxic", "clean"])

    seen, unseen = F.col("toxic") + 0.5, F.col("clean") + 0.5
    odds = F.log(seen / (toxic + 1) / (unseen / (clean + 1))) - F.sqrt(1 / seen + 1 / unseen)
    rows = (sample.mapInArrow(count, "stem long, toxic long, clean long").groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where(F.col("toxic") >= LEAST_TEXTS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
            .collect())
    return {r.stem: r.odds for r in rows}


class Grammar(NamedTuple):
    """The lexicon, sorted by name: class and weight of each word or stem."""

    names: np.ndarray
    classes: np.ndarray
    weights: np.ndarray


def lexicon(stems: dict[int, float]) -> Grammar:
    entries = {_name(w): (kind, 1.0) for kind, words in COMMON_WORDS.items() for w in words.split()}
    entries |= {int(np.int64(s).view(np.uint64)): (INSULT, w) for s, w in stems.items()}
    names = np.array(sorted(entries), dtype=np.uint64)
    return Grammar(names, np.array([entries[int(n)][0] for n in names]), np.array([entries[int(n)][1] for n in names]))


def clause_matches(grammar: Grammar, texts: pa.Array) -> np.ndarray:
    """For each whole text, by kind of match: the log of one more than the summed
    weight of its matches, and of their share among its words."""
    parts = []
    for _, data, offsets in text_steps(texts):
        plain, starts, ends, rows = _words(data, offsets)
        classes, weights = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts))
        for own, names in _stems(plain, starts, ends):
            at = np.minimum(np.searchsorted(grammar.names, names), len(grammar.names) - 1)
            hit = (grammar.names[at] == names) & (grammar.weights[at] > weights[own])
            classes[own[hit]], weights[own[hit]] = grammar.classes[at[hit]], grammar.weights[at[hit]]
        # a clause ends at a break or with its text
        breaks = np.cumsum(_BREAKS[data])
        clause = np.zeros(len(starts), dtype=np.int64)
        if len(starts):
            new = breaks[starts[1:]] != breaks[ends[:-1] - 1]
            new[rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(starts))] - 1] = True
            clause[1:] = np.cumsum(new)
        loud = np.zeros(int(clause[-1]) + 2 if len(clause) else 1, dtype=bool)
        loud[clause[(classes == INSULT) | (classes == THREAT)]] = True
        first = np.searchsorted(clause, np.flatnonzero(loud))
        size = np.searchsorted(clause, np.flatnonzero(loud), side="right") - first
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        marks = np.zeros(len(starts), dtype=np.int64)
        ahead, back = np.zeros((2, len(first)), dtype=np.int64)
        for i in range(int(size[0]) if len(size) else 0):
            going = int(np.searchsorted(-size, -i))
            for machine, state, word in ((FORWARDS, ahead[:going], first[:going] + i),
                                         (BACKWARDS, back[:going], first[:going] + size[:going] - 1 - i)):
                marks[word] |= machine.mark[state, classes[word]]
                state[:] = machine.next[state, classes[word]]
        match = np.flatnonzero((classes == INSULT) | (classes == THREAT))
        owner = np.searchsorted(rows, match, side="right") - 1
        kind = marks[match] + 8 * (classes[match] == THREAT)
        sums = np.bincount(owner * KINDS + kind, weights[match], (len(offsets) - 1) * KINDS).reshape(-1, KINDS)
        parts.append(np.hstack([np.log1p(sums), np.log1p(100 * sums / np.maximum(np.diff(rows), 1)[:, None])]))
    return np.concatenate(parts) if parts else np.zeros((0, 2 * KINDS))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Grammar, Logistic]:
    """Learn from the texts that the 0/1 column ``toxic`` labels, the held-out fifth aside."""
    sizes, sample = labelled_texts(docs, labels, "toxic", TRAINING_TEXTS)
    grammar = lexicon(learn_stems(sample, *(min(sizes.get(v, 0), TRAINING_TEXTS) for v in (1, 0))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(clause_matches(grammar, batch.column(0))), pa.list_(pa.float64())), batch.column(1)],
                                             names=["matches", "label"])

    rows = sample.mapInArrow(describe, "matches array<double>, label int").collect()
    return grammar, fit_logistic(np.array([r.matches for r in rows]).reshape(len(rows), 2 * KINDS), np.array([r.label for r in rows]), sizes)


def score_toxicity(docs: DataFrame, grammar: Grammar, model: Logistic, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each whole text is toxic: doc_id, score (0 to 1), predicted.

    A null or empty text has no matches and the score that goes with that.
    Every row gives one row; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = model.log_odds(clause_matches(grammar, batch.column(1)))
            chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance), pa.array((chance >= 0.5).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread(docs.select(id_col, text_col)).mapInArrow(score, f"doc_id {id_type}, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every text in ``documents``, learned from ``labels`` outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    grammar, model = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, grammar, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
