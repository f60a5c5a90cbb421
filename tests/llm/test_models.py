"""Held-out accuracy of the learned classifiers, and exact checks of their parts."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from kiln.llm import language_id, quality, toxicity
from kiln.llm.labelled import bounded_sample
from kiln.llm.pieces import WORD_MARK, trie, vocabulary
from kiln.llm.tokens import tokenizer_file

PATH = tokenizer_file(language_id.VOCABULARY)


@pytest.fixture(scope="module")
def larger() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_word_probability_sums_over_all_segmentations():
    pieces = vocabulary(PATH)
    number = {p: i for i, p in enumerate(pieces)}
    chances = np.random.default_rng(1).uniform(0.01, 1, (len(pieces), 3))

    @cache
    def slow(rest: bytes) -> tuple:
        if not rest:
            return (1.0, 1.0, 1.0)
        total = np.zeros(3)
        mark = WORD_MARK.encode()
        for n in range(len(mark) if rest.startswith(mark) else 1, len(rest) + 1):  # the mark is never cut
            if rest[:n] in number:
                total += chances[number[rest[:n]]] * slow(rest[n:])
        return tuple(total)

    words = ["the", "nation", "éléphant", "x", "東京", "aaaaaaa", "don't", "a" * 24, "a" * 25, "antidisestablishmentarianism's",
             "https://example.org/the/nation/of/words?x=1&y=2", "東京都は日本の首都であり人口が最も多い" * 4]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    got = language_id.word_log_likelihoods(trie(PATH), chances, data, ends - [len(w.encode()) for w in words], ends)
    want = np.log([slow((WORD_MARK + w).encode()) for w in words])
    assert np.allclose(got, want)


def _accuracy(spark, found, tables_dir, table, column, predicted):
    truth = spark.read.parquet(f"{tables_dir}/{table}.parquet").selectExpr("doc_id", f"{column} AS truth").where("truth IS NOT NULL")
    rows = found.join(truth, "doc_id").selectExpr(f"{predicted} AS found", "truth", "doc_id").collect()
    return rows, np.mean([r.found == r.truth for r in rows])


def test_language_of_held_out_texts(spark, larger):
    found = language_id.document_languages(spark, larger)
    assert found.count() == spark.read.parquet(f"{larger}/documents.parquet").count()
    rows, share = _accuracy(spark, found.where("held_out"), larger, "documents", "lang", "lang_pred")
    assert len(rows) > 1000 and share > 0.98


def test_texts_without_a_language(spark):
    table = spark.createDataFrame([(i, t, "en" if i < 3 else "fr") for i, t in enumerate(
        ["the cat is on the mat", "this is a nation of the free", "and that was it", "le chat est dans la maison", "une nation de la liberté"])],
        "doc_id long, text string, lang string")
    model = language_id.learn_languages(table, PATH)
    odd = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "12 !? 34", 0), (4, "the " * 20000, 0), (5, "x" * 3000, 0), (6, "de la maison", 0)],
                                "doc_id long, text string, score int")
    got = {r.doc_id: r for r in language_id.identify_languages(odd, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 6)] == ["und", "und", "und", "en", "fr"]
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 6
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    untaught = language_id.learn_languages(none, PATH)
    assert {r.lang_pred for r in language_id.identify_languages(odd, untaught).collect()} == {"und"}
    assert language_id.identify_languages(none, model).collect() == []


def test_toxicity_of_held_out_texts(spark, larger):
    found = toxicity.document_toxicity(spark, larger)
    rows, share = _accuracy(spark, found.where("held_out"), larger, "labels", "toxic", "predicted")
    caught = [r.found for r in rows if r.truth == 1]
    assert share > 0.97 and np.mean(caught) > 0.85 and len(caught) > 50


def _matches(grammar, text):
    sums = np.expm1(toxicity.clause_matches(grammar, pa.array([text]))[0, :toxicity.KINDS])
    return {int(k): round(float(sums[k]), 6) for k in np.flatnonzero(sums > 1e-9)}


def test_grammar_reads_whole_clauses():
    # "gronk" is an insult made up for the test
    grammar = toxicity.lexicon({int(np.uint64(toxicity._name("gronk")).view(np.int64)): 2.0})
    insult, threat = 0, 8
    assert _matches(grammar, "A gronk, you.") == {insult: 2.0}
    assert _matches(grammar, "You are a Gronk!") == {insult | toxicity.AIMED: 2.0}
    assert _matches(grammar, "It is not a gronk; gronk") == {insult | toxicity.DENIED: 2.0, insult: 2.0}
    assert _matches(grammar, "Not that it was ever a gronk") == {insult: 2.0}
    assert _matches(grammar, "She said you will kill them") == {threat | toxicity.REPORTED | toxicity.AIMED: 1.0}
    assert _matches(grammar, "I will kill you") == {threat | toxicity.AIMED: 1.0}
    assert _matches(grammar, "You should kill the process") == {threat: 1.0}
    assert _matches(grammar, "What a gronk you are") == {insult | toxicity.AIMED: 2.0}
    assert _matches(grammar, "gronky nothing here") == {} and _matches(grammar, "") == {} and _matches(grammar, None) == {}


def test_grammar_equals_looking_around_each_word():
    """Random clauses of words made up or common, against a search around each match."""
    grammar = toxicity.lexicon({int(np.uint64(toxicity._name("gronk")).view(np.int64)): 1.0})
    words = ["gronk", "kill", "you", "not", "said", "table", "green"]
    rng = np.random.default_rng(4)
    clauses = [[words[k] for k in rng.choice(7, rng.integers(0, 12), p=[.15, .15, .1, .1, .05, .25, .2])] for _ in range(400)]
    want = np.zeros((len(clauses) // 2, toxicity.KINDS))
    for number, clause in enumerate(clauses):
        for i, word in enumerate(clause):
            if word in ("gronk", "kill"):
                threat = word == "kill"
                aimed = "you" in clause[i + 1:i + 1 + (toxicity.THREAT_REACH if threat else toxicity.INSULT_REACH)]
                aimed |= not threat and "you" in clause[:i]
                denied = "not" in clause[max(0, i - toxicity.NEGATION_REACH):i]
                want[number // 2, 8 * threat + 4 * aimed + 2 * ("said" in clause[:i]) + denied] += 1
    texts = [". ".join(map(" ".join, pair)) for pair in zip(clauses[::2], clauses[1::2])]
    assert np.allclose(np.expm1(toxicity.clause_matches(grammar, pa.array(texts))[:, :toxicity.KINDS]), want)


def test_quality_of_held_out_texts(spark, larger):
    found = quality.document_quality(spark, larger).selectExpr("doc_id", "int(kept) AS kept", "crc32(string(doc_id)) % 5 = 0 AS held_out")
    _, share = _accuracy(spark, found.where("held_out"), larger, "labels", "quality", "kept")
    assert share > 0.97


def test_sparse_sites_lean_on_broader_ones(spark):
    from pyspark.sql import functions as F

    good, bad = "The quick brown fox jumps over the lazy dog near the river bank.", "### !!! ### !!! ### !!!"
    rows = [(i, good, "good.org", "a") for i in range(300)] + [(1000 + i, bad, "bad.org", "a") for i in range(300)]
    rows += [(5000, good, "good.org", "new"), (5001, good, "bad.org", "new"), (5002, None, None, None), (5003, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(t == good), 0) for i, t, _, _ in rows[:600]], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, quality.learn_evidence(docs, labels), F.col("host"), F.col("path"))
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == 604
    assert got[0].path_share > got[5000].path_share > got[5001].path_share > got[1000].path_share
    assert got[5000].quality > got[5001].quality and got[5000].evidence == got[5001].evidence
    assert got[0].kept and not got[1000].kept


def test_untaught_models_take_any_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    grammar, model = toxicity.learn_toxicity(docs, labels)
    some = spark.createDataFrame([(1, "you idiot", "s", None), (2, None, None, None)], docs.schema)
    assert toxicity.score_toxicity(docs, grammar, model).collect() == []
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(some, grammar, model).collect())
    evidence = quality.learn_evidence(docs, labels)
    assert quality.score_quality(docs, evidence, *quality.document_site(docs)).collect() == []
    assert quality.score_quality(some, evidence, *quality.document_site(some)).count() == 2


def test_sample_counts_copies_once(spark):
    rows = [(f"text {i % 10}", "a") for i in range(5000)] + [(f"other {i}", "b") for i in range(3000)]
    sizes, sample = bounded_sample(spark.createDataFrame(rows, "text string, label string"), 500)
    found = sample.collect()
    assert sizes == {"a": 5000, "b": 3000}
    assert sorted(r.text for r in found if r.label == "a") == [f"text {i}" for i in range(10)]
    assert 400 < sum(r.label == "b" for r in found) < 600


@pytest.mark.parametrize("spread", [0.0, 0.05, 0.2])
def test_prior_follows_how_much_sites_differ(spread):
    """The strength is the variance inside sites over that between them."""
    rng = np.random.default_rng(8)
    sites = [np.clip(0.5 + spread * rng.normal() + 0.1 * rng.normal(size=rng.integers(2, 60)), 0, 1) for _ in range(3000)]
    total = sum(map(len, sites))
    found = quality.prior_documents(sum((s**2).sum() for s in sites), sum(s.sum()**2 / len(s) for s in sites), sum(s.sum() for s in sites)**2 / total,
                                    len(sites), 1, total, sum(len(s)**2 for s in sites) / total)
    if spread:
        assert found == pytest.approx(max(1, 0.1**2 / spread**2), rel=0.15)
    else:
        assert found > 500
