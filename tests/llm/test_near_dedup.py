from __future__ import annotations

import random

import numpy as np
import pytest

from kiln.llm import near_dedup
from kiln.llm.components import components


def slow_classes(docs):
    """Compare the shingle sets of all pairs."""
    sets = {}
    for i, text in docs:
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [near_dedup.BLOCK_SHINGLES, 2000])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    docs = []
    for base in range(12):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 40, 200, 600]))]
        docs += [edited(rng, words, rng.randint(0, max(1, len(words) // 25))) for _ in range(rng.choice([1, 2, 40]))]
    docs += [None, "", "", "one two", "one  two", "one two three", "x " * 500, "x " * 400]
    docs = list(enumerate(docs))
    table = spark.createDataFrame([(i, 0, t) for i, t in docs], "doc_id long, row int, text string").repartition(5)
    got = near_dedup.near_duplicate_classes(table).collect()
    assert {r.doc_id: r.class_id for r in got} == slow_classes(docs)
    assert {r.doc_id for r in got if r.kept} == {r.class_id for r in got}


def test_repeated_lines_do_not_hide_near_copies(spark):
    rng = random.Random(8)
    docs = []
    for size, line, times in [(65, 10, 20), (300, 60, 50)] * 10:
        text = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        docs += [" ".join(text), " ".join(text + [f"r{rng.randrange(10**6)}" for _ in range(line)] * times)]
    docs = list(enumerate(docs))
    want = slow_classes(docs)
    assert want == {i: i - i % 2 for i, _ in docs}
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == want


def test_signature_estimates_probability_jaccard():
    rng = np.random.default_rng(2)
    elements = rng.integers(1, 2**63, 300, dtype=np.uint64)
    weights = rng.uniform(0.5, 4, 300)
    a, b = np.arange(200), np.arange(60, 300)
    owners = np.concatenate([np.zeros(len(a), int), np.ones(len(b), int)])
    own = np.concatenate([a, b])
    places = near_dedup.signatures(owners, elements[own], weights[own], 2, 4096)
    x, y = np.zeros(300), np.zeros(300)
    x[a], y[b] = weights[a], weights[b]
    both = np.flatnonzero((x > 0) & (y > 0))
    want = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in both)
    assert abs((places[0] == places[1]).mean() - want) < 0.03


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)}


def test_empty_table_and_repeated_ids(spark):
    assert near_dedup.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = " ".join(map(str, range(50)))
    table = spark.createDataFrame([(1, text), (1, text), (1, "z"), (None, text), (None, None)], "doc_id long, text string")
    got = near_dedup.near_duplicate_classes(table).collect()
    assert len(got) == 5 and sum(r.kept for r in got) == 3


def test_near_copies_without_ids(spark):
    words = [str(i) for i in range(100)]
    first, second, third = " ".join(words), " ".join(words + ["a"]), " ".join(words + ["b"])
    rows = [(None, first), (None, first), (None, second), (7, "  " + second), (8, third), (None, "z")]
    got = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in got) == [(0, 0), (0, 7), (0, 7), (0, 7), (7, 7), (8, 7)]
    assert sum(r.kept for r in got) == 2


@pytest.mark.parametrize("chained", [True, False])
def test_texts_that_share_a_band_meet(spark, monkeypatch, chained):
    """In a chain of texts the rows sent grow with its length, not its square."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1000)
    sent = []
    for count in (60, 120):
        bands = {i: [i, i + 1] if chained else [1, 2, 3 + i % 2] for i in range(count)}
        groups = spark.createDataFrame([(i, i, 0, 100, b, 0) for i, b in bands.items()],
                                       "row long, doc_id long, print long, size long, bands array<long>, label long")
        units = {}
        for r in near_dedup.meeting_units(groups).collect():
            units.setdefault(r.row, set()).add(tuple(r.unit))
        assert all(units[i] & units[j] for i in bands for j in range(i) if set(bands[i]) & set(bands[j]))
        sent.append(sum(map(len, units.values())))
    assert not chained or sent[1] < 2.2 * sent[0] < 5 * 60
