from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kiln.llm import mixing


def test_targets_stop_at_three_times_a_source():
    sizes = {"a": 10, "b": 100, "c": 1000, None: 10}
    got = mixing.capped_targets(sizes, {"a": 5, "b": 2, "c": 1, None: 5})
    assert got["a"] == got[None] == 30 and got["b"] == 300 and got["c"] == pytest.approx(1120 - 360)
    assert mixing.repeating_weights(["b", None, "a", "ab"]) == {"a": 5, "ab": 2, "b": 1, None: 5}


def test_flow_reroutes_shared_documents():
    # "y" can only use the shared pattern, so "x" has to leave it
    patterns = {("x",): 100, ("x", "y"): 100}
    assert mixing.route_words(patterns, {"x": 100, "y": 100}) == {("x",): 100, ("x", "y"): 100}
    # nothing is taken a third time while a second copy is left
    for quotas in ({"x": 190, "y": 190}, {"x": 250, "y": 100}):
        words = mixing.route_words(patterns, quotas)
        assert sum(words.values()) == sum(quotas.values()) and max(words.values()) <= 200
    assert mixing.route_words(patterns, {"x": 0, "y": 900}) == {("x",): 0, ("x", "y"): 300}


@pytest.mark.parametrize("fitted", [mixing.FITTED, 10])
def test_sources_come_near_their_targets(spark, monkeypatch, fitted):
    monkeypatch.setattr(mixing, "FITTED", fitted)
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "b", "b", "c", None])) for i in range(3000)] + [(-1, None, "a"), (-2, "", "zz")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, size int")
    first, again = (mixing.mix_sources(t, F.array("source"), mixing.repeating_weights).collect() for t in (table, table.repartition(7)))
    assert sorted((r.doc_id, r.taken) for r in first) == sorted((r.doc_id, r.taken) for r in again)
    assert len(first) == len(rows)
    taken, target = {}, {}
    for r in first:
        assert 0 <= r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
        taken[r.members[0]] = taken.get(r.members[0], 0) + r.taken
        target[r.members[0]] = r.target
    assert sum(target.values()) == pytest.approx(sum(r.size for r in first))
    assert all(abs(taken[s] - target[s]) <= 60 for s in target), (taken, target)


def test_overlapping_sources(spark):
    rows = [(i, "w " * 10, [["a"], ["b"], ["a", "b"]][i % 3]) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, held array<string>")
    mix = mixing.mix_sources(table, F.col("held"), lambda names: {"a": 1, "b": 3}).groupBy("members").agg(F.sum("taken").alias("n")).collect()
    taken = {tuple(r.members): r.n for r in mix}
    # 4000 words in all memberships: 1000 for "a", 3000 for "b", whose own and shared texts are repeated alike
    assert sum(taken.values()) == 4000 and taken["a",] == 1000 and abs(taken["b",] - taken["a", "b"]) <= 1000


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(table, F.array("source"), mixing.repeating_weights).collect() == []
