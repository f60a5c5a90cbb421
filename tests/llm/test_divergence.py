from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from oracle import assert_same_rows, duckdb_over

from kiln.llm import divergence
from kiln.llm.transducer import Transducer


def slow_audit(rows, least, top):
    docs = [tuple(x or "" for x in row) for row in rows]
    lower = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)), lang, s) for t, lang, s in docs]
    result = []
    for lang in {own for _, own, _ in lower}:
        seen = Counter(w for words, own, _ in lower if own == lang for w in set(words))
        kept = {w for w, n in seen.items() if n >= least}
        counts = {s: Counter() for _, own, s in lower if own == lang}
        for words, own, s in lower:
            if own == lang:
                counts[s].update(w for w in words if w in kept)

        def shares(count):
            return {w: 1 + 10**9 * (count[w] + 2) // (sum(count.values()) + 2 * len(kept)) for w in kept}

        p = {s: shares(c) for s, c in counts.items()}
        q = shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = [(-sum((p[s][w] - p[o][w])**2 // (p[s][w] + p[o][w]) for w in kept), o.encode()) for o in counts if o != s]
            terms = [(-((p[s][w] - q[w])**2 // (p[s][w] + q[w])), w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("common", [divergence.COMMON_TERMS, 5, 0])
def test_equals_comparing_all_terms(spark, monkeypatch, common):
    """Also where the vocabulary is too large to be held, in part or in whole."""
    monkeypatch.setattr(divergence, "COMMON_TERMS", common)
    monkeypatch.setattr(divergence, "COUNTED_TOGETHER", 20)
    rng = random.Random(5)
    words = ["an", "and", "Ant", "ANT", "b", "be", "bé", "é", "éa", "日本", "x1y", "z" * 100, "it's", "𝄞"]
    rows = [(" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 30]))), rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "S3", "", None]))
            for _ in range(120)]
    rows += [(None, "en", "silent"), ("!!! 123", "en", "silent"), ("one text only", "de", "s1"), (None, "de", "s2"), ("", "it", "s1"),
             ("an " * 20_000, "en", "s1"), ("tie top", "en", "s9"), ("tie top", "en", "s9"), ("tie top", "en", "s9")]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, source string, n int, term int")
    got = divergence.audit_sources(table.repartition(4), least=3, top=4).collect()
    assert sorted(map(tuple, got)) == slow_audit(rows, 3, 4)


def test_transducer_orders_terms():
    rng = random.Random(1)
    terms = sorted({bytes(rng.choices(b"abc\xff", k=rng.randint(0, 6))) for _ in range(600)})
    places = Transducer(terms)
    assert len(places) == len(terms) and [places.term(i) for i in range(len(terms))] == terms
    words = [bytes(rng.choices(b"abcd\xff", k=rng.randint(0, 7))) for _ in range(2000)] + terms
    smaller, known = places.places(words)
    assert smaller.tolist() == [sum(t < word for t in terms) for word in words] and known.tolist() == [word in terms for word in words]


def test_transducer_is_minimal():
    """Equal endings share their states: a, b and c lead to the same rest."""
    endings = [b"", b"s", b"ing"]
    shared = Transducer(sorted(start + end for start in (b"a", b"b", b"c") for end in endings))
    assert len(shared.final) == len(Transducer(sorted(endings)).final) + 1
    assert len(Transducer([])) == 0 and [a.tolist() for a in Transducer([]).places([b"a", b""])] == [[0, 0], [False, False]]


def test_empty_table(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_sample_table_equals_sql(spark, sf001):
    assert_same_rows(divergence.source_divergence(spark, sf001), duckdb_over(sf001), divergence.SOURCE_DIVERGENCE_SQL)
