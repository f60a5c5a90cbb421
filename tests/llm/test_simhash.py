from __future__ import annotations

import random

import pytest
import xxhash

from kiln.llm import simhash


def slow_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(rows):
    """rows: (id, fingerprint); smallest id reachable by links of at most two bits."""
    label = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= 2 and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min((r[0] for r, x in zip(rows, label) if x == own and r[0] is not None), default=None) for own in label]


def test_equals_comparing_all_texts(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base.upper(), base.replace("word7 ", "other "), base.replace(" ", "\t\n"), None, "", " \r", "One", "one", "one two", "é É",
             "a b c a b c a b c", "a b c d", base + " end", "x " * 5000, "y" * 100_000]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, base), (3, texts[3]), (None, "alone without id")]
    table = spark.createDataFrame([(i, t, 5, 6) for i, t in rows], "doc_id long, text string, print int, label int")
    got = simhash.fingerprint_components(table.repartition(3)).collect()
    prints = [slow_fingerprint(t) for _, t in rows]
    want = [(i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, slow_components([(i, p) for (i, _), p in zip(rows, prints)]))]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


@pytest.mark.parametrize("crowd", [simhash.CROWD, 3])
def test_links_connect_all_close_fingerprints(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    prints = set(centres)
    for c in centres:
        for _ in range(40):
            flips = rng.sample(range(64), rng.choice([1, 2, 3, 4, 5]))
            prints.add(c ^ sum(1 << f for f in flips))
        prints.update(c ^ (1 << b) ^ (1 << 40) for b in range(20))  # many share their upper half
    prints = sorted(prints)
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "print long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.close_pairs(table).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in links)
    label = {p: p for p in prints}
    for a, b in links:
        old, new = label[a], label[b]
        if old != new:
            label = {p: new if x == old else x for p, x in label.items()}
    least = {}
    for p in prints:
        least[label[p]] = min(p, least.get(label[p], p))
    assert [least[label[p]] for p in prints] == slow_components([(p, p) for p in prints])


def test_empty_table(spark):
    assert simhash.fingerprint_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
