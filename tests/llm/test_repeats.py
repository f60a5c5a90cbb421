from __future__ import annotations

import random

import pytest

from kiln.llm.repeats import without_repeats


def slow_removal(docs, width):
    """Every window against all earlier ones, word by word."""
    seen, kept = {}, {}
    split = {i: (t or "").encode().split() for i, t in docs}
    for i in sorted(split):
        for at in range(len(split[i]) - width + 1):
            seen.setdefault(tuple(split[i][at:at + width]), (i, at))
    for i, words in split.items():
        gone = set()
        for at in range(len(words) - width + 1):
            if seen[tuple(words[at:at + width])] != (i, at):
                gone.update(range(at, at + width))
        kept[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return kept


@pytest.mark.parametrize("width", [1, 3, 20])
def test_equals_comparing_all_windows(spark, width):
    rng = random.Random(width)
    passages = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 2) for _ in range(rng.randint(1, 60))) for _ in range(12)]
    docs = [(i, " \n".join(rng.choices(passages, k=rng.randint(0, 4)))) for i in range(60)]
    docs += [(60, None), (61, ""), (62, "x " * 300), (63, "x " * 25), (64, "é\x85à\xa0ü " * 30)]
    table = spark.createDataFrame([(i, 1, t) for i, t in docs], "doc_id long, print int, text string").repartition(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeats(table, width).collect()}
    assert got == slow_removal(docs, width)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(30)))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "other " + text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_repeats(table).collect())
    assert got == [(0, 30, 30), (1, 30, 0), (1, 30, 0), (1, 31, 30)]


def test_a_frequent_passage_is_spread_over_its_documents(spark):
    """Its names' buckets get a few places from each task, not one for each copy."""
    from pyspark.sql import functions as F

    from kiln.llm.repeats import name_blocks

    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("print"),
                                    F.concat(F.lit(passage + " "), F.col("id").cast("string")).alias("text")).repartition(4)
    rows = name_blocks(docs, 50, 20).selectExpr("bucket", "length(starts) DIV 4 AS places").collect()
    settled = {r.bucket: r.places for r in rows if r.bucket < 0}
    assert len(settled) == 50
    assert sum(r.places for r in rows if r.bucket >= 0) < 4000 + 4 * 2 * 31 + 4000  # an own name or two for each text
    assert sum(r.places for r in rows) > 5 * 4000


def test_windows_that_share_a_name_by_chance_are_told_apart():
    import numpy as np

    from kiln.llm.repeats import Places, later_places
    from kiln.llm.words import scramble, window_checks

    columns = np.array([(7, 1, 5, 0), (7, 2, 6, 0), (7, 1, 8, 3), (7, 1, 8, 1), (9, 1, 1, 0), (7, 2, 6, 0)]).T
    names, checks, ids, starts = columns
    places = Places(names.astype(np.uint64), checks.astype(np.uint32), ids, ids, starts)
    assert sorted(later_places(places)) == [2, 3]
    words = scramble(np.arange(100, dtype=np.uint64) % np.uint64(30))
    found = window_checks(words, 20)
    assert len(found) == 81 and (found[:51] == found[30:]).all() and len(set(found.tolist())) == 30
    assert len(window_checks(words[:5], 20)) == 0


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_equal_passages_share_their_inner_names():
    """Every window that stands twice keeps only names that occur at both places."""
    import numpy as np

    from kiln.llm import repeats
    from kiln.llm.words import scramble

    rng = np.random.default_rng(6)
    inner = 0
    for _ in range(60):
        alphabet = scramble(np.arange(1, rng.integers(2, 60), dtype=np.uint64))
        passage = rng.choice(alphabet, 20)
        texts = [np.concatenate([rng.choice(alphabet, rng.integers(0, 9)), passage, rng.choice(alphabet, rng.integers(0, 9))]) for _ in range(2)]
        rows = np.cumsum([0, *map(len, texts)])
        symbols = repeats.recompress(np.concatenate(texts), rows)
        seen = []
        for text, row in zip(texts, rows):
            at = row + next(i for i in range(len(text)) if (text[i:i + 20] == passage).all())
            begin, end = symbols.left[at], symbols.right[at + 20]
            names = symbols.names[symbols.at(begin):symbols.at(end)] if begin < end else symbols.names[:0]
            seen.append((names.tolist(), begin - at if len(names) else None, end - at if len(names) else None))
        assert seen[0] == seen[1]
        inner += len(seen[0][0])
    assert inner > 60


def test_most_windows_of_fresh_text_are_ruled_out():
    import numpy as np

    from kiln.llm import repeats
    from kiln.llm.words import scramble

    words = scramble(np.random.default_rng(2).zipf(1.3, 50_000).astype(np.uint64) % np.uint64(20_000))
    rows = np.array([0, len(words)])
    symbols = repeats.recompress(words, rows)
    names, which, counts = np.unique(symbols.names, return_inverse=True, return_counts=True)
    possible = repeats._possible(symbols, counts[which] > 1, np.arange(len(words) - 20), 20)
    assert len(names) < 0.5 * len(words) and possible.mean() < 0.2
