from __future__ import annotations

import random

from kiln.llm.pieces import WORD_MARK, vocabulary
from kiln.llm.token_counts import VOCABULARY, count_tokens
from kiln.llm.tokens import tokenizer_file

PATH = tokenizer_file(VOCABULARY)


def slow_count(text, pieces):
    """Build the greedy pieces one after another."""
    count = 0
    for word in text.encode().split():
        rest = WORD_MARK.encode() + word
        while rest:
            size = next(n for n in range(min(len(rest), 64), 0, -1) if rest[:n] in pieces or n == 1)
            rest, count = rest[size:], count + 1
    return count


def test_equals_building_the_pieces(spark):
    pieces = set(vocabulary(PATH))
    assert max(map(len, pieces)) <= 64
    rng = random.Random(8)
    parts = [p.decode(errors="ignore").replace(WORD_MARK, "") for p in rng.sample(sorted(pieces), 3000)]
    texts = ["".join(rng.choice(parts) + rng.choice(["", "", "", " ", "\n"]) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += [None, "", " \t", "x" * 5000, "東京🙂" * 200, "internationalisation " * 3, "\x00 \x7f\x80", WORD_MARK * 4]
    table = spark.createDataFrame([(i, 5, t) for i, t in enumerate(texts)], "doc_id long, n_words int, text string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(table, PATH).collect()}
    assert got == {i: (len((t or "").encode().split()), slow_count(t or "", pieces)) for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
