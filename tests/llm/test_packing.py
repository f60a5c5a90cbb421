from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kiln.llm import packing
from kiln.llm.tokens import WordEncoder, tokenizer_file

PATH = tokenizer_file(packing.TOKENIZER)

#: Invented texts with letters, marks and special strings that tokenizers treat apart.
ODD_TEXTS = ["", "  ", "Caf́e é ́x", "don't 's 12,34 <|endoftext|> x", "a\x85b a　b \x1c\x1d c",
             "ΟΔΟΣ Σ. İstanbul ß", "東京 🙂🙂 a.b.c", "É. à, ×, ÷. a×. b÷, ÀB;c é!! «é». ñ.ñ,", "abc.<|endoftext|>x",
             "<|ENDOFTEXT|> Word", "WORD, word. Word! word"]


def test_encoder_equals_tokenizer():
    import pyarrow as pa

    ids, counts = WordEncoder(PATH).encode(pa.array([*ODD_TEXTS, None]))
    plain = Tokenizer.from_file(PATH)
    want = [plain.encode(t, add_special_tokens=False).ids for t in ODD_TEXTS] + [[]]
    assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == want


@pytest.mark.parametrize("capacity", [64, 4096])
def test_pieces_cover_every_document_once(spark, capacity):
    rng = np.random.default_rng(3)
    texts = [*ODD_TEXTS, None, "word " * 9000,
             *(" ".join(f"w{i}" for i in rng.integers(0, 500, n)) for n in rng.integers(0, 900, 60))]
    docs = spark.createDataFrame([(i, "x", t) for i, t in enumerate(texts)], "doc_id long, length string, text string")
    pieces = packing.packed_pieces(docs.repartition(3), PATH, capacity).collect()
    plain = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], dtype="<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    padding = 0
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= capacity and own[0].padding == (0 if at & (at - 1) == 0 else capacity - at)
        padding += own[0].padding
    assert padding <= 0.01 * sum(p.length for p in pieces)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed_pieces(docs, PATH).collect() == []


def test_differencing_balances():
    lengths = np.random.default_rng(1).integers(1, 3000, 400).tolist()
    windows = packing.balanced_windows(lengths, 60)
    assert sorted(i for members in windows for i in members) == list(range(400))
    sums = [sum(lengths[i] for i in members) for members in windows]
    assert max(sums) - min(sums) < 0.05 * max(sums)
