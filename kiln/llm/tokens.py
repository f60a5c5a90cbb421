"""Token ids of whole texts, encoding each distinct word once.

For the tokenizers meant here white space ends a piece, letters and
punctuation never share one, and case does not matter.  So a text's ids are
those of its words in a row, and a word that repeats needs no second look.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa

from kiln.llm.words import text_steps

#: Distinct words that one Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:!?"]] = True
#: Words of these letters alone are one piece for the tokenizer's first steps.
_LETTERS_ONLY = re.compile("[a-zß-öø-ÿ]+").fullmatch
#: Byte-level BPE writes each byte as a printable character: itself where it is one.
_SAME = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_CHARS = dict(zip(sorted({*range(256)} - {*_SAME}), range(256, 512)))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spread_out(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of every range, in a row."""
    total = int(lengths.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class _Codes(dict):
    """Numbers words in the order of their first use; ``fresh`` holds those
    that are not encoded yet."""

    def __init__(self):
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.fresh.append(word)
        self[word] = code = len(self)
        return code


class WordEncoder:
    """Encodes texts with a case-blind ``tokenizers`` BPE file, without adding
    special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._ids = np.zeros(0, dtype=np.uint32)
        self._starts = np.zeros(0, dtype=np.int64)
        self._lengths = np.zeros(0, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts in a row, and each text's number of
        ids.  Null has none."""
        parts = [self._encode_step(data, offsets) for _, data, offsets in text_steps(texts)]
        if not parts:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _encode_step(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self._codes) > REMEMBERED:
            self._forget()
        plain = data.tobytes()
        if b"<|" not in plain:  # there, capitals tell ordinary text from a special token
            data = _LOWER[data]
            # "word," and "word" share their letters' ids: part them before the stop
            letter = _LETTER[data[:-1]]
            letter[1:] |= (data[:-2] == 0xC3) & ((data[1:-1] & 0xDF) != 0x97)  # two-byte Latin letters
            cuts = np.flatnonzero(letter & _STOP[data[1:]]) + 1
            offsets = offsets + np.searchsorted(cuts, offsets)
            plain = np.insert(data, cuts, 32).tobytes()
        words = [plain[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        counts = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        codes = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(words)), dtype=np.int64,
                            count=int(counts.sum()))
        if self._codes.fresh:
            self._learn(self._codes.fresh)
            self._codes.fresh = []
        lengths = self._lengths[codes]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return self._ids[spread_out(self._starts[codes], lengths)], np.diff(ends)

    def _learn(self, words: list[bytes]) -> None:
        ids, lengths = array("I"), array("q")
        pieces = self._model.tokenize
        for word in words:
            if word.isalpha() and word.islower():  # ASCII letters
                found = [t.id for t in pieces(word.decode())]
            elif _LETTERS_ONLY(letters := word.decode().lower()):
                found = [t.id for t in pieces(letters.encode().decode("latin-1").translate(_BYTE_CHARS))]
            else:
                found = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
            ids.extend(found)
            lengths.append(len(found))
        lengths = np.array(lengths, dtype=np.int64)
        self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(lengths) - lengths])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._ids = np.concatenate([self._ids, np.array(ids, dtype=np.uint32)])
