"""Vocabulary of a public SentencePiece model as a trie over UTF-8 bytes.

A piece that starts with the word mark stands at the start of a word only; all others
continue one.  The vocabulary holds every single byte, so any text has a
segmentation.
"""

from __future__ import annotations

from functools import cache

import numpy as np

WORD_MARK = "▁"


def vocabulary(path: str) -> list[bytes]:
    """The pieces of the model at ``path`` as bytes, without control pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).encode()
            for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i))]


class Trie:
    """``child[node * 256 + byte]`` is the next node or 0; node 0 is the root.
    ``piece[node]`` is the number of the piece that ends there, or -1."""

    def __init__(self, pieces: list[bytes]):
        nodes: dict[bytes, int] = {b"": 0}
        for piece in sorted({p[:i] for p in pieces for i in range(1, len(p) + 1)} | {bytes([b]) for b in range(256)}, key=len):
            nodes[piece] = len(nodes)
        self.depth = np.fromiter(map(len, nodes), dtype=np.int32, count=len(nodes))
        self.parent = np.zeros(len(nodes), dtype=np.int32)
        self.byte = np.zeros(len(nodes), dtype=np.int32)
        for text, node in nodes.items():
            if text:
                self.parent[node], self.byte[node] = nodes[text[:-1]], text[-1]
        self.child = np.zeros(len(nodes) * 256, dtype=np.int32)
        self.child[self.parent[1:].astype(np.int64) * 256 + self.byte[1:]] = np.arange(1, len(nodes))
        self.piece = np.full(len(nodes), -1, dtype=np.int32)
        for number, piece in enumerate(pieces):
            self.piece[nodes[piece]] = number
        self.word_start = nodes[WORD_MARK.encode()]


@cache
def trie(path: str) -> Trie:
    return Trie(vocabulary(path))
