"""Greedy word-piece counts from a linear longest-match automaton.

Greedy tokenizing takes the longest piece that fits, again and again, and
rereads the bytes that a failed longer match had consumed.  Here every node of the
vocabulary trie has a failure link: the node that is left after the pieces
sure to be taken are popped, and how many they are.  Following the links once for
every node and byte gives a table with which each byte of a word is read
exactly once, and the pieces are counted without being built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kiln.llm.pieces import Trie, trie
from kiln.llm.tokens import tokenizer_file
from kiln.llm.words import text_steps, word_spans
from kiln.workspace import read_table, spread

VOCABULARY = "piece_bpe_32k.model"
#: Words of more bytes are read one by one instead of side by side.
LONG_WORD = 256
_NODE = np.uint32(0xFFFFFF)


class LongestMatch:
    """``step[node * 256 + byte]`` holds the next node (24 bits) and the number
    of pieces popped on the way; ``rest[node]`` the pieces left at a word's end."""

    def __init__(self, pieces: Trie):
        count = len(pieces.depth)
        failure, popped = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
        self.rest = np.zeros(count, dtype=np.int64)
        step = np.zeros((count, 256), dtype=np.uint32)
        step[0] = pieces.child[:256]
        children = pieces.child.reshape(count, 256)
        for depth in range(1, int(pieces.depth.max()) + 1):
            nodes = np.flatnonzero(pieces.depth == depth)
            parents = pieces.parent[nodes]
            ahead = step[failure[parents], pieces.byte[nodes]]
            whole = pieces.piece[nodes] >= 0
            failure[nodes] = np.where(whole, 0, ahead & _NODE)
            popped[nodes] = np.where(whole, 1, popped[parents] + (ahead >> np.uint32(24)))
            self.rest[nodes] = popped[nodes] + self.rest[failure[nodes]]
            follow = step[failure[nodes]] + (popped[nodes].astype(np.uint32) << np.uint32(24))[:, None]
            step[nodes] = np.where(children[nodes] > 0, children[nodes].astype(np.uint32), follow)
        self.step, self.start = step.ravel(), pieces.word_start

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of every word ``data[start:end]``."""
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        longest = int(np.searchsorted(-lengths[order], -LONG_WORD, side="left"))
        found = np.zeros(len(starts), dtype=np.int64)
        for word in order[:longest]:
            node, pieces = self.start, 0
            for byte in data[starts[word]:ends[word]].tolist():
                ahead = int(self.step[node * 256 + byte])
                node, pieces = ahead & 0xFFFFFF, pieces + (ahead >> 24)
            found[word] = pieces + self.rest[node]
        order = order[longest:]
        at, left = starts[order], -lengths[order]
        node, pieces = np.full(len(order), self.start, dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        for i in range(-int(left[0]) if len(left) else 0):
            going = int(np.searchsorted(left, -i))  # the words with more than i bytes
            ahead = self.step[node[:going] * 256 + data[at[:going] + i]]
            node[:going] = ahead & _NODE
            pieces[:going] += ahead >> np.uint32(24)
        found[order] = pieces + self.rest[node]
        return found


@cache
def automaton(path: str) -> LongestMatch:
    return LongestMatch(trie(path))


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy word pieces of every text: doc_id, n_words, n_tokens.

    Bytes that no piece covers count one token each.  A null or empty text has
    none.  Each row of ``docs`` gives one row; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = automaton(vocabulary_path)
        for batch in batches:
            for first, data, offsets in text_steps(batch.column(1)):
                starts, ends, rows = word_spans(data, offsets)
                sums = np.concatenate([[0], np.cumsum(matcher.count(data, starts, ends))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(offsets) - 1), pa.array(np.diff(rows), pa.int64()), pa.array(np.diff(sums[rows]), pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return spread(docs.select(id_col, text_col)).mapInArrow(count, f"doc_id {id_type}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greedy word-piece counts of the whole ``documents`` table."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(VOCABULARY))
