"""Packing documents into training sequences by Karmarkar-Karp differencing.

A document longer than a sequence is cut into full sequences and a rest.  The
rests are packed in groups of about ``GROUP`` windows: every rest starts as a
partial partition of its own, and the two partitions with the widest spread
between their fullest and emptiest window are merged, full windows against
empty ones, until one partition with near-equal windows is left.  The number
of windows rises whenever the tokens exceed what the windows hold together;
what a single window has too much is cut off and evens out its neighbours.
What does not fill a window waits for the next group; a task's last such rest ends in sequences whose lengths are
powers of two, which need no padding.

Documents are tokenized, packed and checked where they lie: there is no
shuffle, and a task holds one group of token ids at a time.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kiln.llm.tokens import WordEncoder
from kiln.workspace import read_table, spread

#: Windows that are balanced together.
GROUP = 128
TOKENIZER = "word_bpe_49k.json"
#: Follows every document's own ids.
END_ID = 2

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, padding long")

_ENCODERS: dict[str, WordEncoder] = {}


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Partition items into ``windows`` lists of item numbers with near-equal
    total lengths, by the largest differencing method."""
    heap = [(-n, i, np.array([n]), [[i]]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    step = len(heap)
    while len(heap) > 1:
        _, _, sums, members = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        if len(sums) + len(more) <= windows:
            sums, members = np.concatenate([sums, more]), members + others
        else:  # the fullest windows of one meet the emptiest of the other
            merged = np.zeros(windows, dtype=np.int64)
            merged[:len(sums)] = sums
            merged[windows - len(more):] += more[::-1]
            members = members + [[] for _ in range(windows - len(members))]
            for at, own in enumerate(reversed(others), windows - len(others)):
                members[at] = members[at] + own
            sums = merged
        order = np.argsort(-sums, kind="stable")
        sums, members = sums[order], [members[i] for i in order]
        width = sums[0] - (sums[-1] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(width), step, sums, members))
        step += 1
    return heap[0][3] if heap else []


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def level(windows: list[list[Piece]], capacity: int) -> None:
    """Move what exceeds ``capacity`` into windows with room.  Where possible
    a short document changes places with a longer part of another one, so that
    no few stray tokens are cut off."""
    room = [capacity - sum(len(p.ids) for p in pieces) for pieces in windows]
    free = [(-gap, at) for at, gap in enumerate(room) if gap > 0]
    heapq.heapify(free)
    for at, gap in enumerate(room):
        while gap < 0:
            other_gap, other = heapq.heappop(free)
            step = min(-gap, -other_gap)
            here = windows[at].pop(max(range(len(windows[at])), key=lambda i: len(windows[at][i].ids)))
            there = min(range(len(windows[other])), key=lambda i: len(windows[other][i].ids))
            size = len(windows[other][there].ids)
            if len(here.ids) > size + step:
                windows[at].append(windows[other].pop(there))
                step_size = size + step
            else:
                step_size = step = min(step, len(here.ids))
            head, tail = here.cut(len(here.ids) - step_size)
            windows[at] += [head] if len(head.ids) else []
            windows[other].append(tail)
            gap += step
            if other_gap + step < 0:
                heapq.heappush(free, (other_gap + step, other))


def take_tokens(pieces: list[Piece], count: int) -> list[Piece]:
    """Remove ``count`` tokens from the end of ``pieces`` and return them."""
    taken = []
    while count:
        piece = pieces.pop()
        if len(piece.ids) > count:
            head, piece = piece.cut(len(piece.ids) - count)
            pieces.append(head)
        taken.append(piece)
        count -= len(piece.ids)
    return taken


class _Packer:
    """Cuts and places one task's documents; yields Arrow batches of pieces."""

    def __init__(self, capacity: int, first_sequence: int):
        self._capacity, self._next = capacity, first_sequence
        self._rests: list[Piece] = []
        self._waiting = 0
        self._rows: list[tuple] = []

    def add(self, doc_id, ids: np.ndarray) -> None:
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= self._capacity:
            full, rest = rest.cut(self._capacity)
            self._place([full])
        if len(rest.ids):
            self._rests.append(rest._replace(ids=rest.ids.copy()))
            self._waiting += len(rest.ids)
            if self._waiting >= GROUP * self._capacity:
                self._pack_group()

    def _pack_group(self) -> None:
        waiting = take_tokens(self._rests, self._waiting % self._capacity)
        lengths = [len(p.ids) for p in self._rests]
        windows = [[self._rests[i] for i in members]
                   for members in balanced_windows(lengths, -(-sum(lengths) // self._capacity))]
        level(windows, self._capacity)
        for pieces in windows:
            self._place(pieces)
        self._rests, self._waiting = waiting, self._waiting % self._capacity

    def finish(self) -> None:
        self._pack_group()
        while self._waiting:
            size = 1 << (self._waiting.bit_length() - 1)
            self._place(take_tokens(self._rests, size))
            self._waiting -= size

    def _place(self, pieces: list[Piece]) -> None:
        used = sum(len(p.ids) for p in pieces)
        padding = 0 if used & (used - 1) == 0 else self._capacity - used
        offset = 0
        for p in pieces:
            self._rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens,
                               self._next, offset, padding))
            offset += len(p.ids)
        self._next += 1

    def take(self, schema: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*self._rows)) or [()] * len(schema)
        self._rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def packed_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, each followed by ``END_ID``, into
    sequences of at most ``capacity`` ids: one row per piece.

    Columns: doc_id, start (ids of the document before the piece), length,
    ids_crc32 (of the little-endian 32-bit ids), doc_tokens, sequence_id,
    offset (within the sequence), padding (of the whole sequence: up to
    ``capacity``, none where its length is a power of two).  A null or empty
    text is its end id alone.  Repeated rows are packed as often as they
    occur; other columns are ignored; an empty table has no pieces.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    arrow_types = [pa.int64()] * 8

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _ENCODERS:
            _ENCODERS[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _ENCODERS[tokenizer_path]
        packer, schema = _Packer(capacity, TaskContext.get().partitionId() << 40), None
        for batch in batches:
            schema = schema or pa.schema([(name.split()[0], t) for name, t in zip(
                PIECES.split(", "), [batch.schema.field(0).type, *arrow_types[1:]])])
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                ids, counts = encoder.encode(part.column(1))
                ends = np.cumsum(counts)
                for doc_id, start, end in zip(part.column(0).to_pylist(), ends - counts, ends):
                    packer.add(doc_id, np.append(ids[start:end], np.uint32(END_ID)))
            yield packer.take(schema)
        packer.finish()
        if schema:
            yield packer.take(schema)

    return spread(docs.select(id_col, text_col)).mapInArrow(pack, PIECES.format(id=id_type))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 4096 tokens."""
    return packed_pieces(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
