"""Removing passages that repeat earlier text, exact to the word.

Recompression finds where text may repeat.  Runs of one word get a name, then
in each of ``ROUNDS`` rounds every name belongs to a left or a right half, and a left
name followed by a right one merges into a new name.  A name is a hash of what it
stands for, so all tasks agree on it.  Whether two names merge depends on them
alone; hence equal passages get the same names inside, and only names near their
ends may differ.  A window of ``WINDOW`` words that holds such an inner name which
occurs nowhere else in the corpus cannot repeat.  The other windows, mostly real
repeats, are verified by names of their own.

Names travel in blocks: a task sorts the names of its texts into buckets by
value and sends one binary row for each bucket, with the places in the same
order.  A bucket holds about ``BUCKET_CHARS`` characters' worth of names,
whatever the size of the corpus.  A task settles what it can by itself: of a
name's places among its texts only the earliest goes to the name's bucket, since
the others are repeats wherever else the name stands.  They go straight to
their documents, so a passage in millions of documents is spread like these, and
its bucket sees one entry for each million windows sent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.steps import stored
from kiln.llm.tokens import spread_out
from kiln.llm.words import combine, scramble, text_steps, whole_windows, window_checks, window_names, word_names, word_spans
from kiln.workspace import read_table

WINDOW = 20
#: Pair rounds: a name then stands for about three words, at most 16 beside runs.
ROUNDS = 4
BUCKET_CHARS = 8_000_000
#: Windows that a task collects before it sends them to their buckets.
SENT_TOGETHER = 1_000_000

#: Windows of one bucket from one task: runs of ``counts`` windows share a document.
#: Buckets below zero hold places that are settled, by document.
_BLOCKS = "bucket long, names binary, checks binary, ids binary, prints binary, counts binary, starts binary"
_SCHEMA = pa.schema([("bucket", pa.int64()), *((n.split()[0], pa.binary()) for n in _BLOCKS.split(", ")[1:])])


def _planes(values: np.ndarray) -> bytes:
    """32-bit values by byte significance: the high bytes, mostly zero, compress away."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of equal rows begins."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])]))


class Places(NamedTuple):
    """Where names stand.  Windows are equal if both ``names`` and ``checks`` are."""

    names: np.ndarray
    checks: np.ndarray
    ids: np.ndarray
    prints: np.ndarray
    starts: np.ndarray

    def take(self, at: np.ndarray) -> Places:
        return Places(*(column[at] for column in self))


def _pack(bucket: np.ndarray, places: Places, named: bool = True) -> pa.Table:
    """One row for each bucket, with or without the names."""
    order = np.argsort(bucket, kind="stable")
    bucket, (names, checks, ids, prints, starts) = bucket[order], places.take(order)
    if not named:
        names, checks = names[:0], checks[:0]
    cuts, rows = _changes(bucket), []
    for a, b in zip(cuts, [*cuts[1:], len(bucket)]):
        own = _changes(ids[a:b], prints[a:b])
        rows.append((int(bucket[a]), names[a:b].tobytes(), checks[a:b].tobytes(), ids[a:b][own].tobytes(), prints[a:b][own].tobytes(),
                     _planes(np.diff(own, append=b - a)), _planes(starts[a:b])))
    return pa.table([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [()] * len(_SCHEMA), _SCHEMA)], schema=_SCHEMA)


def _unpack(block: pa.Table) -> tuple[np.ndarray, ...]:
    """names, checks, ids, prints, counts, starts of all rows of a bucket."""
    plain = [np.concatenate([np.frombuffer(x, kind) for x in block[c].to_pylist()])
             for c, kind in (("names", np.uint64), ("checks", np.uint32), ("ids", np.int64), ("prints", np.int64))]
    return *plain, *(np.concatenate([_from_planes(x) for x in block[c].to_pylist()]).astype(np.int64) for c in ("counts", "starts"))


def _by_document(places: Places, parts: int) -> np.ndarray:
    return (scramble(places.ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)


def _same_name(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by name, and there: is the one before, is the one after the same?"""
    order = np.argsort(names)
    same = np.zeros(len(names) + 1, dtype=bool)
    same[1:-1] = names[order[1:]] == names[order[:-1]]
    return order, same[:-1], same[1:]


def later_places(places: Places) -> np.ndarray:
    """The places whose window also starts earlier: in a document with a smaller
    id, or earlier in the same one."""
    order, before, after = _same_name(places.names)
    at = order[before | after]
    names, checks, ids, _, starts = places.take(at)
    order = np.lexsort((starts, ids, checks, names))
    at, names, checks, ids, starts = (c[order] for c in (at, names, checks, ids, starts))
    fresh = _changes(names, checks)
    first = np.repeat(fresh, np.diff(fresh, append=len(at)))
    return at[(ids != ids[first]) | (starts != starts[first])]


class Symbols(NamedTuple):
    """A step's texts after recompression.  ``left[i]`` is where the names begin
    that any passage starting at word ``i`` has in common wherever it stands, and
    ``right[i]`` where they end for a passage ending before word ``i``."""

    names: np.ndarray
    starts: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def at(self, words: np.ndarray) -> np.ndarray:
        """The number of the name that begins at each of ``words``."""
        return np.searchsorted(self.starts, words)


def recompress(words: np.ndarray, rows: np.ndarray) -> Symbols:
    """Name runs and pairs of the texts whose first words are ``rows``."""
    count = len(words)
    text = np.repeat(np.arange(len(rows) - 1, dtype=np.int32), np.diff(rows))
    names, starts = words, np.arange(count, dtype=np.int32)
    left, right = np.arange(count + 1, dtype=np.int32), np.arange(count + 1, dtype=np.int32)

    def positions() -> tuple[np.ndarray, np.ndarray]:
        """The name over each word, and where each name ends."""
        begins = np.zeros(count, dtype=np.int32)
        begins[starts] = 1
        return np.cumsum(begins, dtype=np.int32) - 1, np.append(starts[1:], np.int32(count))

    if count:
        joined = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
        heads = np.flatnonzero(np.concatenate([[True], ~joined]))
        sizes = np.diff(heads, append=count).astype(np.uint64)
        names, starts = np.where(sizes > 1, combine(names[heads], sizes), names[heads]), starts[heads]
        over, ends = positions()
        # words outside the passage may lengthen the runs at its ends
        left[:-1], right[1:] = ends[over], starts[over]
        for number in range(ROUNDS):
            on_right = scramble(names + np.uint64(number)) >> np.uint64(63) == 1
            # and names outside it may take its first or last name as a partner
            inside = np.flatnonzero(left < count)
            first = over[left[inside]]
            left[inside] = np.where(on_right[first], ends[first], left[inside])
            inside = np.flatnonzero(right > 0)
            last = over[right[inside] - 1]
            right[inside] = np.where(on_right[last], right[inside], starts[last])
            joined = ~on_right[:-1] & on_right[1:] & (text[starts[1:]] == text[starts[:-1]])
            merged = names.copy()
            merged[:-1][joined] = combine(names[:-1][joined], names[1:][joined])
            heads = np.concatenate([[True], ~joined])
            names, starts = merged[heads], starts[heads]
            over, ends = positions()
    return Symbols(names, starts, left, right)


def _possible(symbols: Symbols, shared: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Which windows starting at the words ``at`` may repeat: all but those with
    an inner name that is not ``shared``."""
    begin, end = symbols.left[at], symbols.right[at + width]
    alone = np.concatenate([[0], np.cumsum(~shared)])
    return (begin >= end) | (alone[symbols.at(end)] == alone[symbols.at(begin)])


def name_blocks(docs: DataFrame, buckets: int, width: int) -> DataFrame:
    """Names and their places by bucket: of all recompressed texts (doc_id, print,
    text), or, if ``docs`` has their shared names in a column ``starts``, of the
    windows that may repeat.  Places that one task can settle are apart."""
    verify = "starts" in docs.columns

    def send(waiting: list[tuple]) -> pa.RecordBatch:
        places = Places(*(np.concatenate(x) for x in zip(*waiting)))
        if verify:
            settled = later_places(places)
        else:  # two places are enough to show that a name is shared
            order, before, after = _same_name(places.names)
            settled = order[before & after]
        is_open = np.ones(len(places.names), dtype=bool)
        is_open[settled] = False
        settled, left = places.take(~is_open), places.take(is_open)
        # multiply-shift: an even share of the name range for each bucket
        bucket = ((left.names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        both = [_pack(bucket, left), _pack(-1 - _by_document(settled, buckets), settled, named=False)]
        return pa.concat_tables(both).combine_chunks().to_batches()[0]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, count = [], 0
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, data, offsets in text_steps(batch.column(2)):
                begins, ends, rows = word_spans(data, offsets)
                words = word_names(data, begins, ends)
                symbols = recompress(words, rows)
                if verify:
                    shared = np.zeros(len(words), dtype=bool)
                    for row, found in enumerate(batch.column(3).slice(first, len(rows) - 1).to_pylist()):
                        if found:
                            shared[rows[row] + np.frombuffer(found, "<u4")] = True
                    at, row = whole_windows(rows, width)
                    own = _possible(symbols, shared[symbols.starts], at, width)
                    at, row = at[own], row[own]
                    names, checks = window_names(words, width)[at], window_checks(words, width)[at]
                else:
                    row = np.searchsorted(rows, symbols.starts, side="right") - 1
                    own = np.diff(rows)[row] >= width  # shorter texts have no window
                    at, row, names = symbols.starts[own], row[own], symbols.names[own]
                    checks = np.zeros(len(names), dtype=np.uint32)
                if len(at):
                    waiting.append((names, checks, ids[first + row], prints[first + row], at - rows[row]))
                    count += len(at)
                if count >= SENT_TOGETHER:
                    yield send(waiting)
                    waiting, count = [], 0
        if waiting:
            yield send(waiting)

    return docs.select("doc_id", "print", "text", *["starts"] * verify).mapInArrow(cut, _BLOCKS)


def repeated_places(blocks: DataFrame, parts: int, first_too: bool) -> DataFrame:
    """The places of names that occur more than once, with or without each
    name's earliest place: one row for each document that has any, with their
    first words (doc_id, print, starts)."""

    def compare(block: pa.Table) -> pa.Table:
        bucket = block["bucket"][0].as_py()
        if bucket < 0:
            return block.set_column(0, _SCHEMA.field(0), pa.array(np.full(len(block), -1 - bucket)))
        names, checks, ids, prints, counts, starts = _unpack(block)
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        places = Places(names, checks, ids[owner], prints[owner], starts)
        if first_too:
            order, before, after = _same_name(names)
            found = places.take(order[before | after])
        else:
            found = places.take(later_places(places))
        found = found.take(np.lexsort((found.prints, found.ids)))
        return _pack(_by_document(found, parts), found, named=False)

    def gather(part: pa.Table) -> pa.Table:
        _, _, ids, prints, counts, starts = _unpack(part)
        order = np.lexsort((prints, ids))
        starts = starts[spread_out((np.cumsum(counts) - counts)[order], counts[order])].astype("<u4")
        ids, prints, ends = ids[order], prints[order], np.cumsum(counts[order])
        docs = _changes(ids, prints)
        cuts = np.concatenate([[0], ends])[np.append(docs, len(ids))]
        return pa.table([ids[docs], prints[docs], pa.array([starts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())],
                        names=["doc_id", "print", "starts"])

    found = blocks.groupBy("bucket").applyInArrow(compare, _BLOCKS)
    return found.groupBy("bucket").applyInArrow(gather, "doc_id long, print long, starts binary")


def without_repeats(docs: DataFrame, width: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a window of ``width`` words which also
    starts earlier: in a document with a smaller id, or earlier in the same one.

    Result: doc_id, n_words, n_removed, kept_text (the words left, joined by a
    space).  Windows are judged on the input.  Ids are integers; null counts as the
    largest.  A null text has no words.  Rows with the same id and text are one
    document that occurs twice, and keep what it keeps.  Other columns are ignored.
    """
    last = F.lit(2**63 - 1)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = texts.select(F.coalesce("doc_id", last).alias("doc_id"), F.xxhash64("text").alias("print"), "text")
    chars = docs.select(F.sum(F.length(text_col)).alias("n")).first().n or 0
    buckets = 1 + chars // BUCKET_CHARS
    shared = stored(repeated_places(name_blocks(keyed, buckets, width), buckets, first_too=True), "shared-names")
    suspects = keyed.join(shared.hint("shuffle_hash"), ["doc_id", "print"], "left")
    repeats = stored(repeated_places(name_blocks(suspects, buckets, width), buckets, first_too=False), "later-windows")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                rows = []
                for text, found in zip(part.column(1).cast(pa.binary()).to_pylist(), part.column(2).to_pylist()):
                    words = (text or b"").split()
                    total = len(words)
                    if found:
                        edges = np.zeros(total + 1, dtype=np.int64)
                        starts = np.frombuffer(found, "<u4").astype(np.int64)
                        np.add.at(edges, starts, 1)
                        np.subtract.at(edges, starts + width, 1)
                        words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                    rows.append((total, total - len(words), b" ".join(words).decode()))
                total, removed, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    return (keyed.join(repeats, ["doc_id", "print"], "left")
            .select(F.when(F.col("doc_id") < last, F.col("doc_id")).alias("doc_id"), "text", "starts")
            .mapInArrow(drop, "doc_id long, n_words long, n_removed long, kept_text string"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages of 20 words:
    doc_id, n_words, n_removed and the SHA-256 of the kept text."""
    kept = without_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
