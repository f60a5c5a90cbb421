"""Words of Arrow text batches as numpy arrays, without a Python object per word.

A word is a run of characters other than space and the control characters
tab to carriage return.  All of these are single bytes in UTF-8, so words are
cut on the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
#: The same as a Java regular expression for one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Bytes of text that one numpy step works on; a longer text is a step of its own.
STEP_BYTES = 1_000_000

_IS_SEPARATOR = np.zeros(256, dtype=bool)
_IS_SEPARATOR[[ord(c) for c in SEPARATORS]] = True
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # odd, and 3 modulo 8
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_MULTIPLIERS = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * _MULTIPLIERS[0]
    x = (x ^ (x >> np.uint64(33))) * _MULTIPLIERS[1]
    return x ^ (x >> np.uint64(33))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit name for each ordered pair of names."""
    return scramble(left * np.uint64(_BASE) + (right ^ (right >> np.uint64(29))) * _MULTIPLIERS[1])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Second bytes of the two-byte capitals from À to Þ.
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[[b for b in range(0x80, 0x9F) if b != 0x97]] = True


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the Latin capitals A-Z and À-Þ in lower case."""
    data = _LOWER[data]
    data[1:] += ((data[:-1] == 0xC3) & _CAPITAL[data[1:]]).astype(np.uint8) * np.uint8(32)
    return data


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(max(n, STEP_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


def text_steps(column: pa.Array, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into steps of bounded size: (first row, UTF-8 bytes,
    row offsets into them).  Null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + step_bytes, side="right")) - 1
        end = min(len(column), max(end, first + 1))
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word of each row (one
    entry more than rows)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    inside = ~_IS_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(_BASE_INVERSE, len(data))
    return scramble((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive names (windows may cross
    rows; see ``whole_windows``)."""
    if len(names) < width:
        return np.zeros(0, dtype=np.uint64)
    total, covered, doubled, span = None, 0, names, 1
    rest = width
    while rest:
        if rest & 1:
            if total is None:
                total = doubled
            else:
                n = min(len(total), len(doubled) - covered)
                total = combine(total[:n], doubled[covered:covered + n])
            covered += span
        rest >>= 1
        if rest:
            doubled = combine(doubled[:-span], doubled[span:])
            span *= 2
    return total[:len(names) - width + 1]


def window_checks(names: np.ndarray, width: int) -> np.ndarray:
    """Another hash of the same runs, 32 bits long: runs that share a window name
    by chance differ here."""
    if len(names) < width:
        return np.zeros(0, dtype=np.uint32)
    sums = np.zeros(len(names) + 1, dtype=np.uint64)
    np.cumsum(names * _powers(_BASE, len(names)), out=sums[1:])
    runs = (sums[width:] - sums[:-width]) * _powers(_BASE_INVERSE, len(names) - width + 1)
    return (scramble(runs) >> np.uint64(32)).astype(np.uint32)


def whole_windows(rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of every window of ``width`` words that lies in one row, and its
    row.  ``rows`` holds the first word of each row."""
    counts = np.maximum(np.diff(rows) - width + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return rows[:-1][row] + within, row
