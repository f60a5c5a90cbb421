"""A sorted vocabulary as a minimal acyclic transducer: each term leads to its place in the order."""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterable

import numpy as np


class Transducer:
    """Built from distinct byte strings in ascending order.

    States with the same continuations are one state.  An arc carries how many terms
    of its state come before it, and the sum along a term's path is its ordinal.
    """

    def __init__(self, terms: Iterable[bytes]) -> None:
        self.labels, self.targets, self.before = bytearray(), array("l"), array("l")
        self.first, self.final, self.below = array("l", [0]), bytearray(), array("l")
        known: dict[tuple, int] = {}
        # states of the latest term that may still get arcs: [is a term, label, target, label, target, ...]
        path: list[list[int]] = [[0]]
        latest = b""
        for term in terms:
            shared = next((i for i, (a, b) in enumerate(zip(term, latest)) if a != b), min(len(term), len(latest)))
            self._close(path, shared, latest, known)
            path += [[0] for _ in range(len(term) - shared)]
            path[-1][0] = 1
            latest = term
        self._close(path, 0, latest, known)
        self.root = self._state(path[0], known)
        self._arrays = (np.array(self.labels, dtype=np.uint8), *(np.array(a, dtype=np.int64) for a in (self.targets, self.before, self.first)),
                        np.array(self.final, dtype=bool), np.array(self.below, dtype=np.int64))

    def _close(self, path: list[list[int]], depth: int, latest: bytes, known: dict[tuple, int]) -> None:
        while len(path) > depth + 1:
            target = self._state(path.pop(), known)
            path[-1] += latest[len(path) - 1], target

    def _state(self, arcs: list[int], known: dict[tuple, int]) -> int:
        key = tuple(arcs)
        if key not in known:
            known[key] = len(self.final)
            terms = arcs[0]
            for label, target in zip(arcs[1::2], arcs[2::2]):
                self.labels.append(label)
                self.targets.append(target)
                self.before.append(terms)
                terms += self.below[target]
            self.first.append(len(self.labels))
            self.final.append(arcs[0])
            self.below.append(terms)
        return known[key]

    def __len__(self) -> int:
        return self.below[self.root]

    def places(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many terms are smaller than each word, and whether it is a term itself.

        All words step through the states together, a byte at a time.
        """
        labels, targets, before, first, final, below = self._arrays
        arcs = np.repeat(np.arange(len(final)), np.diff(first)) * 256 + labels
        text, ends = np.frombuffer(b"".join(words), dtype=np.uint8), np.cumsum([len(w) for w in words], dtype=np.int64)
        at = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(words)]
        smaller, known = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
        going, state = np.arange(len(words)), np.full(len(words), self.root)
        while len(going):
            over = at[going] == ends[going]
            known[going[over]] = final[state[over]]
            going, state = going[~over], state[~over]
            label = text[at[going]]
            arc = np.searchsorted(arcs, state * 256 + label)
            last = arc == first[state + 1]
            smaller[going[last]] += below[state[last]]
            going, label, arc = going[~last], label[~last], arc[~last]
            smaller[going] += before[arc]
            fits = labels[arc] == label
            going, state = going[fits], targets[arc[fits]]
            at[going] += 1
        return smaller, known

    def term(self, ordinal: int) -> bytes:
        """The term with so many smaller ones."""
        state, found = self.root, bytearray()
        while not (self.final[state] and ordinal == 0):
            arc = bisect_right(self.before, ordinal, self.first[state], self.first[state + 1]) - 1
            found.append(self.labels[arc])
            ordinal -= self.before[arc]
            state = self.targets[arc]
        return bytes(found)
