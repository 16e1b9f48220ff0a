"""A minimal acyclic transducer: a sorted vocabulary that maps each term to its place.

Terms share their common beginnings and endings as one path, so the automaton is
far smaller than the list.  Each arc carries the number of terms that come before
those behind it; the sum along a term's path is the term's ordinal, its place in
the sorted vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """Arcs by state and byte (``state * 256 + byte``, ascending), and which states end a term; the last state is the first one read."""

    arcs: np.ndarray
    targets: np.ndarray
    passed: np.ndarray
    final: np.ndarray

    def ordinals(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The ordinal of every term, or -1; term ``i`` is the bytes ``offsets[i]:offsets[i + 1]`` of ``data``."""
        size = np.diff(offsets)
        found = np.full(len(size), -1)
        alive, ordinal = np.arange(len(size)), np.zeros(len(size), np.int64)
        state = np.full(len(size), len(self.final) - 1)
        read = 0
        while len(alive):
            done = size[alive] == read
            ends = done & self.final[state]
            found[alive[ends]] = ordinal[ends]
            alive, state, ordinal = alive[~done], state[~done], ordinal[~done]
            wanted = state * 256 + data[offsets[alive] + read]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), max(0, len(self.arcs) - 1))
            there = self.arcs[arc] == wanted if len(self.arcs) else np.zeros(len(alive), bool)
            alive, arc = alive[there], arc[there]
            state, ordinal = self.targets[arc], ordinal[there] + self.passed[arc]
            read += 1
        return found


class Builder:
    """Builds a transducer from distinct terms in ascending order, one at a time.

    Only the states along the latest term are open.  A state is closed once no
    later term can pass it; equal closed states are one.
    """

    def __init__(self) -> None:
        self.count = 0
        self._term = b""
        self._open: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
        self._closed: dict[tuple[bool, tuple[tuple[int, int], ...]], int] = {}

    def add(self, term: bytes) -> None:
        last, shared = self._term, 0
        for a, b in zip(last, term):
            if a != b:
                break
            shared += 1
        self._close(shared)
        self._open += [(False, []) for _ in range(len(term) - shared)]
        self._open[-1] = (True, self._open[-1][1])
        self._term = term
        self.count += 1

    def _close(self, depth: int) -> None:
        while len(self._open) > depth + 1:
            final, arcs = self._open.pop()
            state = self._closed.setdefault((final, tuple(arcs)), len(self._closed))
            self._open[-1][1].append((self._term[len(self._open) - 1], state))

    def finish(self) -> Transducer:
        self._close(0)
        final, arcs = self._open[0]
        states = [*self._closed, (final, tuple(arcs))]
        terms = np.zeros(len(states), np.int64)  # that each state leads to
        rows = []
        for state, (ends, arcs) in enumerate(states):
            before = int(ends)
            for byte, target in arcs:
                rows.append((state * 256 + byte, target, before))
                before += int(terms[target])
            terms[state] = before
        table = np.array(rows, np.int64).reshape(-1, 3)
        return Transducer(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(), np.array([ends for ends, _ in states]))


def build(terms: Iterable[bytes]) -> Transducer:
    """The transducer of distinct terms in ascending order."""
    builder = Builder()
    for term in terms:
        builder.add(term)
    return builder.finish()
