"""Online bin packing with the sum-of-squares algorithm.

Based on Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the Sum-of-Squares Algorithm for Bin
Packing". An array counts the partially filled windows at each fill level. Each piece is assigned to
the level that minimizes the sum of squared counts. This keeps many different gap sizes available,
so later pieces often fit exactly.
"""

from collections.abc import Iterator
from typing import Any, NamedTuple

import numpy as np

UNAVAILABLE_COST = 2**40


class Piece(NamedTuple):
    """A slice of a document's tokens, beginning at offset ``start``."""

    document: Any
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        remainder = Piece(self.document, self.start + length, self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


PackedWindow = list[Piece]


class SumOfSquaresPacker:
    """Packs documents one at a time, and emits each window as soon as it is full."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._n_open = 0
        self._counts = np.zeros(capacity + 1, np.int64)
        self._open: list[list[PackedWindow]] = [[] for _ in range(capacity)]

    def add(self, piece: Piece) -> Iterator[PackedWindow]:
        """Pack a document and yield completed windows. Long documents first fill whole windows."""
        while len(piece.ids) >= self._capacity:
            full_piece, piece = piece.cut(self._capacity)
            yield [full_piece]
        if not len(piece.ids):
            return
        level = self.best_level(len(piece.ids))
        # Copy the ids so that a buffered piece does not keep its whole token batch in memory.
        window = [
            *(self._take(level) if level else []),
            piece._replace(ids=piece.ids.copy()),
        ]
        level += len(piece.ids)
        if level == self._capacity:
            yield window
            return
        self._open[level].append(window)
        self._counts[level] += 1
        self._n_open += 1
        if self._n_open > self._max_open:
            yield from self.close()

    def best_level(self, length: int) -> int:
        """Return the best fill level for a piece; 0 opens a new window. Higher levels win ties."""
        source_counts = self._counts[: self._capacity - length + 1]
        cost_delta = np.where(
            source_counts > 0, 1 - 2 * source_counts, UNAVAILABLE_COST
        )
        cost_delta[0] = 0
        cost_delta[:-1] += 2 * self._counts[length:-1] + 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def close(self) -> Iterator[PackedWindow]:
        """Flush the open windows, splitting the emptiest to fill the gaps in the fullest."""
        levels = np.repeat(np.arange(self._capacity + 1), self._counts).tolist()
        windows = [(level, self._take(level)) for level in levels]
        emptiest_idx, pending = 0, []
        while emptiest_idx < len(windows) or pending:
            level, window = windows.pop() if emptiest_idx < len(windows) else (0, [])
            while level < self._capacity and (pending or emptiest_idx < len(windows)):
                if not pending:
                    pending = windows[emptiest_idx][1]
                    emptiest_idx = emptiest_idx + 1
                prefix, remainder = pending.pop().cut(self._capacity - level)
                window.append(prefix)
                level += len(prefix.ids)
                if len(remainder.ids):
                    pending.append(remainder)
            yield window

    def _take(self, level: int) -> PackedWindow:
        self._counts[level] -= 1
        self._n_open -= 1
        return self._open[level].pop()
