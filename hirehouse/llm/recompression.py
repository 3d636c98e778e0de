"""Recompression: a locally consistent parse that gives equal word spans equal interior symbols.

Based on Jeż, "Recompression: a simple and powerful technique for word equations". Each round
replaces every maximal run of one symbol with a new symbol, then partitions the alphabet into left
and right symbols and merges every adjacent left-right pair. A new symbol's name is a hash of its
children, and its side is a hash of its name. All tasks therefore produce the same names and merges
without sharing a dictionary.

Each symbol tracks its context: the span of words that determined its creation. Wherever that span
recurs, the same symbol is created at the same offset within it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hirehouse.llm.arrays import mark_run_starts, mix64, find_runs


class Symbols(NamedTuple):
    """Symbols covering the word spans ``[start, end)``, with context spans ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def find_window_anchors(words: np.ndarray, window: int) -> tuple[Symbols, np.ndarray]:
    """Return candidate symbols and, for the window starting at each word, its anchor's index.

    A window's anchor is the longest symbol whose context lies inside it, with ties broken by name,
    round and position. A single word always qualifies. The choice depends only on the window's
    contents, so equal windows have equal anchors at equal offsets. Compression stops when contexts
    exceed 40% of the window size, since wider contexts fit in only a few windows.
    """
    symbols = Symbols(
        *map(np.concatenate, zip(*iter_symbol_levels(words, 2 * window // 5)))
    )
    lengths = np.minimum(symbols.end - symbols.start, 0xFFF).astype(np.uint64)
    ranks = (
        lengths << 52
        | symbols.name >> 44 << 32
        | np.arange(len(lengths), dtype=np.uint64)
    )
    max_ranks = _max_over_covering_ranges(
        np.maximum(symbols.high - window, 0), symbols.low, ranks, len(words)
    )
    return symbols, max_ranks.astype(np.uint32)


def iter_symbol_levels(words: np.ndarray, max_context: int) -> Iterator[Symbols]:
    """Yield the words, then each step's new symbols with contexts up to ``max_context`` words."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, positions, positions + 1, positions, positions + 1)
    yield symbols
    round_number = 0
    while len(symbols.name) > 1 and (symbols.high - symbols.low).min() <= max_context:
        round_number += 1
        symbols, is_new = _compress_runs(symbols, words)
        yield symbols.take(
            np.flatnonzero(is_new & (symbols.high - symbols.low <= max_context))
        )
        symbols, is_new = _compress_pairs(symbols, round_number)
        yield symbols.take(
            np.flatnonzero(is_new & (symbols.high - symbols.low <= max_context))
        )


def _compress_runs(symbols: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    # A run ends where the neighbouring symbol differs. The adjacent word is usually enough to
    # establish that; otherwise the context must include the neighbour's entire context.
    is_run_start = mark_run_starts(symbols.name)
    low, high = _extend_contexts(
        symbols,
        by_previous=is_run_start & ~mark_run_starts(words[symbols.end - 1]),
        by_next=np.roll(is_run_start & ~mark_run_starts(words[symbols.start]), -1),
    )
    low = np.minimum(low, symbols.start - 1)
    high = np.maximum(high, symbols.end + 1)
    starts, lengths = find_runs(is_run_start)
    merged = _merge_symbols(
        symbols._replace(low=low, high=high), is_run_start, starts, lengths
    )
    is_run = lengths > 1
    merged.name[is_run] = mix64(
        mix64(merged.name[is_run]) ^ lengths[is_run].astype(np.uint64)
    )
    return merged, is_run


def _compress_pairs(symbols: Symbols, round_number: int) -> tuple[Symbols, np.ndarray]:
    is_left = mix64(symbols.name + np.uint64(round_number)).view(np.int64) < 0
    low, high = _extend_contexts(symbols, by_previous=~is_left, by_next=is_left)
    is_group_start = np.ones(len(is_left), bool)
    is_group_start[1:] = is_left[1:] | ~is_left[:-1]
    starts, lengths = find_runs(is_group_start)
    merged = _merge_symbols(
        symbols._replace(low=low, high=high), is_group_start, starts, lengths
    )
    is_pair = lengths > 1
    pair_idx = np.flatnonzero(is_pair)
    merged.name[pair_idx] = mix64(
        mix64(merged.name[pair_idx]) + symbols.name[starts[pair_idx] + 1]
    )
    return merged, is_pair


def _extend_contexts(
    symbols: Symbols, by_previous: np.ndarray, by_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each context to cover the contexts of the neighbours selected by the masks.

    The sequence is padded with one unknown word at each end.
    """
    low = np.concatenate([symbols.start[:1] - 1, symbols.low, symbols.end[-1:]])
    high = np.concatenate([symbols.start[:1], symbols.high, symbols.end[-1:] + 1])
    left_extension = np.maximum(
        (symbols.low - low[:-2]) * by_previous, (symbols.low - low[2:]) * by_next
    )
    right_extension = np.maximum(
        (high[:-2] - symbols.high) * by_previous, (high[2:] - symbols.high) * by_next
    )
    return symbols.low - np.maximum(left_extension, 0), symbols.high + np.maximum(
        right_extension, 0
    )


def _merge_symbols(
    symbols: Symbols,
    is_group_start: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> Symbols:
    """Merge each group of adjacent symbols into one, keeping the first member's name."""
    low = symbols.low[starts]
    high = symbols.high[starts]
    continuation_idx = np.flatnonzero(~is_group_start)
    group_idx = continuation_idx - np.arange(1, len(continuation_idx) + 1)
    np.minimum.at(low, group_idx, symbols.low[continuation_idx])
    np.maximum.at(high, group_idx, symbols.high[continuation_idx])
    end = symbols.end[starts + lengths - 1]
    return Symbols(symbols.name[starts], symbols.start[starts], end, low, high)


def _max_over_covering_ranges(
    first: np.ndarray, last: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value of the ranges ``[first, last]`` covering it.

    Uses a reverse sparse table: each range is stored as two overlapping ranges of power-of-two
    length, and each level's maxima are then propagated down to the next.
    """
    levels = np.frexp((last - first + 1).astype(np.float32))[1] - 1
    maxima = np.zeros(size, np.uint64)
    for level in range(levels.max(initial=0), -1, -1):
        width = 2**level
        maxima[width:] = np.maximum(maxima[width:], maxima[:-width])
        range_idx = np.flatnonzero(levels == level)
        np.maximum.at(maxima, first[range_idx], values[range_idx])
        np.maximum.at(maxima, last[range_idx] - width + 1, values[range_idx])
    return maxima
