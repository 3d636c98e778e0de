"""NumPy and Arrow helpers for the work inside tasks.

Many short sequences are held as one flat array with ``bounds``: sequence ``i`` is
``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values + GOLDEN_GAMMA
    values ^= values >> 30
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive sequences with these lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive sequences with these lengths, its sequence's number."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before it in some column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin at the marked positions."""
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(is_first))


def pack_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per sequence. A shuffle moves these far more cheaply than single rows."""
    offsets = pa.array(np.asarray(bounds) * flat.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(flat).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(
    values: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The flat array and bounds behind binary or string values. A null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def iter_block_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2**15
) -> Iterator[slice]:
    """Cut a batch of texts into runs of bounded size. A longer text is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        stop = int(np.clip(fitting, start + 1, start + max_rows))
        yield slice(start, stop)
        start = stop
