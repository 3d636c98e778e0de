"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirehouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    unpack_binary,
)

LIMB_BYTES = 8
LIMB_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(LIMB_BYTES + 1)], np.uint64
)
GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """A batch of words ``data[starts[i]:ends[i]]``, with each text's word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def marked(
        cls, data: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build words from runs of True in ``word_mask``, which must be False at each text's end."""
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, text_offsets = unpack_binary(terminated, np.uint8)
        return cls.marked(data, ~is_ascii_space(data), text_offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_length`` elements."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        byte_lengths = (self.ends - self.starts).clip(
            max=max_length
        ) * self.data.itemsize
        padded = np.concatenate(
            [self.data.view(np.uint8), np.zeros(LIMB_BYTES, np.uint8)]
        )
        limb_view = np.ndarray(self.data.nbytes, "<u8", padded, strides=(1,))
        n_limbs = (byte_lengths + LIMB_BYTES - 1) // LIMB_BYTES
        limb_offsets = concat_ranges(0, n_limbs) * LIMB_BYTES
        remaining_bytes = np.repeat(byte_lengths, n_limbs) - limb_offsets
        limbs = limb_view[
            np.repeat(self.starts * self.data.itemsize, n_limbs) + limb_offsets
        ]
        limbs &= LIMB_MASKS[np.minimum(remaining_bytes, LIMB_BYTES)]
        prefix_sums = np.cumsum(mix64(mix64(limbs) + remaining_bytes.view(np.uint64)))[
            lengths_to_offsets(n_limbs)[1:] - 1
        ]
        return np.diff(prefix_sums, prepend=np.uint64(0))


class SpanHasher:
    """Computes the Karp-Rabin fingerprint of any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA_INVERSE))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters of the texts as code points, and each text's offsets.

    Each run of non-letters collapses to a single 0, and every text starts and ends with a 0. A text
    that is null or has no letters becomes a single 0.
    """
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace')} " for text in raw_texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = _build_lowercase_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    keep_mask = code_points != 0
    keep_mask[1:] |= code_points[:-1] != 0
    keep_mask[offsets[:-1]] = True
    return code_points[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    )
    table[letters] = [
        ord(chr(code_point).lower()[0]) for code_point in letters.tolist()
    ]
    return table
