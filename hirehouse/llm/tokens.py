"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hirehouse.llm import arrays
from hirehouse.llm.words import Words, is_ascii_space

TOKEN = np.dtype("<u4")
REMEMBERED_WORDS = 2**20
LONGEST_REMEMBERED = 32
WORDS_PER_CALL = 2048
PUNCTUATION = ".,:;!?"


class BatchTokenizer:
    """Produces exactly the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across a boundary where whitespace follows non-whitespace,
    or where punctuation follows a letter. Texts are split at these boundaries and only uncached
    words are tokenized, which is many times faster. Other tokenizer types fall back to encoding
    each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = _supports_word_splitting(json.loads(definition))
        self._memory = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets. Null texts count as empty."""
        if not self._by_word:
            encoded_texts = [self._encode(text or "") for text in texts.to_pylist()]
            return arrays.unpack_binary(pa.array(encoded_texts, pa.binary()), TOKEN)
        data, text_offsets = arrays.unpack_binary(texts, np.uint8)
        word_offsets = _find_word_offsets(data, text_offsets)
        dict_encoded = arrays.pack_binary(data, word_offsets).dictionary_encode()
        ids_per_word = self._memory.recall(dict_encoded.dictionary, self._encode_words)
        ids, id_offsets = arrays.unpack_binary(
            ids_per_word.take(dict_encoded.indices), TOKEN
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _encode(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN
        ).tobytes()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(strings) + 1))
        return arrays.pack_binary(np.array(encoded.ids, TOKEN), offsets)


class _WordCache:
    """Caches token ids for the first ``REMEMBERED_WORDS`` short words in a fixed-size hash table.

    Words longer than ``LONGEST_REMEMBERED`` bytes are never cached. In writing systems without
    spaces they are whole paragraphs, which rarely recur and are unbounded in size.
    """

    def __init__(self):
        self._slots = np.zeros(4 * REMEMBERED_WORDS, np.int32)
        self._words = _ChunkedBinaryStore(REMEMBERED_WORDS, LONGEST_REMEMBERED)
        self._ids = _ChunkedBinaryStore(
            REMEMBERED_WORDS, LONGEST_REMEMBERED * TOKEN.itemsize
        )

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Look up the token ids of distinct ``words``, calling ``encode`` on cache misses."""
        data, offsets = arrays.unpack_binary(words, np.uint8)
        slots = Words(data, offsets[:-1], offsets[1:], offsets[:1]).hashes() % len(
            self._slots
        )
        rows = self._slots[slots]
        is_miss = pc.not_equal(self._words.take(rows), words)
        miss_idx = np.flatnonzero(is_miss)
        batches = (
            miss_idx[start : start + WORDS_PER_CALL]
            for start in range(0, len(miss_idx), WORDS_PER_CALL)
        )
        new_ids = pa.concat_arrays(
            [words[:0], *(encode(words.take(batch)) for batch in batches)]
        )

        free_capacity = REMEMBERED_WORDS - self._words.size
        to_cache = np.flatnonzero(np.diff(offsets)[miss_idx] <= LONGEST_REMEMBERED)[
            :free_capacity
        ]
        self._slots[slots[miss_idx[to_cache]]] = self._words.size + np.arange(
            len(to_cache)
        )
        self._words.extend(words.take(miss_idx[to_cache]))
        self._ids.extend(new_ids.take(to_cache))
        return pc.replace_with_mask(self._ids.take(rows), is_miss, new_ids)


class _ChunkedBinaryStore:
    """Stores binary values in preallocated buffers, so appending never copies existing values.

    A new store holds a single empty value.
    """

    def __init__(self, capacity: int, max_value_bytes: int):
        self._data = np.empty(capacity * max_value_bytes, np.uint8)
        self._bounds = np.zeros(capacity + 1, np.int32)
        self.size = 1

    def extend(self, values: pa.Array) -> None:
        data, offsets = arrays.unpack_binary(values, np.uint8)
        used_bytes = self._bounds[self.size]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.size : self.size + len(offsets)] = used_bytes + offsets
        self.size += len(values)

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), self.size, buffers).take(rows)


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or any(c.isspace() or c in PUNCTUATION for c in token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the safe split offsets: between texts, before whitespace and before punctuation.

    ASCII whitespace must follow a visible ASCII character, or a two-byte character from U+00C0 up.
    Punctuation must follow an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_punctuation = np.any([data == ord(char) for char in PUNCTUATION], axis=0)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & is_ascii_space(data[1:]) | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
