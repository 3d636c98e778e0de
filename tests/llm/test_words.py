import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hirehouse.llm import arrays
from hirehouse.llm.words import SpanHasher, Words, extract_letters
from tests.llm.corpus import split_words

TEXTS = st.lists(
    st.none() | st.text("ab \t\n\x0b\x1c\x00é\u00a0語1", max_size=40), min_size=1
)


@given(TEXTS)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert actual.counts.tolist() == [len(split_words(text)) for text in texts]
    pairs = set(zip(expected, actual.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(expected)) == len({word_hash for _, word_hash in pairs})
    )


@given(TEXTS)
@settings(deadline=None)
def test_extract_letters_collapses_non_letter_runs_to_single_zero(texts):
    letters, offsets = extract_letters(pa.array(texts, pa.string()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        normalized = "".join(c if c.isalpha() else " " for c in text or "")
        assert "".join(map(chr, letters[start:end])) == "\0".join(
            ["", *normalized.split(), ""]
        )


def test_span_hashes_depend_on_content_and_order_but_not_position():
    hasher = SpanHasher(arrays.mix64(np.array([1, 2, 3, 1, 2, 1], np.uint64)))
    original_hash, duplicate_hash, reversed_hash = hasher(
        np.array([0, 3, 4]), np.array([2, 5, 6])
    )
    assert original_hash == duplicate_hash != reversed_hash


def test_block_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["aa", None, "bb", "c" * 100, "d", "e", "f"])
    bounds = [
        (block.start, block.stop)
        for block in arrays.iter_block_slices(texts, max_bytes=4, max_rows=2)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 4), (4, 6), (6, 7)]
