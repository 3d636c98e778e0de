import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hirehouse.llm import packing, tokens
from hirehouse.llm.plans import default_tokenizer
from hirehouse.llm.sum_of_squares import Piece, SumOfSquaresPacker
from tests.llm.corpus import make_docs_df, generate_text, with_conflicting_columns

TEXT_FRAGMENTS = [*" \n\t\u00a0\u2009\x85aZé×語7.,?'", "  ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer_pair(request):
    tokenizer_json = (
        Path(default_tokenizer()).with_name(request.param).read_text(encoding="utf-8")
    )
    return tokens.BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
@settings(deadline=None)
def test_batch_token_ids_match_reference_tokenizer(tokenizer_pair, texts):
    batch_tokenizer, reference_tokenizer = tokenizer_pair
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("capacity, remembered", [(2**10, 3), (3, 2), (1, 0)])
def test_word_cache_enforces_capacity_and_max_word_length(
    monkeypatch, capacity, remembered
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", capacity)
    cache, cache_misses = tokens._WordCache(), []
    words = [("語" * 5000).encode(), b" one", b" two", b"x" * tokens.LONGEST_REMEMBERED]

    def encode(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return pa.array(
            [word * tokens.TOKEN.itemsize for word in uncached_words.to_pylist()]
        )

    for _ in range(2):
        ids = cache.recall(pa.array(words), encode)
        assert ids.to_pylist() == [word * tokens.TOKEN.itemsize for word in words]
    assert cache_misses == [*words, words[0], *words[1 + remembered :]]


def test_piece_placement_minimizes_sum_of_squares():
    capacity, rng, level_counts = 20, random.Random(1), Counter()
    packer = SumOfSquaresPacker(capacity, max_open=1000)

    def simulate_placement(level, length):
        updated_counts = level_counts + Counter([level + length])
        updated_counts[level] -= 1
        return Counter(
            {
                fill_level: n
                for fill_level, n in updated_counts.items()
                if 0 < fill_level < capacity and n
            }
        )

    for _ in range(500):
        length = rng.randint(1, capacity - 1)
        candidate_levels = [
            level for level in (0, *level_counts) if level + length <= capacity
        ]
        best_level = min(
            candidate_levels,
            key=lambda fill_level: (
                sum(n * n for n in simulate_placement(fill_level, length).values()),
                -fill_level,
            ),
        )
        assert packer.best_level(length) == best_level
        list(packer.add(Piece(None, 0, np.zeros(length))))
        level_counts = simulate_placement(best_level, length)


@given(st.lists(st.integers(1, 40)), st.integers(0, 50))
def test_windows_contain_every_token_exactly_once(lengths, max_open):
    packer = SumOfSquaresPacker(16, max_open)
    pieces = [
        Piece(index, 0, np.arange(length)) for index, length in enumerate(lengths)
    ]
    windows = [window for piece in pieces for window in packer.add(piece)] + list(
        packer.close()
    )
    window_sizes = [sum(len(piece.ids) for piece in window) for window in windows]
    packed_tokens = [
        (p.document, *indexed_token)
        for w in windows
        for p in w
        for indexed_token in enumerate(p.ids, p.start)
    ]
    assert sorted(packed_tokens) == [
        (doc_id, pos, pos) for doc_id, size in enumerate(lengths) for pos in range(size)
    ]
    assert all(0 < size <= 16 for size in window_sizes)
    if max_open >= len(lengths):
        assert sum(size < 16 for size in window_sizes) <= 1


def test_documents_can_be_reconstructed_from_packed_sequences(spark):
    rows = [(doc_id, generate_text(doc_id % 17, doc_id)) for doc_id in range(60)]
    rows += [(60, None), (61, generate_text(3000, 0)), (None, "no id"), (5, rows[5][1])]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows), "ids", "length")
    pieces_df = packing.pack_documents(docs_df, default_tokenizer(), length=64).cache()
    sequences = {
        s.sequence_id: s for s in packing.assemble_sequences(pieces_df, 64, 7).collect()
    }

    reference_tokenizer = Tokenizer.from_file(default_tokenizer())
    actual_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual_tokens.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
    docs_with_eos = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
        )
        for doc_id, text in rows
    ]
    assert actual_tokens == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in docs_with_eos
        for indexed_token in enumerate(ids)
    )
    for sequence_id, row in sequences.items():
        padding = np.frombuffer(row.ids, "<u4")[sequence_lengths[sequence_id] :]
        assert padding.tolist() == [7] * (64 - row.n_tokens)
    assert sum(size < 64 for size in sequence_lengths.values()) <= 3


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_documents(make_docs_df(spark, []), default_tokenizer()).count()
        == 0
    )
