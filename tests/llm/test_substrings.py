import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirehouse.llm import arrays, recompression, substrings
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts


def brute_force_deduplicate(rows, window):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(row[1]), set()
        for pos in range(len(words) - window + 1):
            ngram = tuple(words[pos : pos + window])
            if ngram in seen:
                removed.update(range(pos, pos + window))
            seen.add(ngram)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[row] = row[0], len(words), len(removed), deduped_text
    return Counter(results[row] for row in rows)


def make_corpus():
    rng = random.Random(0)
    passage = generate_text(400, "passage").split()
    texts = []
    for n in range(120):
        start = rng.randrange(380)
        excerpt = " ".join(passage[start : start + rng.randint(15, 60)])
        texts.append(
            f"{generate_text(n % 7, n)} {excerpt}\n{generate_text(n % 5, -n - 1)}"
        )
    texts += [generate_text(300, n, vocabulary=n % 3 + 1) for n in range(30)]
    texts += [
        replace_random_words(generate_text(200, "crowd"), 5, n) for n in range(30)
    ]
    texts += [
        "a b c " * 50,
        "x " * 5000,
        generate_text(40_000, 1) + " " + generate_text(25, 1),
        None,
        "",
        " ",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    return [*rows, *rows[:10], (None, " ".join(passage))]


@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 60))
@settings(deadline=None)
def test_identical_windows_have_same_anchor_and_offset(seed, vocab_size, window):
    rng = np.random.default_rng(seed)
    passage = rng.integers(vocab_size, size=90)
    prefixes = [rng.integers(vocab_size + 2, size=n % 5) for n in range(8)]
    excerpts = [passage[rng.integers(20) : 90 - rng.integers(20)] for _ in prefixes]
    words = np.concatenate(
        [segment for pair in zip(prefixes, excerpts) for segment in pair]
    )
    symbols, anchor_indices = recompression.find_window_anchors(
        arrays.mix64(words.astype(np.uint64)), window
    )
    anchors = {}
    for pos in range(len(words) - window + 1):
        symbol_id, *offsets = symbols.take(anchor_indices[pos])
        start, end, low, high = (offset - pos for offset in offsets)
        assert 0 <= low <= start < end <= high <= window
        anchor = symbol_id, start, end, low, high
        assert anchors.setdefault(tuple(words[pos : pos + window]), anchor) == anchor


def test_run_and_pair_compression_maps_each_symbol_to_one_sequence():
    words = np.random.default_rng(0).integers(3, size=5000)
    expansions = {}
    for symbols in recompression.iter_symbol_levels(
        arrays.mix64(words.astype(np.uint64)), 40
    ):
        for symbol_id, start, end, _, _ in zip(*symbols):
            assert expansions.setdefault(symbol_id, tuple(words[start:end])) == tuple(
                words[start:end]
            )
    assert (0, 0, 0) in expansions.values()
    assert max(map(len, expansions.values())) > 12


def test_common_phrase_does_not_skew_buckets():
    texts = [
        f"{generate_text(6, n)} {generate_text(12, 'phrase')} {generate_text(6, n + 0.5)}"
        for n in range(3000)
    ]
    batch = pa.record_batch(
        {"doc_order": range(3000), "text_hash": [0] * 3000, "text": texts}
    )
    bucket_sizes = Counter()
    for bucket_batch in substrings._partition_spans(
        substrings._build_anchored_spans(batch, 20), buckets=20
    ):
        bucket_sizes.update(
            {row["bucket"]: len(row["stretches"]) for row in bucket_batch.to_pylist()}
        )
    assert max(bucket_sizes.values()) < 1.5 * bucket_sizes.total() / 20


@pytest.mark.parametrize("window", [2, 20, 50])
def test_span_removal_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(substrings, "TEXT_BYTES_PER_BUCKET", 50_000)
    rows = make_corpus()
    deduped_df = substrings.remove_repeated_spans(
        with_conflicting_columns(make_docs_df(spark, rows), "cut", "n_words"), window
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in deduped_df.collect()
    ]
    assert Counter(actual) == brute_force_deduplicate(rows, window)


def test_preserves_whitespace_outside_removed_spans_and_drops_emptied_documents(spark):
    rows = [
        (1, " a b c "),
        (2, "x\n\ny a\tb c z\n"),
        (3, "é a b c\n"),
        (4, "a b c"),
        (5, None),
    ]
    assert collect_row_counts(
        substrings.deduplicate_substrings(make_docs_df(spark, rows), window=3)
    ) == Counter([(1, " a b c "), (2, "x\n\ny z\n"), (3, "é\n"), (5, None)])


def test_texts_with_same_id_are_deduplicated_separately(spark):
    rows = [(1, "a b c"), (2, "a b c p q r"), (2, "s t u a b c")]
    deduped_rows = (
        substrings.remove_repeated_spans(make_docs_df(spark, rows), window=3)
        .filter("doc_id = 2")
        .collect()
    )
    assert {
        row.text: [tuple(span) for span in row.removed] for row in deduped_rows
    } == {
        "p q r": [(0, 3)],
        "s t u": [(3, 3)],
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    assert collect_row_counts(
        substrings.deduplicate_substrings(make_docs_df(spark, rows))
    ) == Counter(rows)
