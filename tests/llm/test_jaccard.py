import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirehouse.llm import jaccard, shingles
from hirehouse.llm.divide_skip import InvertedIndex
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_row_counts

TOKEN_SETS = st.sets(st.integers(0, 25), min_size=1)


def brute_force_jaccard(rows, width, threshold):
    def build_shingle_set(text):
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [build_shingle_set(text) for _, text in rows]
    exact_threshold = Fraction(str(threshold))
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and len(a & b) >= exact_threshold * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    result = Counter()
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        member_ids = [rows[node][0] for node in visited if rows[node][0] is not None]
        result[
            doc_id,
            len(shingle_sets[row_index]),
            min(member_ids, default=None),
            len(adjacency[row_index]),
        ] += 1
    return result


def make_corpus():
    rng = random.Random(0)
    boilerplate = generate_text(60, "boilerplate")
    base_text = generate_text(150, "crowd")
    texts = [replace_random_words(base_text, rng.randint(0, 4), n) for n in range(70)]
    texts += [f"{boilerplate} {generate_text(n, n)}" for n in range(40)]
    texts += [generate_text(rng.randint(0, 9), n, vocabulary=2) for n in range(80)]
    texts += [generate_text(200, "chain")]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], 2, step))
    texts += [
        generate_text(30_000, 1),
        replace_random_words(generate_text(30_000, 1), 100, 1),
    ]
    texts += [None, None, "", " \n", "One Two", "one\ttwo", "É", "é"]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[3],
        (4, "another text under a used id"),
        (None, base_text),
        (None, "alone"),
    ]


@given(
    st.lists(TOKEN_SETS, min_size=1), TOKEN_SETS, st.integers(1, 12), st.integers(1, 3)
)
@settings(deadline=None)
def test_divide_skip_matches_brute_force_overlap_search(
    token_sets, query, threshold, stride
):
    set_ids, tokens = np.array(
        [(i, token) for i, token_set in enumerate(token_sets) for token in token_set]
    ).T
    candidate_ids = np.arange(0, len(token_sets), stride)
    index = InvertedIndex(tokens, set_ids, len(token_sets))
    matches = index.search(np.array(sorted(query)), threshold, candidate_ids)
    overlaps = {i: len(token_sets[i] & query) for i in candidate_ids}
    assert dict(zip(*matches)) == {
        i: overlap for i, overlap in overlaps.items() if overlap >= threshold
    }


@pytest.mark.parametrize(("width", "threshold"), [(3, 0.9), (5, 0.8)])
def test_groups_and_edge_counts_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard, "SHARD_NODES", 16)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 50_000)
    rows = make_corpus()
    docs_df = with_conflicting_columns(make_docs_df(spark, rows), "node", "n_shingles")
    assert collect_row_counts(
        jaccard.find_similarity_groups(docs_df, width, threshold)
    ) == brute_force_jaccard(rows, width, threshold)


def test_skipping_connected_nodes_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHARD_NODES", 3)
    rows = make_corpus()[:-4]
    deduplicated_df = jaccard.drop_near_duplicates(
        make_docs_df(spark, rows), width=3, threshold=0.9
    )
    component_ids = {
        (component_id,) for _, _, component_id, _ in brute_force_jaccard(rows, 3, 0.9)
    }
    assert collect_row_counts(deduplicated_df.select("doc_id")) == Counter(
        component_ids
    )


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (7, "a b c d e"),
        (3, "a b c d"),
        (9, "a b c"),
        (3, "a b c d"),
        (5, None),
        (6, None),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, rows)), width=1, threshold=0.8
    )
    assert collect_row_counts(deduplicated_df) == Counter(
        (*row, "clutter", "clutter") for row in rows[2:]
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.find_similarity_groups(make_docs_df(spark, [])).count() == 0
