import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirehouse.llm import merkle
from tests.llm.corpus import PYTHON_NODE_PATTERN, make_docs_df, with_conflicting_columns
from tests.support import collect_row_counts, get_final_plan


def reference_merkle_root(text):
    def hash_node(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaf_hash = hash_node("paragraph", paragraph)
        sections[-1] += leaf_hash
        if not paragraph or leaf_hash[0] in merkle.SECTION_BOUNDARY_PREFIXES:
            sections.append("")
    return hash_node(
        "root", "".join(hash_node("section", leaves) for leaves in sections if leaves)
    )


def compare_text_pairs(spark, pairs):
    pairs_df = make_docs_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    trees_df = pairs_df.select(
        "n", *(merkle.merkle_tree(F.col(name)).alias(name) for name in "ab")
    )
    result_rows = trees_df.select(
        "n", merkle.compare_trees(F.col("a"), F.col("b"))
    ).collect()
    return [comparison for _, comparison in sorted(result_rows)]


def test_root_hashes_match_reference_without_python_udfs(spark):
    multiline_text = "\n".join(f"line {n}" for n in range(100))
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\n\nb",
        "é😀\r\n",
        multiline_text,
        multiline_text,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts]), "tree", "fingerprint"
    )
    fingerprints_df = merkle.fingerprint_documents(docs_df)
    assert collect_row_counts(fingerprints_df.select("text", "fingerprint")) == Counter(
        (t, reference_merkle_root(t)) for t in texts
    )
    assert len({reference_merkle_root(text) for text in texts}) == len(texts) - 2
    assert not PYTHON_NODE_PATTERN.search(get_final_plan(fingerprints_df))
    assert merkle.fingerprint_documents(make_docs_df(spark, [])).collect() == []


def test_tree_comparison_locates_edits_in_long_text(spark):
    old = [f"paragraph {n}" for n in range(60_000)]
    new = ["inserted", *old[:500], "changed", *old[501:-1]]
    (comparison,) = compare_text_pairs(spark, [("\n".join(old), "\n".join(new))])
    assert (comparison.equal, comparison.removed, comparison.added) == (
        False,
        [500, 59_999],
        [0, 501],
    )


def test_tree_comparison_matches_paragraph_multiset_difference(spark):
    rng = random.Random(0)
    paragraphs = ["", "a", "bb", "é", "x. y! a", "y! z", *map(str, range(12))]
    texts = [
        "\n".join(rng.choices(paragraphs, k=rng.randint(1, 30))) for _ in range(200)
    ]
    pairs = [*zip(texts, texts[1:]), ("a\nb", "b\na"), ("same", "same"), ("", "")]
    for pair, comparison in zip(pairs, compare_text_pairs(spark, pairs), strict=True):
        old, new = (text.split("\n") for text in pair)
        removed = Counter(old) - Counter(new)
        added = Counter(new) - Counter(old)
        old_sentences, new_sentences = (
            Counter(re.split(r"\n|(?<=[.!?]) ", text)) for text in pair
        )
        edited_bytes = sum(
            len(s.encode()) + 1
            for s in (
                (old_sentences - new_sentences) + (new_sentences - old_sentences)
            ).elements()
        )
        assert comparison.equal == (old == new)
        assert Counter(old[index] for index in comparison.removed) == removed
        assert Counter(new[index] for index in comparison.added) == added
        assert comparison.likeness == pytest.approx(
            1 - edited_bytes / (len("".join(pair).encode()) + 2)
        )
