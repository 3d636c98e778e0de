"""Tests for the corpus jobs and pipeline, using the sample corpus and small synthetic corpora."""

import re
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hirehouse.llm import plans, plans_sql
from tests.llm.corpus import (
    make_docs_df,
    replace_random_words,
    lower_ascii,
    generate_language_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts

DOCUMENT_DDL = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize("job", [plans.similar_documents, plans.repeated_passages])
def test_exact_jobs_match_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.execute(
            getattr(plans_sql, job.__name__.upper())
        ).fetchall()
    assert collect_row_counts(job(spark, sample_dir)) == Counter(expected)


def test_packing_covers_all_tokens_with_minimal_padding(spark, sample_dir, documents):
    tokenizer = Tokenizer.from_file(plans.default_tokenizer())
    encoded = tokenizer.encode_batch(
        [doc["text"] for doc in documents.values()], False, False
    )
    token_ids = {
        doc_id: np.array([*tokens.ids, 0], "<u4")
        for doc_id, tokens in zip(documents, encoded)
    }
    pieces = sorted(plans.packed_pieces(spark, sample_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        assert piece.start == token_counts[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert token_counts.total() > 0.99 * 1024 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_nearest_neighbour_recall(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    ids = np.array(table["vec_id"])
    vectors = np.array(table["embedding"])
    expected = {
        (query_id, neighbour_id)
        for query_id, query in zip(ids[ids % 100 == 0], vectors[ids % 100 == 0])
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - query, axis=1))[1:11]
        ]
    }
    actual = set(
        collect_row_counts(
            plans.nearest_vectors(spark, sample_dir).select("query_id", "vec_id")
        )
    )
    assert len(actual & expected) >= 0.95 * len(expected)


def test_held_out_language_accuracy(spark, sample_dir, documents):
    held_out = plans.document_languages(spark, sample_dir).filter("held_out").collect()
    expected_ids = {
        doc_id for doc_id in documents if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {row.doc_id for row in held_out} == expected_ids
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in held_out])
        > 0.95
    )


def test_held_out_toxicity_auc(spark, sample_dir):
    labels_df = plans.read_table(spark, sample_dir, "labels")
    scores = defaultdict(list)
    for row in (
        plans.document_toxicity(spark, sample_dir).join(labels_df, "doc_id").collect()
    ):
        scores[row.held_out, row.toxic].append(row.score)
    assert np.greater.outer(scores[True, 1], scores[True, 0]).mean() > 0.9


def test_source_mix_matches_targets_within_tolerance(spark, sample_dir):
    mix_df = (
        plans.source_mix(spark, sample_dir).groupBy("source", "target").sum("taken")
    )
    assert all(
        sampled == pytest.approx(target, rel=0.02)
        for _, target, sampled in mix_df.collect()
    )


def test_base_licenses_match_brute_force_search(spark, sample_dir, documents):
    for row in plans.license_report(spark, sample_dir).collect():
        text = lower_ascii(documents[row.doc_id]["text"])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        matches = sorted(
            (pos, label)
            for phrase, label in plans.BASE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        )
        match_bounds = (matches[0][0], matches[-1][0]) if matches else (None, None)
        assert row[1:5] == (len(words), len(matches), *match_bounds)
        assert row.base_labels == ",".join(sorted({label for _, label in matches}))
        assert {label for _, label in matches} <= set(row.labels.split(","))


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    texts = dict(
        enumerate(generate_language_text("aa", 200, seed) for seed in range(30))
    )
    unique_text = generate_language_text("aa", 150, 99)
    texts |= {
        30: None,
        31: "1234",
        32: texts[0],
        33: replace_random_words(texts[1], 1, 0),
        34: "",
    }
    texts |= {35: f"{unique_text} {texts[2]}", 36: " ".join(texts[3].split()[:60])}
    texts |= {
        37: generate_language_text("aa", 5000, 98),
        None: generate_language_text("aa", 30, 97),
    }
    sources = ["x", "y", None]
    rows = [
        (n, text, "aa" if n else None, sources[(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, rows[5]], DOCUMENT_DDL), "score", "shard", "cut"
    )
    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(docs_df.collect())

    lang_filtered, doc_deduped, span_deduped, mixed, _ = (
        Counter(row.doc_id for row in r) for r in results
    )
    assert Counter([*texts, 5]) - lang_filtered == Counter([30, 31, 34])
    assert lang_filtered - doc_deduped == Counter([5, 32, 33])
    assert doc_deduped - span_deduped == Counter([36])
    for row in results[2] + results[3]:
        assert (row.text, row.n_chars) == (
            (texts | {35: unique_text})[row.doc_id],
            len(row.text),
        )
    assert max(mixed.values()) == 2
    assert Counter(piece.doc_id for piece in results[4] if piece.start == 0) == mixed


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_docs_df(spark, [], DOCUMENT_DDL).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
