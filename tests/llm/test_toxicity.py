"""Tests for the toxicity classifier. The insults are synthetic nonsense words."""

import random
import tracemalloc

import numpy as np
import pytest

from hirehouse.llm import arrays, text_cnn, toxicity
from hirehouse.sources.local_rows import create_local_df
from tests.llm.corpus import (
    SYLLABLES,
    make_docs_df,
    generate_language_text,
    with_conflicting_columns,
)

DOCUMENT_DDL = "doc_id long, text string, lang string"
LABEL_DDL = "doc_id long, toxic int"
INSULTS = {"aa": "Grubwit", "bb": "zorkling", "cc": "бяка"}


def make_labelled_corpus(num_docs):
    rng, rows, labels = random.Random(0), [], {}
    for doc_id in range(num_docs):
        lang = rng.choice(list(SYLLABLES))
        words = generate_language_text(lang, rng.randint(3, 120), doc_id).split()
        labels[doc_id] = int(rng.random() < 0.2)
        if labels[doc_id]:
            words.insert(rng.randrange(len(words)), INSULTS[lang])
        rows.append((doc_id, " ".join(words), lang))
    return rows, labels


def make_small_network():
    rng = np.random.default_rng(0)
    network = text_cnn.TextCnn(
        np.arange(30, dtype=np.uint32), text_cnn.Training(filters=3)
    )
    network.embeddings[1:] = rng.normal(size=network.embeddings[1:].shape)
    network.biases += 0.1
    return network, [
        rng.integers(0, 31, (n, text_cnn.HASHES_PER_WORD)) for n in (9, 0, 1, 40)
    ]


def compute_logits(network, texts):
    return network.logits(
        np.concatenate(texts), arrays.lengths_to_offsets([len(text) for text in texts])
    )


def test_chunked_logits_match_naive_convolution(monkeypatch):
    monkeypatch.setattr(text_cnn, "WORDS_AT_ONCE", 7)
    network, texts = make_small_network()
    expected = []
    for text in texts:
        vectors = np.pad(network.embeddings[text].sum(axis=1), ((0, 4), (0, 0)))
        positions = range(max(len(text), 1))
        pooled = [
            np.max(
                [
                    np.einsum("wfd,wd->f", kernel, vectors[pos : pos + len(kernel)])
                    for pos in positions
                ],
                axis=0,
            )
            for kernel in network.kernels
        ]
        expected.append((np.maximum(pooled + network.biases, 0) * network.output).sum())
    assert compute_logits(network, texts) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("at_once", [7, 1000])
def test_gradients_match_finite_differences(monkeypatch, at_once):
    monkeypatch.setattr(text_cnn, "WORDS_AT_ONCE", at_once)
    (network, texts), labels = make_small_network(), np.array([1, 0, 0, 1])
    dense_grads, embedding_indices, sparse_grads = network.gradients(texts, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_indices, sparse_grads)

    def compute_loss():
        logits = compute_logits(network, texts)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    parameters = [*network.dense_parameters, network.embeddings]
    for parameter, gradient in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        parameter.flat[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient.flat[max_index], rel=0.05
        )
        parameter.flat[max_index] -= 1e-3


def test_training_on_long_text_has_bounded_peak_memory():
    network, _ = make_small_network()
    text = np.ones((500_000, text_cnn.HASHES_PER_WORD), np.int32)
    tracemalloc.start()
    network.gradients([text], np.array([1]))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * text.nbytes


def test_classifies_held_out_and_edge_case_documents(spark):
    rows, true_labels = make_labelled_corpus(900)
    long_toxic_text = f"{generate_language_text('aa', 100_000, 0)} {INSULTS['aa']}"
    edge_cases = [
        (900, None, None),
        (901, "", "aa"),
        (902, long_toxic_text, "cc"),
        (None, "kalo", None),
        rows[0],
    ]
    label_rows = [(n, true_labels[n]) for n in range(600)] + [
        (0, true_labels[0]),
        (900, 0),
        (901, None),
        (None, 1),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows + edge_cases, DOCUMENT_DDL),
        "toxic",
        "score",
        "language",
    )
    labels_df = create_local_df(spark, label_rows, LABEL_DDL)
    model = toxicity.fit_toxicity(docs_df, labels_df, max_documents=500)
    scored_rows = toxicity.score_toxicity(docs_df, model, labels_df).collect()

    expected = true_labels | {900: 0, 901: 0, 902: 1, None: 0}
    assert len(scored_rows) == len(rows + edge_cases)
    assert all(
        row.predicted == expected[row.doc_id] == (row.score >= 0.5)
        for row in scored_rows
    )
    languages = {row.doc_id: row.language for row in scored_rows}
    assert (languages[900], languages[902]) == ("und", "aa")


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    logits = {"high": (1.9, 4.0), "low": (-5.0, -2.0), "sound": (-3.0, 3.0)}
    cases = [
        (lang, toxic, pair[toxic]) for lang, pair in logits.items() for toxic in (0, 1)
    ] * 10
    logit_rows = [(n, logit, lang) for n, (lang, _, logit) in enumerate(cases)]
    thresholds = toxicity.calibrate_thresholds(
        create_local_df(
            spark, logit_rows, "doc_id long, logit double, language string"
        ),
        create_local_df(
            spark, [(n, case[1]) for n, case in enumerate(cases)], LABEL_DDL
        ),
    )
    assert thresholds == {"high": 2.0, "low": -2.0, "sound": 0.0}


@pytest.mark.parametrize("rows", [[], [(1, "some words", "aa")]])
def test_predicts_non_toxic_without_labels(spark, rows):
    docs_df = make_docs_df(spark, rows, DOCUMENT_DDL)
    labels_df = create_local_df(spark, [], LABEL_DDL)
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity(docs_df, labels_df), labels_df
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)
