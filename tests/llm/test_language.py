import numpy as np
import pyarrow as pa
import pytest

from hirehouse.errors import HirehouseError
from hirehouse.llm import language
from hirehouse.llm.words import extract_letters
from tests.llm.corpus import (
    SYLLABLES,
    make_docs_df,
    generate_language_text,
    with_conflicting_columns,
)
from tests.support import collect_row_counts, rows_of

LABELLED_DDL = "doc_id long, text string, lang string"


def make_labelled_docs(docs_per_language, n_words, seed):
    labels = list(SYLLABLES) * docs_per_language
    return [
        (i, generate_language_text(lang, n_words, seed + i), lang)
        for i, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (90, None, "dd"),
        (91, "123", "dd"),
        (92, generate_language_text("aa", 50, 0), None),
    ]
    return language.fit_languages(
        make_docs_df(spark, make_labelled_docs(10, 40, 0) + unusable_rows, LABELLED_DDL)
    )


def profile(encoder, text):
    return encoder.profiles(*extract_letters(pa.array([text])), np.array([0]))[0]


def test_profile_sums_products_of_permuted_letter_vectors(monkeypatch):
    monkeypatch.setattr(language, "NGRAMS_UNPACKED_AT_ONCE", 3)
    unigram_encoder = language.Encoder(256, ngram=1)
    letter_vectors = {" ": profile(unigram_encoder, "")}
    letter_vectors |= {
        letter: profile(unigram_encoder, letter) - 2 * letter_vectors[" "]
        for letter in "abn"
    }
    text_vectors = [letter_vectors[letter] for letter in " banana ab "]
    trigram_vectors = [
        np.roll(a, 128) * np.roll(b, 64) * c
        for a, b, c in zip(text_vectors, text_vectors[1:], text_vectors[2:])
    ]
    assert set(letter_vectors["a"]) == {-1, 1}
    assert np.array_equal(
        profile(language.Encoder(256), "BANANA, 42 ab"), np.sum(trigram_vectors, axis=0)
    )


def test_batch_profiles_match_individual_profiles_for_large_alphabet():
    rng = np.random.default_rng(0)
    encoder = language.Encoder(256)
    cjk_texts = [
        "".join(map(chr, 0x4E00 + rng.integers(0, 5000, n))) for n in range(0, 1200, 40)
    ]
    texts = [
        None,
        *(
            f"{text} {generate_language_text('aa', 30, n)}"
            for n, text in enumerate(cjk_texts)
        ),
        "a" * 900,
        "",
    ]
    batch_profiles = encoder.profiles(
        *extract_letters(pa.array(texts)), np.arange(len(texts))
    )
    assert np.array_equal(batch_profiles, [profile(encoder, text) for text in texts])
    cjk_profiles = encoder.profiles(
        *extract_letters(pa.array(cjk_texts)), np.arange(len(cjk_texts))
    )
    assert np.array_equal(cjk_profiles, [profile(encoder, text) for text in cjk_texts])


@pytest.mark.parametrize("at_once", [1, 2, 7, 100])
def test_classification_is_independent_of_chunk_size(monkeypatch, at_once):
    encoder = language.Encoder(256)
    labels = list(SYLLABLES)
    prototypes = language._l2_normalize(
        np.array(
            [profile(encoder, generate_language_text(lang, 99, 0)) for lang in labels]
        )
    )
    model = language.LanguageModel(encoder, tuple(labels), prototypes)
    texts = pa.array(
        [None, *(generate_language_text(lang, 40, 1) for lang in labels), "", "7"]
    )
    expected = model.classify(texts)
    monkeypatch.setattr(language, "NGRAMS_BOUND_AT_ONCE", at_once)
    assert all(
        len(chunk.which) <= at_once for chunk in encoder.ngrams(*extract_letters(texts))
    )
    assert model.classify(texts) == expected
    assert model.nearest(*extract_letters(texts)).to_pylist() == [
        "und",
        *labels,
        "und",
        "und",
    ]


def test_identify_language_and_nearest_classify_held_out_texts(spark, model):
    rows = make_labelled_docs(40, 5, 1000)
    predictions = language.identify_language(
        make_docs_df(spark, rows, LABELLED_DDL), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.1 < row.score <= 1 for row in predictions
    )
    nearest_labels = model.nearest(
        *extract_letters(pa.array([text for _, text, _ in rows]))
    )
    assert nearest_labels.to_pylist() == [lang for _, _, lang in rows]


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    mixed_language_text = f"{generate_language_text('aa', 3000, 1)} {generate_language_text('bb', 200_000, 2)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?!"),
        (None, mixed_language_text),
        (5, "kalo"),
        (5, "kalo"),
    ]
    predictions_df = language.identify_language(
        with_conflicting_columns(make_docs_df(spark, rows), "Score"), model
    )
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "row",
        "text_hash",
        "score",
        "lang_pred",
    ]
    assert collect_row_counts(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == {
        (1, "und", False): 1,
        (2, "und", False): 1,
        (3, "und", False): 1,
        (None, "bb", True): 1,
        (5, "aa", True): 2,
    }


def test_filter_drops_unknown_languages(spark, model):
    rows = [
        (1, generate_language_text("cc", 4, 7)),
        (2, "ελληνικό κείμενο που δεν μοιάζει με τίποτα"),
        (3, None),
    ]
    assert (
        rows_of(language.keep_known_languages(make_docs_df(spark, rows), model))
        == rows[:1]
    )


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs_df = make_docs_df(spark, [(1, "same", "zz"), (2, "same", "mm")], LABELLED_DDL)
    predictions_df = language.identify_language(
        docs_df, language.fit_languages(docs_df)
    )
    assert collect_row_counts(predictions_df.select("lang_pred", "score")) == {
        ("mm", 1.0): 2
    }
    with pytest.raises(Exception, match="max_languages") as exc_info:
        language.fit_languages(docs_df, max_languages=1)
    assert HirehouseError.__name__ in f"{exc_info.typename} {exc_info.value}"


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = make_docs_df(spark, [], LABELLED_DDL)
    model = language.fit_languages(empty_df)
    assert language.identify_language(empty_df, model).count() == 0
    predictions_df = language.identify_language(
        make_docs_df(spark, [(1, "words")]), model
    )
    assert rows_of(predictions_df) == [(1, "words", "und", 0.0)]
