"""Toxicity scoring with a convolutional classifier and a threshold calibrated per language.

The network (see ``text_cnn``) and a language identifier are fitted on a bounded sample of labelled
documents. Every text is then scored map-side, without a shuffle. The scores of all labelled
documents are aggregated into histograms to calibrate each language's threshold. The language is
detected from the text, so a score depends only on the text.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirehouse.llm import arrays, documents
from hirehouse.llm.cluster import prepare_workers, checkpoint_and_clean_shuffle
from hirehouse.llm.documents import DOC_KEY
from hirehouse.llm.language import LanguageModel, fit_languages
from hirehouse.llm.text_cnn import HASHES_PER_WORD, TextCnn, Training, hashed_words
from hirehouse.llm.words import extract_letters
from hirehouse.operators.skew import broadcast_if_few

BLOCK_BYTES = 2**21

# Thresholds are multiples of THRESHOLD_STEP on the logit scale, at most MAX_THRESHOLD_STEPS steps
# from 0. Shifting a threshold by one logit must eliminate more than SHRINKAGE errors, which avoids
# overfitting to a few labels.
THRESHOLD_STEP = 0.125
MAX_THRESHOLD_STEPS = 128
SHRINKAGE = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """The toxicity classifier, and the language identifier used to select a threshold."""

    network: TextCnn
    languages: LanguageModel

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the uncalibrated toxicity logit and the language of each text."""
        letters = extract_letters(texts)
        hashes, offsets = hashed_words(*letters)
        logits = self.network.logits(self.network.rows_of(hashes), offsets)
        columns = [logits, self.languages.nearest(*letters)]
        return pa.StructArray.from_arrays(columns, ["logit", "language"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Training = Training(),
    max_documents: int = 20_000,
    max_bytes: int = 2**25,
) -> ToxicityModel:
    """Fit on the documents ``[doc_id, text, lang]`` that have a label in ``[doc_id, toxic]``.

    Samples the first ``max_documents`` in hash order, keeping only the shortest if their total size
    exceeds ``max_bytes``. Sampled texts are deduplicated and never truncated. Null ids and labels
    are ignored, and conflicting labels resolve to 1.
    """
    prepare_workers(docs.sparkSession)
    size_window = Window.orderBy("bytes", *DOC_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample_keys = (
        docs.select(
            "doc_id", *documents.key_columns(), F.octet_length("text").alias("bytes")
        )
        .join(_deduplicate_labels(labels), "doc_id")
        .groupBy("text_hash", F.zeroifnull("bytes").alias("bytes"))
        .agg(F.min("doc_order").alias("doc_order"), F.max("toxic").alias("toxic"))
        .orderBy("text_hash")
        .limit(max_documents)
        .withColumn("so_far", F.sum("bytes").over(size_window))
        .filter(F.col("so_far") <= max_bytes)
        .select(*DOC_KEY, "toxic")
    )
    sample = checkpoint_and_clean_shuffle(
        docs.select(*documents.key_columns(), F.col("text").cast("string"), "lang")
        .join(
            broadcast_if_few(checkpoint_and_clean_shuffle(sample_keys), max_documents),
            DOC_KEY,
        )
        .groupBy("text_hash", "toxic")
        .agg(F.first("text").alias("text"), F.min("lang").alias("lang"))
    )

    @F.arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        hashed_blocks = (
            hashed_words(*extract_letters(texts[part]))
            for part in arrays.iter_block_slices(texts, BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [
                arrays.pack_binary(hashes.ravel(), offsets * HASHES_PER_WORD)
                for hashes, offsets in hashed_blocks
            ]
        )

    examples = sorted(
        sample.select("text_hash", "toxic", hash_words("text")).toLocalIterator()
    )
    texts = [
        np.frombuffer(row[2], np.uint32).reshape(-1, HASHES_PER_WORD)
        for row in examples
    ]
    network = TextCnn.fit(texts, np.array([row.toxic for row in examples]), training)
    return ToxicityModel(network, fit_languages(sample))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, labels: DataFrame
) -> DataFrame:
    """Return ``[doc_id, score, predicted, language, threshold]`` for each ``[doc_id, text]`` row.

    Each language's logit ``threshold`` is chosen to minimize errors against all ``labels``, and
    defaults to 0 for languages without labels. ``score`` ranges from 0 to 1 and is 0.5 at the
    threshold; ``predicted`` is 1 at or above it.

    Texts are scored in full, regardless of length. Null and empty texts are scored as having no
    words. Duplicate rows and null ids are scored like any other row. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    # Small enough to broadcast: the embedding table is bounded by ``Training.max_embeddings``.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("logit double, language string")
    def predict(texts: pa.Array) -> pa.Array:
        slices = arrays.iter_block_slices(texts, BLOCK_BYTES)
        return pa.concat_arrays(
            [broadcast_model.value.judge(texts[part]) for part in slices]
        )

    nested_predictions = docs.select(
        "doc_id", predict(F.col("text").cast("string")).alias("verdict")
    )
    predictions = checkpoint_and_clean_shuffle(
        nested_predictions.select("doc_id", "verdict.*")
    )
    thresholds = calibrate_thresholds(predictions, labels)
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )
    threshold = F.try_element_at(threshold_map.cast("map<string, double>"), "language")
    return (
        predictions.withColumn("threshold", F.coalesce(threshold, F.lit(0.0)))
        .withColumn(
            "score", (1 + F.tanh((F.col("logit") - F.col("threshold")) / 2)) / 2
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .select("doc_id", "score", "predicted", "language", "threshold")
    )


def calibrate_thresholds(predictions: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Find the best threshold per language from all labelled ``[doc_id, logit, language]`` rows."""
    logit_bin = F.greatest(
        F.least(F.floor(F.col("logit") / THRESHOLD_STEP), F.lit(MAX_THRESHOLD_STEPS)),
        F.lit(-MAX_THRESHOLD_STEPS),
    )
    grouped = predictions.join(_deduplicate_labels(labels), "doc_id").groupBy(
        "language", "toxic", logit_bin
    )
    histograms = defaultdict(lambda: np.zeros((2, 2 * MAX_THRESHOLD_STEPS + 1)))
    for language, toxic, bin_idx, count in grouped.count().collect():
        histograms[language][toxic, bin_idx + MAX_THRESHOLD_STEPS] = count

    candidates = (
        np.arange(-MAX_THRESHOLD_STEPS, MAX_THRESHOLD_STEPS + 1) * THRESHOLD_STEP
    )
    thresholds = {}
    for language, (non_toxic, toxic) in histograms.items():
        errors = np.cumsum(toxic) - toxic + np.cumsum(non_toxic[::-1])[::-1]
        thresholds[language] = float(
            candidates[np.argmin(errors + SHRINKAGE * np.abs(candidates))]
        )
    return thresholds


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    return binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
