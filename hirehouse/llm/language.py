"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry using Random Indexing". Each letter maps to
a random vector of +1 and -1. An n-gram is encoded by binding its letters: each vector is permuted
once per following position, and the results are multiplied elementwise. A text's profile bundles
(sums) its n-gram vectors, and a language's prototype bundles the profiles of its texts. The
predicted language is the one whose prototype has the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirehouse.errors import HirehouseError
from hirehouse.llm import arrays, documents, worker_memory
from hirehouse.llm.cluster import prepare_workers
from hirehouse.llm.words import extract_letters

UNDETERMINED = "und"
BLOCK_BYTES = 2**19
PROFILES_AT_ONCE = 256
# Must be below 2**24 so that bit counts are exact in float32, regardless of summation order.
NGRAMS_BOUND_AT_ONCE = 2**19
NGRAMS_UNPACKED_AT_ONCE = 512
# The sum of this many bits still fits in a uint8.
NGRAMS_ADDED_AT_ONCE = 255
# Adding one n-gram occurrence costs about as much as counting the n-gram in this many groups.
GROUPS_PER_ADDITION = 4


class Ngrams(NamedTuple):
    """Vectors for a chunk's distinct n-grams, plus the vector and text index of each occurrence.

    Vectors are bit-packed, with a set bit representing -1, so multiplication is an XOR.
    """

    vectors: np.ndarray
    which: np.ndarray
    text: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """Encodes letters as hypervectors derived from the seed, so no lookup table is shared."""

    dimensions: int = 2048
    ngram: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions % 64 or not 1 <= self.ngram <= self.dimensions // 64:
            raise ValueError(
                "dimensions must be a multiple of 64, with 64 or more per letter"
            )

    def profiles(
        self, letters: np.ndarray, offsets: np.ndarray, text_groups: np.ndarray
    ) -> np.ndarray:
        """Sum n-gram vectors into one profile per group; ``text_groups`` maps texts to group IDs.

        Counting an n-gram has a cost for every group, even those where it does not occur. Rare
        n-grams are therefore added per occurrence, which bounds the cost per letter even for
        scripts with thousands of letters.
        """
        n_groups = text_groups.max() + 1
        profiles = np.zeros((n_groups, self.dimensions))
        for vectors, ngram_ids, text_ids in self.ngrams(letters, offsets):
            is_common = np.bincount(ngram_ids) > n_groups // GROUPS_PER_ADDITION
            group_ids = text_groups[text_ids]
            common = is_common.take(ngram_ids)
            common_idx = np.cumsum(is_common) - 1
            common_sums = _sum_bits_by_counts(
                vectors[is_common],
                common_idx[ngram_ids[common]],
                group_ids[common],
                n_groups,
            )
            rare_sums = _sum_bits_by_occurrence(
                vectors, ngram_ids[~common], group_ids[~common], n_groups
            )
            profiles += np.bincount(group_ids, minlength=n_groups)[:, None] - 2 * (
                common_sums + rare_sums
            )
        return profiles

    def ngrams(self, letters: np.ndarray, offsets: np.ndarray) -> Iterator[Ngrams]:
        """Yield all n-grams of the texts in chunks of bounded size, regardless of text length."""
        for start in range(0, len(letters), NGRAMS_BOUND_AT_ONCE):
            chunk = letters[start : start + NGRAMS_BOUND_AT_ONCE + self.ngram - 1]
            yield self._bind(chunk, (offsets - start).clip(0, len(chunk)))

    def _bind(self, letters: np.ndarray, offsets: np.ndarray) -> Ngrams:
        counts = np.maximum(np.diff(offsets) - self.ngram + 1, 0)
        starts = arrays.concat_ranges(offsets[:-1], counts)
        keys = letters.astype(np.uint64)
        for pos in range(1, self.ngram):
            keys *= arrays.GOLDEN_GAMMA
            keys[:-pos] += letters[pos:]
        encoded_keys = pa.array(keys[starts]).dictionary_encode()
        ngram_ids = encoded_keys.indices.to_numpy()
        ngram_starts = np.zeros(len(encoded_keys.dictionary), np.int64)
        ngram_starts[ngram_ids] = starts

        lanes = arrays.mix64(
            np.arange(self.dimensions // 64, dtype=np.uint64) + (self.seed << 32)
        )
        vectors = np.zeros((len(ngram_starts), len(lanes)), np.uint64)
        for pos in range(self.ngram):
            alphabet, letter_ids = np.unique(
                letters[ngram_starts + pos], return_inverse=True
            )
            vectors = (
                np.roll(vectors, 1, axis=1)
                ^ arrays.mix64(alphabet[:, None] + lanes)[letter_ids]
            )
        return Ngrams(vectors, ngram_ids, arrays.lengths_to_segment_ids(counts))


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-length prototype per language, sorted by language name."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language and the cosine similarity to its prototype."""
        letters, offsets = extract_letters(texts)
        profiles = self.encoder.profiles(letters, offsets, np.arange(len(texts)))
        cosines = _l2_normalize(profiles) @ self.prototypes.T
        score = cosines.max(axis=1, initial=0).round(12) * (np.diff(offsets) > 1)
        return pa.StructArray.from_arrays(
            [self._best(cosines, offsets), score], ["lang", "score"]
        )

    def nearest(self, letters: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Predict the same languages as ``classify``, without scores, at a fraction of the cost.

        Ranking does not need the profile's norm, and its dot products can be summed per n-gram.
        """
        prototypes = self.prototypes.astype(np.float32)
        prototype_sums = prototypes.sum(axis=1, keepdims=True)
        scores = np.zeros((len(prototypes), len(offsets) - 1))
        for vectors, ngram_ids, text_ids in self.encoder.ngrams(letters, offsets):
            dot_products = np.zeros((len(prototypes), len(vectors)))
            for chunk, bits in _iter_unpacked_chunks(vectors):
                dot_products[:, chunk] = prototype_sums - 2 * (prototypes @ bits.T)
            starts, _ = arrays.find_runs(arrays.mark_run_starts(text_ids))
            for text_scores, ngram_scores in zip(scores, dot_products):
                text_scores[text_ids[starts]] += np.add.reduceat(
                    ngram_scores.take(ngram_ids), starts
                )
        return self._best(scores.T, offsets)

    def _best(self, scores: np.ndarray, offsets: np.ndarray) -> pa.Array:
        best_idx = scores.argmax(axis=1) if self.languages else 0
        label_ids = np.where(np.diff(offsets) > 1, best_idx, len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(label_ids)


def fit_languages(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 2000
) -> LanguageModel:
    """Fit one prototype per language from the full text of each ``[text, lang]`` row.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows count each time. Each
    task emits one vector per language. To bound the model size, more than ``max_languages`` labels
    raise an error. Empty input produces a model that classifies every text as undetermined.
    """
    prepare_workers(docs.sparkSession)

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_memory.reset_worker_memory()
        sums = defaultdict(float)
        for batch in batches:
            for block in arrays.iter_block_slices(batch["text"], BLOCK_BYTES):
                labels = batch["lang"][block].dictionary_encode()
                languages = labels.dictionary.to_pylist()
                _check_language_count(len({*sums, *languages}), max_languages)
                label_ids = labels.indices.to_numpy().astype(np.int64)
                profiles = encoder.profiles(
                    *extract_letters(batch["text"][block]), label_ids
                )
                for lang, profile in zip(languages, profiles):
                    sums[lang] += profile
        for lang, profile in sums.items():
            yield pa.record_batch(
                {"lang": [lang], "profile": [profile.astype(np.int64)]}
            )

    components = F.array_sort(F.collect_list(F.struct("pos", "total")))
    prototype_rows = (
        docs.select(F.col("text").cast("string"), F.col("lang").cast("string"))
        .filter(F.col("lang").isNotNull())
        .mapInArrow(sum_profiles, "lang string, profile array<long>")
        .select("lang", F.posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(components["total"].alias("prototype"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    _check_language_count(len(prototype_rows), max_languages)
    lang_vectors = {
        row.lang: row.prototype for row in prototype_rows if any(row.prototype)
    }
    prototypes = np.array(list(lang_vectors.values()), np.float64).reshape(
        -1, encoder.dimensions
    )
    return LanguageModel(encoder, tuple(lang_vectors), _l2_normalize(prototypes))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) from each row's full ``text``.

    Null text or text with no letters gets ``und`` with score 0. Ties go to the first language by
    name. All rows are returned without a shuffle. Existing columns with either name are replaced.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("lang string, score double")
    def classify(texts: pa.Array) -> pa.Array:
        blocks = arrays.iter_block_slices(texts, BLOCK_BYTES, PROFILES_AT_ONCE)
        return pa.concat_arrays([model.classify(texts[block]) for block in blocks])

    # Mark the UDF nondeterministic so a downstream filter on its result does not run it twice.
    prediction = classify.asNondeterministic()(F.col("text").cast("string")).alias(
        "verdict"
    )
    return documents.unnest_columns(
        documents.nest_columns(docs, prediction),
        lang_pred=F.col("verdict.lang"),
        score=F.col("verdict.score"),
    )


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Keep rows whose text has a cosine similarity of at least ``min_score`` to any prototype.

    Unrelated profiles score around ``1 / sqrt(dimensions)``; the default is over four times that.
    Undetermined texts are always dropped. Columns are unchanged.
    """
    predictions = identify_language(documents.nest_columns(docs, F.col("text")), model)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return documents.unnest_columns(predictions.filter(is_known))


def _sum_bits_by_counts(
    vectors: np.ndarray, ngram_ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count set bits per group and dimension by multiplying n-gram counts by their vectors."""
    totals = np.zeros((n_groups, 64 * vectors.shape[1]), np.float32)
    counts = np.bincount(
        group_ids * len(vectors) + ngram_ids, minlength=n_groups * len(vectors)
    )
    counts = counts.reshape(n_groups, len(vectors))
    for chunk, bits in _iter_unpacked_chunks(vectors):
        totals += counts[:, chunk].astype(np.float32) @ bits
    return totals


def _sum_bits_by_occurrence(
    vectors: np.ndarray, ngram_ids: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count set bits per group and dimension by adding each occurrence's vector to its group."""
    totals = np.zeros((n_groups, 64 * vectors.shape[1]))
    ngrams_by_group = ngram_ids[np.argsort(group_ids, kind="stable")]
    offsets = arrays.lengths_to_offsets(np.bincount(group_ids, minlength=n_groups))
    for total, group_ngrams in zip(totals, np.split(ngrams_by_group, offsets[1:-1])):
        for start in range(0, len(group_ngrams), NGRAMS_ADDED_AT_ONCE):
            chunk = vectors.take(
                group_ngrams[start : start + NGRAMS_ADDED_AT_ONCE], axis=0
            )
            total += np.unpackbits(chunk.view(np.uint8), axis=1).sum(
                axis=0, dtype=np.uint8
            )
    return totals


def _iter_unpacked_chunks(vectors: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Unpack vectors into rows of 0.0 and 1.0, in chunks small enough to stay in the CPU cache."""
    for start in range(0, len(vectors), NGRAMS_UNPACKED_AT_ONCE):
        chunk = slice(start, start + NGRAMS_UNPACKED_AT_ONCE)
        yield chunk, np.unpackbits(vectors[chunk].view(np.uint8), axis=1).astype(
            np.float32
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued rows to unit length, leaving all-zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _check_language_count(count: int, max_languages: int) -> None:
    if count > max_languages:
        raise HirehouseError(
            f"lang has more than {max_languages} values; raise max_languages"
        )
