"""A convolutional text classifier in NumPy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification". Each word vector is the
sum of two hashed embeddings, one for the word and one for its stem. Filters of several widths are
convolved over the full text and max-pooled, and a linear layer maps the result to a logit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hirehouse.llm import arrays
from hirehouse.llm.words import Words

STEM_LETTERS = 4
HASHES_PER_WORD = 2
WORDS_AT_ONCE = 2**14
EVIDENCE_SCALE = 4.0


@dataclass(frozen=True)
class Training:
    """Network architecture and training hyperparameters.

    Words are hashed into 2**32 buckets. Buckets that occur in at least two texts get an embedding,
    limited to the ``max_embeddings`` most frequent. All others map to the zero vector.
    """

    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 16
    dimensions: int = 16
    max_embeddings: int = 2**18
    epochs: int = 3
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


def hashed_words(
    letters: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hash buckets (one row per word), and each text's word offsets."""
    words = Words.marked(letters, letters != 0, offsets)
    hashes = np.stack([words.hashes(), ~words.hashes(STEM_LETTERS)], axis=1)
    return (hashes >> 32).astype(np.uint32), words.bounds


class TextCnn:
    """A binary text CNN. Embedding row 0 is zero, and is used for padding and unknown buckets."""

    def __init__(self, buckets: np.ndarray, training: Training):
        rng = np.random.default_rng(training.seed)

        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return std * rng.standard_normal(shape, np.float32)

        dim = training.dimensions
        n_filters = training.filters
        self.buckets = buckets
        self.embeddings = sample_normal(0.01, len(buckets) + 1, dim)
        self.embeddings[0] = 0
        self.kernels = [
            sample_normal((w * dim) ** -0.5, w, n_filters, dim) for w in training.widths
        ]
        self.biases = np.zeros((len(self.kernels), n_filters), np.float32)
        self.output = sample_normal(0.1, len(self.kernels), n_filters)
        self.intercept = np.zeros(1, np.float32)
        self._padding = max(training.widths)

    @classmethod
    def fit(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, training: Training
    ) -> "TextCnn":
        """Train on texts encoded by ``hashed_words`` and their 0/1 labels.

        Max pooling propagates gradients to only one position per filter, so a rare predictive word
        in a long text would almost never be updated. One embedding dimension is therefore
        initialized from each bucket's noisy-OR probability. Unless both classes are present,
        training is skipped and the model predicts the smoothed class prior for every text.
        """
        unique_buckets = [np.unique(text) for text in texts]
        model = cls(
            _select_frequent_buckets(unique_buckets, training.max_embeddings), training
        )
        model.intercept[0] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
        if len(np.unique(labels)) < 2:
            model.output[:] = 0
            return model
        bucket_rows = model._rows_of_each(unique_buckets)
        model.embeddings[1:, 0] = EVIDENCE_SCALE * _fit_noisy_or(
            bucket_rows, labels, len(model.embeddings)
        )
        rows = model._rows_of_each(texts)

        rng = np.random.default_rng(training.seed)
        steps_per_epoch = -(-len(texts) // training.batch_size)
        epochs = max(training.epochs, -(-training.min_steps // steps_per_epoch))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        batches = np.array_split(order, epochs * steps_per_epoch)
        optimizer = _Adam(model.dense_parameters)
        for step, batch in enumerate(batches):
            decay = 1 - step / len(batches)
            dense_grads, sparse_rows, sparse_grads = model.gradients(
                [rows[i] for i in batch], labels[batch]
            )
            optimizer.step(dense_grads, decay * training.learning_rate)
            np.subtract.at(
                model.embeddings,
                sparse_rows,
                decay * training.embedding_rate * sparse_grads,
            )
            model.embeddings[0] = 0
        return model

    @property
    def dense_parameters(self) -> list[np.ndarray]:
        """All trainable parameters except the embeddings."""
        return [*self.kernels, self.biases, self.output, self.intercept]

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the embedding row index of each hash bucket."""
        indices = pc.index_in(hashes.ravel(), pa.array(self.buckets)).fill_null(-1)
        return (indices.to_numpy() + 1).reshape(hashes.shape)

    def logits(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each text's log-odds of label 1 from the embedding row indices of its words."""
        padded, starts, lengths = self._padded(rows, offsets)
        pooled = np.full((len(starts), *self.biases.shape), -np.inf, np.float32)
        is_start = np.zeros(len(padded), bool)
        is_start[arrays.concat_ranges(starts, lengths)] = True
        for low, high, feature_maps in self._convolve(padded):
            feature_maps[..., ~is_start[low:high]] = -np.inf
            text_slice = slice(
                np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[text_slice] - low, 0), axis=-1
            )
            pooled[text_slice] = np.maximum(
                pooled[text_slice], np.moveaxis(chunk_max, -1, 0)
            )
        return self._head(pooled)[1]

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients as (dense gradients, embedding rows, row gradients)."""
        offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        padded, starts, lengths = self._padded(np.concatenate(texts), offsets)
        pooled, max_positions = self._peaks(padded, starts, starts + lengths)
        activations, logits = self._head(pooled)

        logit_grad = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        pooled_grad = logit_grad[:, None, None] * self.output * (activations > 0)
        kernel_grads = []
        sparse_rows = []
        sparse_grads = []
        for kernel_idx, kernel in enumerate(self.kernels):
            positions = (
                max_positions[:, kernel_idx] + np.arange(len(kernel))[:, None, None]
            )
            vectors = self._vectors(padded[positions])
            kernel_grads.append(
                np.einsum("tf,wtfd->wfd", pooled_grad[:, kernel_idx], vectors)
            )
            vector_grad = np.einsum("tf,wfd->wtfd", pooled_grad[:, kernel_idx], kernel)
            sparse_rows.append(padded[positions].ravel())
            sparse_grads.append(
                np.repeat(
                    vector_grad.reshape(positions.size, -1), HASHES_PER_WORD, axis=0
                )
            )
        output_grad = np.tensordot(logit_grad, activations, 1)
        dense_grads = [
            *kernel_grads,
            pooled_grad.sum(axis=0),
            output_grad,
            logit_grad.sum(keepdims=True),
        ]
        return dense_grads, np.concatenate(sparse_rows), np.concatenate(sparse_grads)

    def _rows_of_each(self, hashed_texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        ends = np.cumsum([len(text) for text in hashed_texts])
        return np.split(self.rows_of(np.concatenate(hashed_texts)), ends[:-1])

    def _padded(self, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Right-pad each text with zeros; return the rows, start offsets and output lengths."""
        lengths = np.maximum(np.diff(offsets), 1)
        starts = arrays.lengths_to_offsets(lengths + self._padding)
        padded = np.zeros((starts[-1], HASHES_PER_WORD), np.int32)
        padded[arrays.concat_ranges(starts[:-1], np.diff(offsets))] = rows
        return padded, starts[:-1], lengths

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            self.embeddings.take(column, axis=0) for column in np.moveaxis(rows, -1, 0)
        )

    def _convolve(self, padded: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield chunks ``[low, high)`` with feature maps indexed by width, filter and position."""
        for low in range(0, len(padded) - self._padding, WORDS_AT_ONCE):
            vectors = self._vectors(padded[low : low + WORDS_AT_ONCE + self._padding])
            n_positions = len(vectors) - self._padding
            feature_maps = np.zeros((*self.biases.shape, n_positions), np.float32)
            for feature_map, kernel in zip(feature_maps, self.kernels):
                for offset, weights in enumerate(kernel):
                    feature_map += weights @ vectors[offset : offset + n_positions].T
            yield low, low + n_positions, feature_maps

    def _peaks(
        self, padded: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled value and its first position for each text, width and filter."""
        pooled = np.full((len(starts), *self.biases.shape), -np.inf, np.float32)
        max_positions = np.zeros(pooled.shape, np.int64)
        for low, high, feature_maps in self._convolve(padded):
            for text_idx in np.flatnonzero((starts < high) & (ends > low)):
                first = max(starts[text_idx], low)
                text_features = feature_maps[..., first - low : ends[text_idx] - low]
                positions = text_features.argmax(-1)
                chunk_max = np.take_along_axis(text_features, positions[..., None], -1)[
                    ..., 0
                ]
                np.copyto(
                    max_positions[text_idx],
                    first + positions,
                    where=chunk_max > pooled[text_idx],
                )
                np.maximum(pooled[text_idx], chunk_max, out=pooled[text_idx])
        return pooled, max_positions

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(pooled + self.biases, 0)
        return (
            activations,
            (activations * self.output).sum(axis=(1, 2), dtype=np.float64)
            + self.intercept,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


class _Adam:
    """The Adam optimizer (Kingma and Ba), with the default decay rates."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def _select_frequent_buckets(
    buckets_per_text: Sequence[np.ndarray], at_most: int
) -> np.ndarray:
    all_buckets = np.concatenate([np.zeros(0, np.uint32), *buckets_per_text])
    buckets, doc_freq = np.unique(all_buckets, return_counts=True)
    top_idx = np.argsort(-doc_freq, kind="stable")[:at_most]
    return buckets[top_idx[doc_freq[top_idx] > 1]]


def _fit_noisy_or(
    rows_per_text: Sequence[np.ndarray],
    labels: np.ndarray,
    n_rows: int,
    n_iterations: int = 12,
) -> np.ndarray:
    """Estimate the probability that each embedding row (except 0) alone makes a text positive.

    Fits a noisy-OR model by expectation-maximization. Unlike a simple count ratio, it assigns no
    weight to words that merely co-occur with a predictive word.
    """
    doc_freq = np.bincount(np.concatenate(rows_per_text), minlength=n_rows)
    positives = [rows[rows > 0] for rows, label in zip(rows_per_text, labels) if label]
    rows = np.concatenate(positives)
    text_idx = arrays.lengths_to_segment_ids([len(p) for p in positives])
    row_probs = np.full(n_rows, 1e-3)
    for _ in range(n_iterations):
        text_probs = -np.expm1(np.bincount(text_idx, np.log1p(-row_probs[rows])) - 1e-3)
        row_probs = np.bincount(
            rows, row_probs[rows] / text_probs[text_idx], n_rows
        ) / (doc_freq + 2)
    return row_probs[1:]
