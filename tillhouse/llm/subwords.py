"""Bag-of-character-n-grams text classifier, based on Joulin et al. (EACL 2017).

A text is represented as the mean of its n-gram embeddings, and a linear softmax layer maps that
mean to class probabilities. This is robust to typos, because a misspelt word shares most of its
n-grams with the correct spelling.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

# Maximum n-gram length in characters. The minimum is three.
MAX_NGRAM_LENGTH = 6
BUCKET_BITS = 24
CHUNK_CHARS = 1 << 16
# Prior probabilities of labels 0 and 1, used to initialise the bias.
CLASS_PRIORS = (0.99, 0.01)
# Odd multipliers for the 64-bit rolling hash and for mixing it into the high bits.
ROLL, MIX = 0x100000001B3, 0x9E3779B97F4A7C15
# Non-alphanumeric ASCII characters delimit words. The last entry covers all non-ASCII characters.
IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])


def iter_subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each word's n-grams, including word boundaries, chunk by chunk."""
    text = f" {unicodedata.normalize('NFKC', text).casefold()} "
    for start in range(0, len(text), CHUNK_CHARS):
        chunk = text[start : start + CHUNK_CHARS + MAX_NGRAM_LENGTH - 1]
        codes = np.frombuffer(chunk.encode("utf-32-le"), "<u4").astype(np.uint64)
        in_word = IS_WORD_CHAR[np.minimum(codes, 128).view(np.int64)]
        codes = codes * in_word + 1
        rolling_hash = codes[:-1] * ROLL + codes[1:]
        is_valid = np.ones(len(codes) - 1, bool)
        ngram_hashes = []
        for length in range(3, MAX_NGRAM_LENGTH + 1):
            rolling_hash = rolling_hash[:-1] * ROLL + codes[length - 1 :]
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
            ngram_hashes.append(
                rolling_hash[:CHUNK_CHARS].compress(is_valid[:CHUNK_CHARS])
            )
        hashes = np.concatenate(ngram_hashes)
        yield (((hashes ^ (hashes >> 29)) * MIX) >> (64 - BUCKET_BITS)).view(np.int64)


def subword_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets in a text and their counts."""
    chunks = (
        np.unique(buckets, return_counts=True) for buckets in iter_subword_buckets(text)
    )
    buckets, counts = next(chunks)
    for chunk_buckets, chunk_counts in chunks:
        buckets, inverse = np.unique(
            np.append(buckets, chunk_buckets), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, chunk_counts)).astype(np.int64)
    return buckets, counts


class Vocabulary:
    """Index of the buckets that have an embedding. Out-of-vocabulary buckets embed to zero."""

    def __init__(self, buckets: np.ndarray):
        self.size = len(buckets)
        self.entries = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(self.size))
        self.entries[buckets] = np.arange(1, self.size + 1)

    def bag(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's vocabulary indices and their frequencies relative to all its n-grams."""
        counts = np.zeros(self.size + 1, np.int64)
        for buckets in iter_subword_buckets(text):
            counts += np.bincount(self.entries[buckets], minlength=len(counts))
        indices = np.flatnonzero(counts[1:] > 0)
        frequencies = counts[1:][indices] / max(counts.sum(), 1)
        return indices.astype(np.int32), frequencies.astype(np.float32)


class SubwordClassifier:
    """Scores texts with trained ``embeddings``, one row per bucket, and softmax parameters."""

    def __init__(
        self,
        buckets: np.ndarray,
        embeddings: np.ndarray,
        weights: np.ndarray,
        bias: np.ndarray,
    ):
        self.vocabulary = Vocabulary(buckets)
        self.embeddings = embeddings
        self.weights = weights
        self.bias = bias

    def probability(self, text: str) -> float:
        """Return the predicted probability of label 1."""
        indices, frequencies = self.vocabulary.bag(text)
        return float(
            _softmax(frequencies @ self.embeddings[indices] @ self.weights + self.bias)[
                1
            ]
        )


def train(
    features: Sequence[np.ndarray],
    labels: np.ndarray,
    prior_scales: np.ndarray,
    *,
    dimensions: int = 8,
    steps: int = 200,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit embeddings, softmax weights and bias with Adam on the L2-regularised log loss.

    ``features`` is a sparse matrix in COO format: example indices, vocabulary indices and relative
    frequencies. ``prior_scales`` scales each embedding, so informative n-grams are penalised less.
    """
    example_indices, vocab_indices, frequencies = features
    frequencies = frequencies * prior_scales[vocab_indices]
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((len(prior_scales), dimensions))
    weights = rng.normal(size=(dimensions, 2)) / dimensions
    bias = np.log(CLASS_PRIORS)
    parameters = (embeddings, weights, bias)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    targets = np.eye(2)[labels]

    def sparse_matmul(
        rows: np.ndarray, num_rows: int, dense: np.ndarray, cols: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(rows, frequencies * vector[cols], num_rows)
                for vector in dense.T
            ],
            axis=1,
        )

    for step in range(1, steps + 1):
        logits = (
            sparse_matmul(
                example_indices, len(labels), embeddings @ weights, vocab_indices
            )
            + bias
        )
        errors = _softmax(logits) - targets
        feature_gradients = sparse_matmul(
            vocab_indices, len(prior_scales), errors, example_indices
        )
        gradients = (
            feature_gradients @ weights.T + l2_penalty * embeddings,
            embeddings.T @ feature_gradients + l2_penalty * weights,
            errors.sum(axis=0),
        )
        lr = 0.1 * (1 - (step - 1) / steps)
        for param, gradient, (mean, mean_sq) in zip(parameters, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-8)
            )
    return embeddings * prior_scales[:, None], weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
