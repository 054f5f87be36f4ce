"""A quality classifier based on supervised subword embeddings (Joulin et al. 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. A document is
represented by the mean of its embeddings and classified by a softmax layer. The model is trained
with stochastic gradient descent (SGD) on a bounded sample; scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.llm.blocks import (
    Words,
    code_points,
    split_into_blocks,
    map_blocks,
    segment_offsets,
    segment_positions,
    reduce_segments,
)
from cartlake.llm.expressions import text_or_empty, with_pushdown_barrier
from cartlake.llm.labelled import LabelledSample, SampleBounds, sample_labelled_texts

QUALITY_THRESHOLD = 0.3

_NGRAM_LENGTHS = (2, 3, 4)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
# All bigrams of a repeated word share this bucket, so repetition is learned as a single feature.
_REPEATED_WORD = 0


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Model size, training hyperparameters and size limits for the labelled sample."""

    buckets: int = 1 << 19
    dimensions: int = 8
    epochs: int = 12
    learning_rate: float = 4.0
    sample: SampleBounds = SampleBounds()
    seed: int = 42


@dataclass(frozen=True)
class SubwordFeatures:
    """Hashed features for a block of texts. The three feature types are weighted equally."""

    words: Words
    word_buckets: np.ndarray
    gram_buckets: np.ndarray
    grams_per_word: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> "SubwordFeatures":
        """Hash each distinct word once, preserving case and punctuation as quality signals."""
        words = Words.of(texts)
        characters, sizes = code_points(words.distinct)
        span_hash = _SpanHash(characters)
        offsets = segment_offsets(sizes)
        starts = (np.repeat(offsets[:-1], sizes - 1) + segment_positions(sizes - 1))[
            :, None
        ]
        ends = np.minimum(
            starts + _NGRAM_LENGTHS, np.repeat(offsets[1:], sizes - 1)[:, None]
        )
        word_hashes = _mix_hashes(span_hash(offsets[:-1], offsets[1:]))
        current = word_hashes[words.codes]
        previous = np.where(
            segment_positions(words.per_text) > 0, np.roll(current, 1), 0
        )
        bigrams = _hash_to_bucket(
            previous * np.uint64(_HASH_MULTIPLIER) + current, n_buckets
        )
        return cls(
            words,
            _hash_to_bucket(word_hashes, n_buckets),
            _hash_to_bucket(span_hash(starts, ends).ravel(), n_buckets),
            (sizes - 1) * len(_NGRAM_LENGTHS),
            np.where(previous == current, _REPEATED_WORD, bigrams),
        )

    def average(self, table: np.ndarray) -> np.ndarray:
        """Average each text's feature vectors from ``table``. Texts with no words get zeros."""
        ngrams = reduce_segments(
            np.add, table.take(self.gram_buckets, axis=0), self.grams_per_word
        )
        per_word = (
            table.take(self.word_buckets, axis=0)
            + ngrams / self.grams_per_word[:, None]
        )
        per_token = per_word.take(self.words.codes, axis=0) + table.take(
            self.pair_buckets, axis=0
        )
        sums = reduce_segments(np.add, per_token, self.words.per_text)
        return sums / (3 * np.maximum(self.words.per_text, 1))[:, None]

    def bags(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's distinct buckets and their weights in the average."""
        ngram_offsets = segment_offsets(self.grams_per_word)
        text_offsets = segment_offsets(self.words.per_text)
        for start, end in zip(text_offsets, text_offsets[1:], strict=False):
            codes, counts = np.unique(self.words.codes[start:end], return_counts=True)
            sizes = self.grams_per_word[codes]
            ngrams = self.gram_buckets[
                np.repeat(ngram_offsets[codes], sizes) + segment_positions(sizes)
            ]
            features = np.concatenate(
                [self.word_buckets[codes], ngrams, self.pair_buckets[start:end]]
            )
            weights = np.concatenate(
                [counts, np.repeat(counts / sizes, sizes), np.ones(end - start)]
            )
            buckets, inverse = np.unique(features, return_inverse=True)
            weights = np.bincount(inverse, weights) / (3 * max(end - start, 1))
            yield buckets, weights.astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained embedding table with the weights and biases of the softmax output layer."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, sample: LabelledSample, config: QualityTrainingConfig
    ) -> "QualityClassifier":
        """Train with one SGD step per text per epoch and linear learning rate decay to zero."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
        output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
        output = output.astype(np.float32)
        bias = np.zeros(2, np.float32)
        blocks = split_into_blocks(sample.texts, 1 << 19)
        bags = [
            b
            for texts in blocks
            for b in SubwordFeatures.of(texts, config.buckets).bags()
        ]
        order = np.concatenate(
            [rng.permutation(len(bags)) for _ in range(config.epochs)]
        )
        learning_rates = np.linspace(
            config.learning_rate, 0, len(order), dtype=np.float32
        )
        for example, lr in zip(order, learning_rates, strict=True):
            buckets, weights = bags[example]
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            error = _softmax(hidden @ output + bias)
            error[sample.labels[example]] -= 1
            embeddings[buckets] = vectors - np.outer(weights, lr * (output @ error))
            # Unlike an embedding, the output layer is updated by every text, so use smaller steps.
            output -= np.outer(hidden, lr / 10 * error)
            bias -= lr / 100 * error
        return cls(embeddings, output, bias)

    def score(
        self, docs: DataFrame, text: str = "text", into: str = "score"
    ) -> DataFrame:
        """Add a column with the probability of label 1, computed over the full text.

        Null or blank texts have no features and are scored from the biases alone. Identical texts
        get identical scores. All rows are preserved, including duplicates, and an existing
        ``into`` column is overwritten. Empty input returns an empty DataFrame.
        """
        # Logits are linear in the mean embedding, so tasks need only two values per bucket.
        logits = self.embeddings @ self.output
        bias = self.bias

        def score_block(texts: pa.Array) -> pa.Array:
            features = SubwordFeatures.of(texts, len(logits))
            return pa.array(
                _softmax(features.average(logits) + bias)[:, 1], pa.float64()
            )

        scores = map_blocks(text_or_empty(text), lambda: score_block, "double")
        return with_pushdown_barrier(docs, into, scores)


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    config: QualityTrainingConfig = QualityTrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> QualityClassifier:
    """Train on a sample of documents labelled 0 or 1. If there are none, every score is 0.5."""
    sample = sample_labelled_texts(docs, labels, label, config.sample, key, text)
    return QualityClassifier.fit(sample, config)


class _SpanHash:
    """Polynomial hash of any array span, using prefix sums and inverse powers modulo 2^64."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), _HASH_MULTIPLIER, np.uint64).cumprod()
        self._inverses = np.full(
            len(values), pow(_HASH_MULTIPLIER, -1, 2**64), np.uint64
        ).cumprod()
        self._sums = np.cumulative_sum(values * powers, include_initial=True)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 29) * np.uint64(_HASH_MULTIPLIER)


def _hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to buckets, skipping bucket 0, which is reserved for repeated words."""
    return ((_mix_hashes(hashes) >> 32) * (n_buckets - 1) >> 32).astype(np.int32) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
