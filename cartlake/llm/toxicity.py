"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The sentence kernel sums the subsequence kernel over all word pairs, so insults are recognised
despite different suffixes, gaps or inserted characters. The Nystroem approximation (Williams and
Seeger 2001) allows training a linear SVM and combining all landmarks into one lookup table for
scoring. A document's score is the maximum of its sentence scores.

Labelled texts may be sentences or whole documents. Every sentence in a clean text is labelled
clean. In a toxic text, only the sentences with the most discriminative words are labelled toxic.
"""

from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cartlake.llm.blocks import (
    BlockFunction,
    MemoCache,
    split_into_blocks,
    map_blocks,
    segment_offsets,
    segment_ids,
    segment_positions,
    reduce_segments,
    find_run_starts,
)
from cartlake.llm.expressions import text_or_empty, with_pushdown_barrier
from cartlake.llm.labelled import LabelledSample, SampleBounds, sample_labelled_texts
from cartlake.llm.sentences import Lexicon, Sentences, split_sentences
from cartlake.llm.string_kernel import Landmarks, SubsequenceKernel

TOXICITY_THRESHOLD = 0.5

_CLEAN_MARGIN = -1.0
_SENTENCES_PER_TOXIC_TEXT = 3
_MISSPELLING_INTERVAL = 4
# Deleting a letter from a shorter word too often produces another valid word.
_MIN_LENGTH_FOR_DELETION = 7
_SENTENCES_PER_BATCH = 512
_NEWTON_STEPS = 30
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """SVM hyperparameters and size limits for the training sample."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    penalty: float = 0.3
    clean_sentences: int = 4000
    sample: SampleBounds = SampleBounds()
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier that converts SVM margins to probabilities with Platt scaling.

    A sentence's margin is ``bias`` plus the sum of its word weights. ``insults`` holds the
    training words that score as toxic on their own. If one is split by whitespace, its fragments
    are scored as a single word.
    """

    kernel: SubsequenceKernel
    table: np.ndarray
    bias: float
    slope: float = 4.0
    intercept: float = 0.0
    insults: Lexicon = Lexicon()

    @classmethod
    def fit(
        cls, sample: LabelledSample, config: ToxicityTrainingConfig
    ) -> "ToxicityModel":
        """Derive sentence labels, fit the SVM, then refit with hard negative mining."""
        kernel = config.kernel
        rng = np.random.default_rng(config.seed)
        sentences, sentence_counts = split_sentences(sample.texts)
        in_toxic_text = np.repeat(sample.labels == 1, sentence_counts)
        if in_toxic_text.all() or not in_toxic_text.any():
            return cls(
                kernel, np.zeros(1 << kernel.hash_bits, np.float32), _CLEAN_MARGIN
            )
        weights = _word_toxicity_scores(
            sentences, sentence_counts, sample.labels, kernel
        )
        positives = _select_toxic_sentences(
            sentences.reduce(np.maximum, weights), sentence_counts, sample.labels
        )
        insult_codes = _top_word_per_sentence(sentences, positives, weights)
        landmark_codes = _rank_words_by_frequency(insult_codes, weights)[
            : config.landmarks // 2
        ]
        misspellings = _generate_misspellings(
            sentences.words.take(insult_codes[::_MISSPELLING_INTERVAL]), rng
        )
        all_negatives = rng.permutation(np.flatnonzero(~in_toxic_text))
        negatives = all_negatives[: config.clean_sentences // 2]
        for fraction in (0, 0.25, 0.25):
            if fraction:
                unused_negatives = np.setdiff1d(all_negatives, negatives)
                hard_negatives = unused_negatives[
                    np.argsort(-sentences.reduce(np.add, weights)[unused_negatives])
                ]
                hard_negatives = hard_negatives[
                    : int(fraction * config.clean_sentences)
                ]
                negative_codes = _rank_words_by_frequency(
                    _top_word_per_sentence(sentences, hard_negatives, weights), weights
                )
                negative_codes = negative_codes[
                    ~np.isin(negative_codes, landmark_codes)
                ]
                landmark_codes = np.concatenate(
                    [landmark_codes, negative_codes[: int(fraction * config.landmarks)]]
                )
                negatives = np.concatenate([negatives, hard_negatives])
            landmarks = Landmarks(kernel, sentences.words.take(landmark_codes))
            examples = [
                (sentences.take(positives), 1),
                (misspellings, 1),
                (sentences.take(negatives), -1),
            ]
            model = cls._fit_sentences(examples, landmarks, config.penalty)
            weights = kernel.weigh(sentences.words, model.table)
        slope, intercept = _fit_logistic(
            model._margins(sentences, sentence_counts, weights), sample
        )
        word_probs = _logistic(slope * (weights + model.bias) + intercept)
        toxic_words = sentences.words.filter(
            (weights > 0) & (word_probs >= TOXICITY_THRESHOLD)
        )
        clean_codes = sentences.codes[np.repeat(~in_toxic_text, sentences.sizes)]
        clean_words = sentences.words.take(np.flatnonzero(np.bincount(clean_codes)))
        return replace(
            model,
            slope=slope,
            intercept=intercept,
            insults=Lexicon.of(toxic_words, clean_words),
        )

    def score(
        self, docs: DataFrame, text: str = "text", into: str = "score"
    ) -> DataFrame:
        """Add each document's toxicity probability as column ``into``, without a shuffle.

        Null or blank texts score as clean, like a sentence of unknown words. Identical texts get
        identical scores. All rows are kept, including duplicates, and an existing ``into`` column
        is overwritten. Empty input produces empty output.
        """
        scores = map_blocks(text_or_empty(text), self.scorer, "double", _BLOCK_BYTES)
        return with_pushdown_barrier(docs, into, scores)

    def scorer(self) -> BlockFunction:
        """Return a text scoring function that caches the weight of each distinct word."""
        weight_cache = MemoCache(
            lambda words: pa.array(self.kernel.weigh(words, self.table))
        )

        def score_block(texts: pa.Array) -> pa.Array:
            sentences, sentence_counts = split_sentences(texts, self.insults)
            margins = self._margins(
                sentences, sentence_counts, weight_cache(sentences.words).to_numpy()
            )
            return pa.array(_logistic(self.slope * margins + self.intercept))

        return score_block

    def _margins(
        self, sentences: Sentences, sentence_counts: np.ndarray, weights: np.ndarray
    ):
        return (
            reduce_segments(
                np.maximum, sentences.reduce(np.add, weights), sentence_counts
            )
            + self.bias
        )

    @classmethod
    def _fit_sentences(
        cls, examples: list[tuple[Sentences, int]], landmarks: Landmarks, penalty: float
    ) -> "ToxicityModel":
        whitening = landmarks.whitening()
        vectors = [
            batch.reduce(np.add, landmarks.similarities(batch.words)) @ whitening
            for sentences, _ in examples
            for batch in sentences.batches(_SENTENCES_PER_BATCH)
        ]
        targets = np.concatenate(
            [np.full(len(group.sizes), target, float) for group, target in examples]
        )
        weights, bias = fit_svm(np.concatenate(vectors), targets, penalty)
        return cls(landmarks.kernel, landmarks.combine(whitening @ weights), bias)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a toxicity model on a sample of the documents labelled 0 or 1 in ``labels``.

    If either class has no sentences, the model classifies every text as clean.
    """
    sample = sample_labelled_texts(docs, labels, label, config.sample, key, text)
    return ToxicityModel.fit(sample, config)


def fit_svm(
    vectors: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias that minimise ``|weights|^2 + penalty * sum(squared hinge loss)``.

    Uses Newton's method in the primal (Chapelle 2007): repeat ridge regression on the rows that
    violate the margin until this active set stops changing.
    """
    design_matrix = np.column_stack([vectors, np.ones(len(vectors), vectors.dtype)])
    ridge = np.diag(np.append(np.full(vectors.shape[1], 1 / penalty), 1e-6))
    active = np.ones(len(design_matrix), bool)
    for _ in range(_NEWTON_STEPS):
        support = design_matrix[active]
        solution = np.linalg.solve(
            support.T @ support + ridge, targets[active] @ support
        )
        prev_active = active
        active = targets * (design_matrix @ solution.astype(design_matrix.dtype)) < 1
        if np.array_equal(prev_active, active) or not active.any():
            break
    return solution[:-1], float(solution[-1])


def _word_toxicity_scores(
    sentences: Sentences,
    sentence_counts: np.ndarray,
    labels: np.ndarray,
    kernel: SubsequenceKernel,
) -> np.ndarray:
    """Score each word by the maximum toxic-to-clean log odds of its substrings."""
    pairs = np.sort(
        np.repeat(segment_ids(sentence_counts), sentences.sizes) << 32 | sentences.codes
    )
    pairs = pairs[find_run_starts(pairs)]
    n_words = len(sentences.words)
    substring_kernel = replace(kernel, max_skips=0)
    flat_indices = labels[pairs >> 32].astype(np.int64) * n_words + (pairs & 0xFFFFFFFF)
    doc_freqs = (
        np.bincount(flat_indices, minlength=2 * n_words)
        .reshape(2, -1)
        .astype(np.float32)
    )
    blocks = list(split_into_blocks(sentences.words, 1 << 17))
    offsets = segment_offsets([len(block) for block in blocks])
    counts = np.zeros((2, 1 << kernel.hash_bits), np.float32)
    for offset, block in zip(offsets, blocks, strict=False):
        word_indices, hashes, _ = substring_kernel.features(block)
        for label in (0, 1):
            np.add.at(counts[label], hashes, doc_freqs[label, offset + word_indices])
    # Smooth with four pseudocounts, split by overall class frequency, to damp rare substrings.
    prior = 4 * doc_freqs.sum(axis=1) / len(pairs)
    odds = (counts[1] / prior[1] + 1) / (counts[0] / prior[0] + 1)
    max_odds = np.ones(n_words, np.float32)
    for offset, block in zip(offsets, blocks, strict=False):
        word_indices, hashes, _ = substring_kernel.features(block)
        np.maximum.at(max_odds, offset + word_indices, odds[hashes])
    return np.log(max_odds)


def _select_toxic_sentences(
    log_odds: np.ndarray, sentence_counts: np.ndarray, labels: np.ndarray
):
    """Select the first few sentences per toxic text whose odds exceed half the text's maximum."""
    max_log_odds = np.repeat(
        reduce_segments(np.maximum, log_odds, sentence_counts), sentence_counts
    )
    candidates = np.flatnonzero(
        (log_odds > max_log_odds - np.log(2)) & np.repeat(labels == 1, sentence_counts)
    )
    return candidates[
        segment_positions(np.bincount(segment_ids(sentence_counts)[candidates]))
        < _SENTENCES_PER_TOXIC_TEXT
    ]


def _top_word_per_sentence(
    sentences: Sentences, indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the code of the highest-weighted word in each selected sentence, including ties."""
    max_weights = np.full(len(sentences.sizes), np.inf)
    max_weights[indices] = sentences.reduce(np.maximum, weights)[indices]
    return sentences.codes[
        weights[sentences.codes] == np.repeat(max_weights, sentences.sizes)
    ]


def _rank_words_by_frequency(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return distinct word codes sorted by frequency, then weight, both descending."""
    unique_codes, counts = np.unique(codes, return_counts=True)
    return unique_codes[np.lexsort((-weights[unique_codes], -counts))]


def _generate_misspellings(words: pa.Array, rng: np.random.Generator) -> Sentences:
    """Build one-word sentences with a letter inserted or deleted, for robustness to misspellings."""
    misspellings = []
    for word in words.to_pylist():
        pos = rng.integers(len(word) + 1)
        if len(word) >= _MIN_LENGTH_FOR_DELETION and rng.random() < 0.5:
            misspellings.append(word[:pos] + word[pos + 1 :])
        else:
            misspellings.append(
                word[:pos] + ascii_lowercase[rng.integers(26)] + word[pos:]
            )
    n = len(misspellings)
    return Sentences(
        pa.array(misspellings, pa.string()), np.arange(n), np.ones(n, np.int64)
    )


def _fit_logistic(margins: np.ndarray, sample: LabelledSample) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept, smoothing the 0/1 targets by class size."""
    class_sizes = np.bincount(sample.labels)[sample.labels]
    targets = np.where(sample.labels == 1, class_sizes + 1, 1) / (class_sizes + 2)
    design_matrix = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(design_matrix @ coefs)
        hessian = design_matrix.T * (
            sample.weights * probs * (1 - probs)
        ) @ design_matrix + 1e-3 * np.eye(2)
        coefs += np.linalg.solve(
            hessian, (sample.weights * (targets - probs)) @ design_matrix
        )
    return float(coefs[0]), float(coefs[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -x))
