"""NumPy implementation of a causal self-attention language model and its gradients.

The model has one attention head with a learned relative position bias, a residual connection, and
a hierarchical softmax (Morin and Bengio 2005). The query and key projections are fused into one
matrix, as are value and output, which is equivalent for a single head. The last id in the
vocabulary is the end-of-sequence (EOS) token.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cartlake.llm.blocks import (
    segment_offsets,
    segment_positions,
    reduce_segments,
    find_run_starts,
)
from cartlake.llm.huffman import HuffmanTree

_MAX_LOGIT = 30.0
_PADDING_ID = -1
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters.

    Each window has ``window`` tokens and predicts the next token at its last ``stride`` positions.
    Windows advance by ``stride``, so each token is predicted once, from more than
    ``window - stride`` tokens of context. The cost per token grows with ``width`` and ``window``.
    """

    width: int = 8
    window: int = 16
    stride: int = 12

    def __post_init__(self):
        if self.width % 2 or not 0 < self.stride <= self.window:
            raise ValueError(
                "Expected an even width, and a stride between 1 and the window"
            )


class Weights(NamedTuple):
    """Container with one entry per weight matrix."""

    embeddings: np.ndarray
    branches: np.ndarray
    query_key: np.ndarray
    value_output: np.ndarray
    distance_bias: np.ndarray


class _Activations(NamedTuple):
    """Intermediate results of the forward pass.

    ``attention`` is unnormalised, as dividing the smaller context array by ``totals`` is cheaper.
    """

    tokens: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    totals: np.ndarray
    context: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """Model weights and AdaGrad state. ``history`` accumulates squared gradients per weight row."""

    architecture: Architecture
    tree: HuffmanTree
    weights: Weights
    history: Weights

    @classmethod
    def from_counts(
        cls, token_counts: np.ndarray, architecture: Architecture, seed: int
    ):
        """Initialise a model that predicts smoothed unigram frequencies regardless of context."""
        rng = np.random.default_rng(seed)
        width = architecture.width
        vocab_size = len(token_counts)
        initial_weights = [
            rng.normal(0, 0.1, (vocab_size, width)),
            np.zeros((vocab_size - 1, width)),
            np.zeros((width, width)),
            np.linalg.qr(rng.normal(size=(width, width))).Q / 2,
            -np.log1p(np.abs(np.arange(architecture.window) - 1))[None],
        ]
        weights = Weights(*[matrix.astype(np.float32) for matrix in initial_weights])
        accumulators = Weights(
            *[np.full(len(matrix), 0.1, np.float32) for matrix in weights]
        )
        return cls(
            architecture, HuffmanTree.of(token_counts + 0.5), weights, accumulators
        )

    def state(self) -> np.ndarray:
        """Flatten the weights and optimiser state into one vector."""
        return np.concatenate(
            [array.ravel() for array in (*self.weights, *self.history)]
        )

    def with_state(self, state: np.ndarray) -> "AttentionModel":
        """Return a model of the same shape whose arrays are views into ``state``."""
        old_arrays = (*self.weights, *self.history)
        parts = np.split(
            state, segment_offsets([array.size for array in old_arrays])[1:-1]
        )
        new_arrays = [
            part.reshape(array.shape)
            for part, array in zip(parts, old_arrays, strict=True)
        ]
        n = len(self.weights)
        return replace(
            self, weights=Weights(*new_arrays[:n]), history=Weights(*new_arrays[n:])
        )

    def windows(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Split texts into sliding windows of ``window`` tokens plus the next token.

        Windows never cross text boundaries. Each text is left-padded with EOS tokens and followed
        by one EOS token as its final target.
        """
        window = self.architecture.window
        stride = self.architecture.stride
        prefix_len = window - stride + 1
        eos_id = self.tree.n_tokens - 1
        window_counts = lengths // stride + 1
        offsets = segment_offsets(prefix_len + window_counts * stride)
        padded_ids = np.full(max(offsets[-1], window + 1), _PADDING_ID, np.int32)
        starts = offsets[:-1]
        padded_ids[starts[:, None] + np.arange(prefix_len)] = eos_id
        padded_ids[
            np.repeat(starts + prefix_len - segment_offsets(lengths)[:-1], lengths)
            + np.arange(len(ids))
        ] = ids
        padded_ids[starts + prefix_len + lengths] = eos_id
        window_starts = np.repeat(starts, window_counts) + stride * segment_positions(
            window_counts
        )
        return sliding_window_view(padded_ids, window + 1)[window_starts]

    def log10_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the exact log10 probability of each text, including its EOS token."""
        windows = self.windows(ids, lengths)
        stride = self.architecture.stride
        targets = windows[:, -stride:].ravel()
        mask = self._causal_mask()
        hidden = np.empty((len(targets), self.architecture.width), mask.dtype)
        for start in range(0, len(windows), _WINDOWS_PER_BATCH):
            batch_hidden = self._forward(
                windows[start : start + _WINDOWS_PER_BATCH, :-1], mask
            ).hidden
            hidden[start * stride :][: len(batch_hidden)] = batch_hidden
        targets_per_text = (lengths // stride + 1) * stride
        return reduce_segments(
            np.add, self._log10_softmax(hidden, targets), targets_per_text
        )

    def trained(
        self, windows: np.ndarray, steps: int, learning_rate: float, seed
    ) -> "AttentionModel":
        """Return a copy trained with AdaGrad for one epoch, in ``steps`` shuffled mini-batches."""
        model = self.with_state(self.state())
        rng = np.random.default_rng(seed)
        for batch_indices in np.array_split(
            rng.permutation(len(windows)), min(steps, len(windows))
        ):
            uniform_samples = rng.random(len(batch_indices) * self.architecture.stride)
            gradients = model.gradients(
                windows.take(batch_indices, axis=0), uniform_samples
            )
            for matrix, accumulator, (rows, gradient) in zip(
                model.weights, model.history, gradients, strict=True
            ):
                accumulator[rows] = sum_squares = (
                    accumulator[rows] + _row_sums(gradient**2) / matrix.shape[1]
                )
                gradient *= _broadcast_rows(
                    learning_rate / np.sqrt(sum_squares), gradient
                )
                _as_records(matrix)[rows] = _as_records(
                    matrix.take(rows, axis=0) - gradient
                )
        return model

    def gradients(self, windows: np.ndarray, uniform_samples: np.ndarray) -> Weights:
        """Return sparse negative log likelihood gradients as (row indices, values) per matrix.

        A token's loss is a sum over the branches on its Huffman path. Its uniform sample in [0, 1)
        selects one branch to estimate that sum, which is unbiased and several times cheaper.
        """
        weights, (batch_size, stride) = self.weights, (
            len(windows),
            self.architecture.stride,
        )
        inputs = windows[:, :-1]
        targets = windows[:, -stride:].ravel()
        activations = self._forward(inputs, self._causal_mask())

        path_starts = self.tree.starts[np.maximum(targets, 0)]
        depths = self.tree.starts[targets + 1] - path_starts
        branches, signs = self.tree.decisions(
            path_starts + (uniform_samples * depths).astype(int)
        )
        branch_weights = weights.branches.take(branches, axis=0)
        logits = (
            _row_sums(branch_weights * activations.hidden)
            + self.tree.log_odds[branches]
        )
        error_probs = 1 / (1 + np.exp(np.minimum(signs * logits, _MAX_LOGIT)))
        d_logits = _broadcast_rows(
            -signs * error_probs * depths.astype(error_probs.dtype), branch_weights
        )

        d_hidden = d_logits * branch_weights
        d_context = (
            d_hidden @ _transpose_contiguous(weights.value_output) / activations.totals
        )
        d_totals = _repeated_row_sums(
            d_context * activations.context, self.architecture.window
        )
        d_context = d_context.reshape(activations.queries.shape)
        d_scores = d_context @ activations.keys
        d_scores -= d_totals.reshape(d_scores.shape)
        d_scores *= activations.attention
        d_queries = (d_scores @ activations.tokens).reshape(d_hidden.shape)
        d_current = d_hidden + d_queries @ _transpose_contiguous(weights.query_key)
        d_tokens = activations.attention.mT @ d_context
        d_tokens += d_scores.mT @ activations.queries
        d_tokens[:, -stride:] += d_current.reshape(batch_size, stride, -1)
        d_bias = np.bincount(
            np.abs(self._distances()).ravel(), d_scores.sum(axis=0).ravel()
        )
        all_rows = np.arange(self.architecture.width)
        return Weights(
            embeddings=_sum_by_row(inputs.ravel(), d_tokens.reshape(inputs.size, -1)),
            branches=_sum_by_row(branches, d_logits * activations.hidden),
            query_key=(all_rows, activations.current.T @ d_queries),
            value_output=(all_rows, activations.context.T @ d_hidden),
            distance_bias=(all_rows[:1], d_bias[None].astype(d_scores.dtype)),
        )

    def _distances(self) -> np.ndarray:
        """Return the relative position (query minus key) of each query-key pair in a window."""
        positions = np.arange(self.architecture.window)
        return positions[-self.architecture.stride :, None] - positions

    def _causal_mask(self) -> np.ndarray:
        """Build the multiplicative mask: 0 for future tokens, otherwise ``exp(distance_bias)``."""
        distances = self._distances()
        return np.exp(self.weights.distance_bias[0])[distances] * (distances >= 0)

    def _forward(self, inputs: np.ndarray, mask: np.ndarray) -> _Activations:
        weights = self.weights
        stride = self.architecture.stride
        width = self.architecture.width
        tokens = weights.embeddings.take(inputs, axis=0)
        current = tokens[:, -stride:].reshape(-1, width)
        queries = (current @ weights.query_key).reshape(-1, stride, width)
        keys = _transpose_contiguous(tokens)
        attention = queries @ keys
        np.exp(attention.clip(-_MAX_LOGIT, _MAX_LOGIT, out=attention), out=attention)
        attention *= mask
        totals = _repeated_row_sums(attention, width)
        context = (attention @ tokens).reshape(-1, width)
        context /= totals
        hidden = context @ weights.value_output
        hidden += current
        return _Activations(
            tokens, keys, current, queries, attention, totals, context, hidden
        )

    def _log10_softmax(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute each target's log10 probability, batching by path depth and then by token id."""
        depths = np.diff(self.tree.starts)
        tokens_by_depth = _argsort(depths)
        # Ranks start at 1. The extra last entry gives padding (id -1) rank 0, so it sorts first.
        ranks = np.zeros(
            len(tokens_by_depth) + 1, np.min_scalar_type(len(tokens_by_depth))
        )
        ranks[tokens_by_depth] = np.arange(1, len(tokens_by_depth) + 1)
        order = _argsort(ranks.take(targets))[
            np.count_nonzero(targets == _PADDING_ID) :
        ]
        sorted_targets = targets.take(order)
        losses = np.zeros(len(targets))
        for start, end in pairwise(
            [*find_run_starts(depths.take(sorted_targets)), len(order)]
        ):
            rows = order[start:end]
            losses[rows] = self._path_losses(
                hidden.take(rows, axis=0), sorted_targets[start:end]
            )
        return losses / -math.log(10)

    def _path_losses(self, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute negative log likelihoods for targets with the same path depth.

        Uses one matrix multiplication per run of identical targets.
        """
        run_starts = find_run_starts(targets)
        path_starts = self.tree.starts
        depth = path_starts[targets[0] + 1] - path_starts[targets[0]]
        branches, signs = self.tree.decisions(
            path_starts[targets[run_starts], None] + np.arange(depth)
        )
        path_weights = np.dstack(
            [self.weights.branches[branches], self.tree.log_odds[branches]]
        )
        path_weights *= -signs[..., None]
        # The last row stays 1 to add each branch's log odds as a bias term.
        inputs = np.ones((path_weights.shape[-1], len(targets)), hidden.dtype)
        inputs[:-1] = hidden.T
        error_logits = np.empty((depth, len(targets)), hidden.dtype)
        runs = pairwise([*run_starts.tolist(), len(targets)])
        for weights, (start, end) in zip(path_weights, runs, strict=True):
            np.matmul(weights, inputs[:, start:end], out=error_logits[:, start:end])
        np.exp(
            error_logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=error_logits),
            out=error_logits,
        )
        error_logits += 1
        return np.log(error_logits, out=error_logits).sum(axis=0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis with a matrix product, which is faster than ``sum`` on short axes."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def _repeated_row_sums(values: np.ndarray, n_cols: int) -> np.ndarray:
    """Repeat each row's sum in ``n_cols`` columns to avoid slow broadcasting along a short axis."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        (values.shape[-1], n_cols), values.dtype
    )


def _broadcast_rows(row_values: np.ndarray, like: np.ndarray) -> np.ndarray:
    return row_values.repeat(like.shape[-1]).reshape(like.shape)


def _transpose_contiguous(matrices: np.ndarray) -> np.ndarray:
    """Return a contiguous transpose, several times faster than a view in small matrix products."""
    return np.ascontiguousarray(matrices.mT)


def _as_records(matrix: np.ndarray) -> np.ndarray:
    """View each row as a single record so it can be assigned in one operation."""
    return matrix.view(f"V{matrix.shape[1] * matrix.itemsize}")[:, 0]


def _argsort(values: np.ndarray) -> np.ndarray:
    """Downcast before a stable argsort, as NumPy sorts integers of up to 16 bits in linear time."""
    return np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")


def _sum_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = _argsort(rows + 1)[np.count_nonzero(rows == _PADDING_ID) :]
    sorted_rows = rows[order]
    run_starts = find_run_starts(sorted_rows)
    # View column pairs as complex numbers to sum two columns for the cost of one.
    complex_grads = gradients.take(order, axis=0).view(
        np.result_type(gradients, np.complex64)
    )
    return sorted_rows[run_starts], np.add.reduceat(complex_grads, run_starts).view(
        gradients.dtype
    )
