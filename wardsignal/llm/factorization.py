"""A factorization machine for binary classification on sparse features (Rendle, 2010)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from wardsignal.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts


class CsrMatrix(NamedTuple):
    """A matrix in compressed sparse row (CSR) format. Rows must not be empty.

    Row i is the slice ``offsets[i]:offsets[i + 1]`` of ``slots`` (feature indices) and ``values``.
    """

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> CsrMatrix:
        lengths = np.diff(self.offsets)[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return CsrMatrix(
            lengths_to_offsets(lengths), self.slots[positions], self.values[positions]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch Adagrad on log loss with an L2 ``penalty``.

    Training runs full, shuffled epochs until it has processed at least ``min_steps`` batches of up
    to ``batch_rows`` rows.
    """

    rank: int = 8
    min_steps: int = 400
    batch_rows: int = 32
    rate: float = 0.05
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Per-feature linear weights and latent factors whose dot products model interactions."""

    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: CsrMatrix) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: CsrMatrix) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and weighted sum of factors.

        The pairwise interaction term equals (square of the sum - sum of the squares) / 2, so the
        cost per row is linear in its number of stored values.
        """
        scaled = self.factors.take(rows.slots, axis=0) * rows.values[:, None]
        factor_sums = np.add.reduceat(scaled, rows.offsets[:-1])
        unary_terms = (
            self.weights[rows.slots] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        logits = (
            np.add.reduceat(unary_terms, rows.offsets[:-1])
            + (factor_sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def gradient(
        self, rows: CsrMatrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return active feature ids and mean log loss gradients for their weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        order = np.argsort(rows.slots, kind="stable")
        row_indices = np.repeat(np.arange(len(labels)), np.diff(rows.offsets))[order]
        feature_ids = rows.slots[order]
        values = rows.values[order, None]
        weight_grad = ((probabilities - labels) / len(labels))[
            row_indices, None
        ] * values
        factor_grad = weight_grad * (
            factor_sums[row_indices] - self.factors[feature_ids] * values
        )
        starts = find_run_starts(feature_ids)
        return feature_ids[starts], np.add.reduceat(
            np.hstack([weight_grad, factor_grad]), starts
        )


def fit_factorization_machine(
    rows: CsrMatrix, labels: np.ndarray, num_features: int, config: TrainingConfig
) -> FactorizationMachine:
    """Fit a model to ``labels`` in [0, 1]. Unseen features have no effect on predictions."""
    rng = np.random.default_rng(config.seed)
    params = np.zeros((num_features, 1 + config.rank))
    seen_features = np.unique(rows.slots)
    params[seen_features, 1:] = rng.normal(0, 0.01, (len(seen_features), config.rank))
    model = FactorizationMachine(params[:, 0], params[:, 1:])

    squared_grad_sums = np.full_like(params, 1e-4)
    for batch in _iter_minibatches(len(labels), config, rng):
        feature_ids, grads = model.gradient(rows.take(batch), labels[batch])
        grads += config.penalty * params[feature_ids]
        squared_grad_sums[feature_ids] += grads**2
        params[feature_ids] -= (
            config.rate * grads / np.sqrt(squared_grad_sums[feature_ids])
        )
    return FactorizationMachine(model.weights.copy(), model.factors.copy())


def _iter_minibatches(
    num_rows: int, config: TrainingConfig, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    steps_per_epoch = math.ceil(num_rows / config.batch_rows)
    for _ in range(math.ceil(config.min_steps / steps_per_epoch) if num_rows else 0):
        yield from np.array_split(rng.permutation(num_rows), steps_per_epoch)
