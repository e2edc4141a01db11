"""A second-order factorization machine for binary labels (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a short vector of latent factors. Every pair of co-occurring
features contributes the dot product of their factors. The sum of these interactions is computed in
time linear in the number of features in a row.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from raisebook.llm.batches import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    segment_sums,
    concat_ranges,
)


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            sizes_to_offsets(sizes),
            self.columns[entry_indices],
            self.values[entry_indices],
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for AdaGrad on the logistic loss. With `rank` 0 the model is linear.

    `sparsity` (L1 on the weights) and `factor_decay` (L2 on the factors) are divided by the size
    of the minority class, so regularization weakens as the training set grows.
    """

    rank: int = 4
    steps: int = 3000
    rows_per_class: int = 32
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.05
    sparsity: float = 0.1
    factor_decay: float = 2.0
    seed: int = 2024


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        num_features: int,
        training: TrainingConfig,
    ) -> "FactorizationMachine":
        """Train on class-balanced mini-batches, so that the minority class has equal weight.

        If either class is missing, the model always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(training.seed)
        negatives = np.flatnonzero(~labels)
        positives = np.flatnonzero(labels)
        model = cls(
            np.zeros(1), np.zeros(num_features), np.zeros((training.rank, num_features))
        )
        if not (len(negatives) and len(positives)):
            model.bias[:] = np.log((len(positives) + 1) / (len(negatives) + 1))
            return model

        model.factors[:] = rng.normal(scale=0.01, size=model.factors.shape)
        parameters = (model.bias, model.weights, model.factors)
        learning_rates = (
            training.learning_rate,
            training.learning_rate,
            training.factor_learning_rate,
        )
        minority_count = min(len(negatives), len(positives))
        l1_penalties = (0.0, training.sparsity / minority_count, 0.0)
        l2_penalty = training.factor_decay / minority_count
        grad_sq_sums = [np.full_like(param, 1e-4) for param in parameters]
        for _ in range(training.steps):
            batch_indices = np.concatenate(
                [
                    rng.choice(class_indices, training.rows_per_class)
                    for class_indices in (negatives, positives)
                ]
            )
            gradients = model._gradients(
                rows.take(batch_indices), labels[batch_indices], l2_penalty
            )
            for param, gradient, grad_sq_sum, learning_rate, l1_penalty in zip(
                parameters, gradients, grad_sq_sums, learning_rates, l1_penalties
            ):
                grad_sq_sum += gradient**2
                step_size = learning_rate / np.sqrt(grad_sq_sum)
                param -= step_size * gradient
                param -= np.clip(param, -step_size * l1_penalty, step_size * l1_penalty)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the predicted probabilities and each factor's weighted sum per row."""
        unary_terms = self.weights[rows.columns] * rows.values
        factor_sums = []
        for factor in self.factors:
            weighted = factor[rows.columns] * rows.values
            factor_sums.append(segment_sums(weighted, rows.bounds))
            unary_terms -= weighted**2 / 2
        logits = (
            self.bias
            + segment_sums(unary_terms, rows.bounds)
            + sum(total**2 / 2 for total in factor_sums)
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray, factor_decay: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        row_indices = sizes_to_parent_indices(np.diff(rows.bounds))
        weighted_errors = errors[row_indices] * rows.values

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.columns, values, len(self.weights))

        factor_gradients = self.factors * (
            factor_decay - sum_by_feature(weighted_errors * rows.values)
        )
        for gradient, total in zip(factor_gradients, factor_sums):
            gradient += sum_by_feature(weighted_errors * total[row_indices])
        return (
            errors.sum(keepdims=True),
            sum_by_feature(weighted_errors),
            factor_gradients,
        )
