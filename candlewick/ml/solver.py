"""Exact elastic net solver for a small number of features, based on means and covariances.

These moments are sufficient statistics for a least-squares objective. Spark aggregates them,
and each task then solves a batch of groups with vectorised NumPy operations.
"""

import sys
from dataclasses import dataclass
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keeps a pure lasso solvable when features are exactly collinear.
_MIN_RIDGE = 1e-12


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net hyperparameters. With ``b = slope * stddev(feature)``, the objective is::

        mean(residual ** 2) / 2
        + penalty * l1_share * sum(abs(b))
        + penalty * (1 - l1_share) * sum(b ** 2) / (2 * stddev(label))

    This matches MLlib's objective. ``max_iter`` applies only to iterative fits.
    """

    penalty: float
    l1_share: float
    max_iter: int = 100

    def weights(self, label_stddev: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the weights of the L1 term ``sum(abs(b))`` and the L2 term ``sum(b ** 2) / 2``."""
        l2_penalty = (
            self.penalty
            * (1 - self.l1_share)
            / np.where(label_stddev > 0, label_stddev, 1)
        )
        return self.penalty * self.l1_share, l2_penalty


def minimise(
    gram, target, scale, l1_penalty: float, l2_penalty: np.ndarray
) -> np.ndarray:
    """Return the ``w`` that minimises ``w'Gw / 2 - t'w`` plus the penalty, per problem in a batch.

    For a given active set and sign pattern, the minimum is the solution of a linear system. There
    are few combinations, so they are searched exhaustively. This is exact even for nearly
    collinear prices, where descent methods converge slowly.
    """
    n_problems, n_features = target.shape
    inv_scale = np.divide(1, scale, out=np.zeros_like(scale), where=scale > 0)
    diagonal = np.maximum(l2_penalty, _MIN_RIDGE).reshape(-1, 1, 1) * np.eye(n_features)
    hessian = gram * inv_scale[:, :, None] * inv_scale[:, None, :] + diagonal
    scaled_target = target * inv_scale

    best_coefs = np.zeros((n_problems, n_features))
    best_loss = np.zeros(n_problems)
    problem_idx = np.arange(n_problems)
    for n_active in range(1, n_features + 1):
        signs = np.array(list(product((-1, 1), repeat=n_active))).T
        for active in map(list, combinations(range(n_features), n_active)):
            lhs = hessian[:, active][:, :, active]
            rhs = scaled_target[:, active, None]
            candidates = np.linalg.solve(lhs, rhs - l1_penalty * signs)
            losses = (
                candidates * (lhs @ candidates / 2 - rhs) + l1_penalty * abs(candidates)
            ).sum(axis=1)
            best_idx = losses.argmin(axis=1)
            improved = losses[problem_idx, best_idx] < best_loss
            best_loss[improved] = losses[problem_idx, best_idx][improved]
            best_coefs[improved] = 0
            best_coefs[np.ix_(improved, active)] = candidates[problem_idx, :, best_idx][
                improved
            ]
    return best_coefs * inv_scale


class LinearModelBatch(NamedTuple):
    """A batch of fitted linear models."""

    intercept: np.ndarray
    slopes: np.ndarray


class Moments(NamedTuple):
    """Row counts, means and population covariances of a batch of groups; the label comes last."""

    count: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, groups: pd.DataFrame) -> "Moments":
        means = np.stack(groups["means"])
        covariances = np.stack(groups["covariances"]).reshape(*means.shape, -1)
        return cls(groups["row_count"].to_numpy(), means, covariances)

    @property
    def spreads(self) -> np.ndarray:
        return np.sqrt(np.einsum("gii->gi", self.covariances))

    def pooled(self, selection: np.ndarray) -> "Moments":
        """Return the pooled moments of the selected groups as a batch of size one."""
        count, means, covariances = (array[selection] for array in self)
        weights = count / count.sum()
        mean = means[0] + weights @ (means - means[0])
        between_group_cov = (means - mean)[:, :, None] * (means - mean)[:, None, :]
        covariance = np.tensordot(weights, covariances + between_group_cov, axes=1)
        return Moments(count.sum(keepdims=True), mean[None], covariance[None])

    def fit(self, params: ElasticNet) -> LinearModelBatch:
        gram = self.covariances[:, :-1, :-1]
        target = self.covariances[:, :-1, -1]
        slopes = minimise(
            gram, target, self.spreads[:, :-1], *params.weights(self.spreads[:, -1])
        )
        return LinearModelBatch(
            self.means[:, -1] - (slopes * self.means[:, :-1]).sum(axis=1), slopes
        )

    def fit_toward_zero(self, penalty: float) -> np.ndarray:
        """Fit the first group's intercept and slopes by ridge regression, penalising all of them.

        Each penalty is scaled by its term's mean square, so in a single-term model the coefficient
        shrinks by a factor of ``1 / (1 + penalty)``.
        """
        means = np.concatenate([[1.0], self.means[0]])
        raw_moments = np.pad(self.covariances[0], (1, 0)) + np.outer(means, means)
        gram = raw_moments[None, :-1, :-1]
        target = raw_moments[None, :-1, -1]
        rms = np.sqrt(np.einsum("gii->gi", gram))
        return minimise(gram, target, rms, 0.0, np.array([penalty]))[0]

    def mean_squared_error(self, models: LinearModelBatch) -> np.ndarray:
        residual_coefs = np.hstack([-models.slopes, np.ones((len(models.slopes), 1))])
        variance = np.einsum(
            "gi,gij,gj->g", residual_coefs, self.covariances, residual_coefs
        )
        bias = (residual_coefs * self.means).sum(axis=1) - models.intercept
        return np.maximum(variance, 0) + bias**2

    def objective(self, models: LinearModelBatch, params: ElasticNet) -> np.ndarray:
        l1_penalty, l2_penalty = params.weights(self.spreads[:, -1])
        scaled_slopes = models.slopes * self.spreads[:, :-1]
        penalty = (
            l1_penalty * abs(scaled_slopes).sum(axis=1)
            + l2_penalty * (scaled_slopes**2).sum(axis=1) / 2
        )
        return self.mean_squared_error(models) / 2 + penalty


def _stddev_from_moments(mean_square: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Compute the standard deviation from raw moments; variance within rounding error is 0."""
    variance = mean_square - mean**2
    return np.sqrt(np.where(variance > 1e-12 * mean_square, variance, 0))


class Products(NamedTuple):
    """Cross-product matrices for a batch of factor levels, divided by the total row count.

    The terms are the constant 1, the features with shared slopes, the ``own`` level-specific
    features (indicator first), and the target.
    """

    matrices: np.ndarray
    own: int

    @classmethod
    def of(
        cls, upper_triangles: np.ndarray, n_level_features: int, row_count: float
    ) -> "Products":
        """Build the matrices from one upper triangle of sums per level, in row-major order."""
        n_terms = int(np.sqrt(2 * upper_triangles.shape[1]))
        rows, columns = np.triu_indices(n_terms)
        matrices = np.empty((len(upper_triangles), n_terms, n_terms))
        matrices[:, rows, columns] = matrices[:, columns, rows] = (
            upper_triangles / row_count
        )
        return cls(matrices, n_level_features)

    @property
    def _parts(self) -> tuple[slice, slice]:
        return slice(0, -1 - self.own), slice(-1 - self.own, -1)

    @property
    def target_spread(self) -> np.ndarray:
        return _stddev_from_moments(self.matrices[:, -1, -1], self.matrices[:, 0, -1])

    def size_of(self, coefficients: np.ndarray) -> float:
        """Return the RMS, over all rows, of the prediction from an intercept and shared slopes."""
        shared_idx, _ = self._parts
        gram = self.matrices.sum(axis=0)[shared_idx, shared_idx]
        return np.sqrt(max(coefficients @ gram @ coefficients, 0))

    def fit_own(
        self, coefficients: np.ndarray, has_indicator: np.ndarray, penalties
    ) -> np.ndarray:
        """Fit the level-specific effects, holding the intercept and shared slopes fixed."""
        shared_idx, level_idx = self._parts
        gram = self.matrices[:, level_idx, level_idx]
        target = (
            self.matrices[:, level_idx, -1]
            - self.matrices[:, level_idx, shared_idx] @ coefficients
        )
        # A level-specific feature is 0 outside its level; its stddev is computed over all rows.
        stddev = _stddev_from_moments(
            np.einsum("gii->gi", gram), self.matrices[:, 0, level_idx]
        )
        stddev[:, 0] *= has_indicator
        return minimise(gram, target, stddev, *penalties)

    def explained(self, effects: np.ndarray) -> np.ndarray:
        """Return the effects' contribution to each shared term's cross-product with the target."""
        shared_idx, level_idx = self._parts
        return np.einsum("gij,gj->i", self.matrices[:, shared_idx, level_idx], effects)

    def fit_shared(self, explained: np.ndarray, penalties) -> np.ndarray:
        """Fit the intercept and shared slopes after subtracting the level effects' contribution."""
        shared_idx, _ = self._parts
        total = self.matrices.sum(axis=0)
        gram = total[shared_idx, shared_idx]
        residual = total[shared_idx, -1] - explained
        means = gram[0, 1:]
        stddev = _stddev_from_moments(gram.diagonal()[1:], gram[0, 1:])
        centred = (
            gram[1:, 1:] - np.outer(means, means),
            residual[1:] - means * residual[0],
        )
        [slopes] = minimise(*(array[None] for array in (*centred, stddev)), *penalties)
        return np.array([residual[0] - means @ slopes, *slopes])
