"""Sparse multinomial logistic regression and classifier score calibration."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """A sparse vector (distinct feature indices and their values) with its class label."""

    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SparseWeights:
    """A feature-by-class weight matrix in CSR format. Feature ``f`` has the entries ``starts[f]:starts[f + 1]``."""

    starts: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    classes: int

    def entries(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight indices for a sparse vector's features, and the input value for each index."""
        offsets = self.starts[features]
        counts = self.starts[features + 1] - offsets
        ends = np.cumsum(counts)
        return np.repeat(offsets - ends + counts, counts) + np.arange(
            ends[-1]
        ), np.repeat(values, counts)

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        indices, inputs = self.entries(features, values)
        return np.bincount(
            self.labels[indices], self.values[indices] * inputs, self.classes
        )


@dataclass(frozen=True)
class FtrlProximal:
    """The FTRL-Proximal optimizer from McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).

    ``alpha`` and ``beta`` control the per-coordinate learning rate. ``l1`` and ``l2`` are the elastic-net
    penalties; ``l1`` keeps the weights of uninformative features at exactly zero.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self, examples: Sequence[Example], num_features: int, num_classes: int
    ) -> SparseWeights:
        """Train the model and return its nonzero weights.

        A feature has weights only for the classes it co-occurs with, so the optimizer state is never
        larger than the training data, regardless of the number of classes.
        """
        model = _init_sparse_weights(examples, num_features, num_classes)
        z, squared_gradients = np.zeros((2, len(model.labels)))
        for _ in range(self.epochs):
            for example in examples:
                active, inputs = model.entries(example.features, example.values)
                active_z = z[active]
                sum_sq = squared_gradients[active]
                labels = model.labels[active]
                weights = self._weights(active_z, sum_sq)
                error = softmax(np.bincount(labels, weights * inputs, num_classes))
                error[example.label] -= 1
                gradient = inputs * error[labels]
                squared_gradients[active] = new_sum_sq = sum_sq + gradient**2
                z[active] = (
                    active_z
                    + gradient
                    - (np.sqrt(new_sum_sq) - np.sqrt(sum_sq)) / self.alpha * weights
                )
        weights = self._weights(z, squared_gradients).astype(np.float32)
        nonzero = np.flatnonzero(weights)
        return SparseWeights(
            nonzero.searchsorted(model.starts),
            model.labels[nonzero],
            weights[nonzero],
            num_classes,
        )

    def _weights(self, z: np.ndarray, squared_gradients: np.ndarray) -> np.ndarray:
        denominator = (self.beta + np.sqrt(squared_gradients)) / self.alpha + self.l2
        return (z.clip(-self.l1, self.l1) - z) / denominator


def _init_sparse_weights(
    examples: Sequence[Example], num_features: int, num_classes: int
) -> SparseWeights:
    flat_indices = [np.zeros(0, np.int64)]
    for label, class_examples in groupby(
        sorted(examples, key=attrgetter("label")), attrgetter("label")
    ):
        feature_mask = np.zeros(num_features, bool)
        for example in class_examples:
            feature_mask[example.features] = True
        flat_indices.append(np.flatnonzero(feature_mask) * num_classes + label)
    features, labels = np.divmod(
        np.sort(np.concatenate(flat_indices)), max(num_classes, 1)
    )
    return SparseWeights(
        features.searchsorted(np.arange(num_features + 1)),
        labels,
        np.zeros(len(labels)),
        num_classes,
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimizes cross-entropy on held-out examples, or 1 if there are none.

    Targets use Laplace smoothing, so a held-out set without errors does not imply full confidence.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = np.full(logits.shape, 1 / (num_examples + 2) / max(num_classes - 1, 1))
    targets[np.arange(num_examples), labels] = (num_examples + 1) / (num_examples + 2)

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(np.geomspace(0.05, 20, 241), key=cross_entropy))


def fit_sigmoid(
    scores: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept that map a score to positive-class log-odds.

    ``negatives`` and ``positives`` are the counts of held-out examples at each score.
    """
    counts = negatives + positives
    soft_positives = positives * (positives.sum() + 1) / (
        positives.sum() + 2
    ) + negatives / (negatives.sum() + 2)
    design = np.column_stack([scores, np.ones_like(scores)])

    def loss(coefs: np.ndarray) -> float:
        log_odds = design @ coefs
        return counts @ np.logaddexp(0, log_odds) - soft_positives @ log_odds

    coefs = np.zeros(2)
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -design @ coefs))
        hessian = design.T * (counts * probs * (1 - probs)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (counts * probs - soft_positives), rcond=None
        )[0]
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(coefs[0]), float(coefs[1])
