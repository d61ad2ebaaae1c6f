"""The tuner's estimator interface, two scalers, a logistic classifier and an adapter for other classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple, Self

import numpy as np


class Estimator:
    """Base class for scalers and classifiers fitted from per-block summaries, so no task needs all of a node's rows.

    Fitting iterates until ``update`` reports that it is done. Each pass summarises every block with the current model
    (initially None), merges the summaries and updates the model. ``x`` has shape (n_rows, n_features) and ``y`` holds
    the class labels. Models and summaries can be any picklable objects.
    """

    def summarise(self, model: Any, x: np.ndarray, y: np.ndarray) -> Any:
        """Compute the statistics that the next update needs from one block of rows."""
        raise NotImplementedError

    def merge(self, left: Any, right: Any) -> Any:
        """Merge two summaries. By default, summaries are tuples that are summed element-wise."""
        return tuple(a + b for a, b in zip(left, right, strict=True))

    def update(self, model: Any, summary: Any) -> tuple[Any, bool]:
        """Return the updated model and whether fitting is done. By default, the first summary is the final model."""
        return summary, True

    def apply(self, model: Any, x: np.ndarray) -> np.ndarray:
        """Return the scaled features or the predicted classes."""
        raise NotImplementedError

    def with_settings(self, **settings: Any) -> Self:
        """Return an estimator with one grid-search candidate's hyperparameters, which default to dataclass fields."""
        return replace(self, **settings) if settings else self


class MinMaxScaler(Estimator):
    """Scales each feature to the range [0, 1] over the training rows. Constant features map to 0."""

    def summarise(self, model: None, x: np.ndarray, y: np.ndarray) -> tuple:
        return x.min(axis=0), x.max(axis=0)

    def merge(self, left: tuple, right: tuple) -> tuple:
        return np.minimum(left[0], right[0]), np.maximum(left[1], right[1])

    def apply(self, model: tuple, x: np.ndarray) -> np.ndarray:
        # Halve the values first so that the subtraction cannot overflow.
        half_min, half_max = model[0] / 2, model[1] / 2
        return np.divide(
            x / 2 - half_min,
            half_max - half_min,
            out=np.zeros_like(x),
            where=half_max > half_min,
        )


class StandardScaler(Estimator):
    """Scales each feature to zero mean and unit variance over the training rows. Constant features map to 0."""

    def summarise(self, model: None, x: np.ndarray, y: np.ndarray) -> tuple:
        shifted = x - x[0]
        return len(x), x[0] + shifted.mean(axis=0), shifted.var(axis=0) * len(x)

    def merge(self, left: tuple, right: tuple) -> tuple:
        n_rows = left[0] + right[0]
        delta = right[1] - left[1]
        return (
            n_rows,
            left[1] + delta * right[0] / n_rows,
            left[2] + right[2] + delta**2 * left[0] * right[0] / n_rows,
        )

    def apply(self, model: tuple, x: np.ndarray) -> np.ndarray:
        n_rows, mean, sum_sq_dev = model
        return np.divide(
            x - mean,
            np.sqrt(sum_sq_dev / n_rows),
            out=np.zeros_like(x),
            where=sum_sq_dev > 0,
        )


class LogisticModel(NamedTuple):
    """Current ``weights`` (one row per class, bias last), plus the best weights so far and their objective value."""

    classes: np.ndarray
    weights: np.ndarray
    best_weights: np.ndarray
    best_objective: float = np.inf
    n_steps: int = 0


@dataclass(frozen=True)
class LogisticClassifier(Estimator):
    """Multinomial logistic regression with L2 regularisation, fitted by Newton's method.

    Minimises mean cross-entropy plus ``penalty`` / 2 times the sum of squared weights, excluding biases. Summary size
    is O((n_classes * n_features)^2), and a fit takes about ten passes.
    """

    penalty: float = 1.0
    tolerance: float = 1e-10
    max_steps: int = 100

    def summarise(
        self, model: LogisticModel | None, x: np.ndarray, y: np.ndarray
    ) -> tuple:
        if model is None:
            return np.unique(y).tolist(), np.zeros(x.shape[1] + 1)
        inputs = _add_bias_column(x)
        one_hot = y[:, None] == model.classes
        logits = inputs @ model.weights.T
        log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
        probs = np.exp(log_probs)
        identity = np.eye(len(model.classes))
        hessian_blocks = [
            [
                (inputs.T * (p_i * (delta_ij - p_j))) @ inputs
                for p_j, delta_ij in zip(probs.T, row, strict=True)
            ]
            for p_i, row in zip(probs.T, identity, strict=True)
        ]
        return (
            len(x),
            -log_probs[one_hot].sum(),
            (probs - one_hot).T @ inputs,
            np.block(hessian_blocks),
        )

    def update(
        self, model: LogisticModel | None, summary: tuple
    ) -> tuple[LogisticModel, bool]:
        if model is None:
            classes = np.unique(summary[0])
            zeros = np.tile(summary[1], (len(classes), 1))
            return LogisticModel(classes, zeros, zeros), len(classes) == 1
        n_rows, loss, gradient, hessian = summary
        weights = model.weights
        model = model._replace(n_steps=model.n_steps + 1)
        penalties = np.full(weights.shape, float(self.penalty))
        penalties[:, -1] = 0
        objective = loss / n_rows + (penalties * weights**2).sum() / 2
        if objective > model.best_objective:
            return (
                model._replace(weights=(weights + model.best_weights) / 2),
                model.n_steps >= self.max_steps,
            )
        gradient = (gradient / n_rows + penalties * weights).ravel()
        step = np.linalg.lstsq(
            hessian / n_rows + np.diag(penalties.ravel()), gradient, rcond=1e-12
        )[0]
        model = LogisticModel(
            model.classes,
            weights - step.reshape(weights.shape),
            weights,
            objective,
            model.n_steps,
        )
        return model, bool(
            gradient @ step < self.tolerance or model.n_steps >= self.max_steps
        )

    def apply(self, model: LogisticModel, x: np.ndarray) -> np.ndarray:
        return model.classes[(_add_bias_column(x) @ model.weights.T).argmax(axis=1)]


@dataclass(frozen=True)
class BlockVotingClassifier(Estimator):
    """Adapter for any classifier with ``fit(x, y)`` and ``predict(x)``, constructed by ``make(**settings)``.

    Fits one classifier per block and predicts by majority vote, breaking ties by the smallest class label. For a node
    with a single block, this is equivalent to the underlying classifier.
    """

    make: Callable[..., Any]
    settings: dict[str, Any] = field(default_factory=dict)

    def summarise(self, model: None, x: np.ndarray, y: np.ndarray) -> tuple:
        classifier = self.make(**self.settings)
        classifier.fit(x, y)
        return ([classifier],)

    def apply(self, model: tuple, x: np.ndarray) -> np.ndarray:
        predictions = np.array([classifier.predict(x) for classifier in model[0]])
        classes = np.unique(predictions)
        return classes[
            (predictions == classes[:, None, None]).sum(axis=1).argmax(axis=0)
        ]

    def with_settings(self, **settings: Any) -> Self:
        return replace(self, settings=self.settings | settings)


def _add_bias_column(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])
