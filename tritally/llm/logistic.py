"""Logistic regression, fitted on a bounded sample and applied as a column expression."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NEWTON_STEPS = 30
TOLERANCE = 1e-2


@dataclass(frozen=True)
class Logistic:
    """A binary logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> "Logistic":
        """Minimize log loss on targets in [0, 1] using Newton's method with an L2 ``penalty``.

        The penalty keeps the coefficients finite when only one class is present. Empty input
        produces a model that always predicts 0.5.
        """
        design = np.column_stack([features, np.ones(len(features))]).astype(np.float32)
        ridge = np.append(np.full(features.shape[1], penalty), min(penalty, 0.01))

        def compute_loss(coefs: np.ndarray) -> float:
            logits = (design @ coefs.astype(np.float32)).astype(float)
            return (
                np.sum(np.logaddexp(0, logits) - targets * logits)
                + ridge @ coefs**2 / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs.astype(np.float32) / 2)) / 2
            gradient = (probs - targets).astype(np.float32) @ design + ridge * coefs
            scaled = design * np.sqrt(probs * (1 - probs))[:, None]
            step = np.linalg.solve(scaled.T @ scaled + np.diag(ridge), gradient)
            current_loss = compute_loss(coefs)
            while (
                gradient @ step > TOLERANCE
                and compute_loss(coefs - step) > current_loss
            ):
                step /= 2
            coefs -= step
            if gradient @ step <= TOLERANCE:
                break
        return cls(coefs[:-1], float(coefs[-1]))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.bias

    def log_odds_of(self, features: Column) -> Column:
        """Return the log-odds for a column of dense feature arrays."""
        terms = F.zip_with(
            features, self._literal(), lambda feature, weight: feature * weight
        )
        return F.aggregate(terms, F.lit(self.bias), lambda acc, term: acc + term)

    def log_odds_of_slots(self, indices: Column) -> Column:
        """Return the log-odds for a column of sparse binary features, given as active indices."""
        return F.aggregate(
            indices, F.lit(self.bias), lambda acc, i: acc + self._literal()[i]
        )

    def _literal(self) -> Column:
        # Sending Spark one string is much faster than one literal per weight, and constant folding
        # produces the same array.
        return F.split(F.lit(" ".join(map(str, self.weights))), " ").cast(
            "array<double>"
        )

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "Logistic":
        """Return a copy calibrated on held-out labels with Platt scaling (Platt, 1999)."""
        calibrator = Logistic.fit(
            self.log_odds(features)[:, None], smooth_labels(labels), penalty=0.01
        )
        (slope,) = calibrator.weights
        return Logistic(
            slope * self.weights, float(slope * self.bias + calibrator.bias)
        )


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Smooth labels away from 0 and 1 to prevent overconfidence on small samples."""
    positives = labels.sum()
    return np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
