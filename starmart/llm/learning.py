"""Shared training utilities for the corpus classifiers: the holdout split and the optimiser."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC-32 of its id cast to a string."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == 0


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class Adam:
    """Adam optimiser with the standard betas. The learning rate decays linearly to zero over ``steps``."""

    def __init__(self, weights: Sequence[np.ndarray], rate: float, steps: int) -> None:
        self.weights = weights
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in weights
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the weights in place."""
        rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for weight, gradient, (mean, mean_sq) in zip(
            self.weights, gradients, self.moments, strict=True
        ):
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.001 * (gradient**2 - mean_sq)
            weight -= (
                rate
                * mean
                / (1 - 0.9**self.taken)
                / (np.sqrt(mean_sq / (1 - 0.999**self.taken)) + 1e-8)
            )
