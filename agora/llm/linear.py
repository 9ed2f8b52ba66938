"""Sparse linear models trained one example at a time, and samples to train them on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class Ftrl:
    """Follow-the-regularised-leader weights with elastic-net penalties.

    ``lasso`` keeps a weight at exactly zero until its gradients agree; ``ridge`` shrinks the
    others. Weights are computed from the sums of past gradients when they are needed.
    """

    def __init__(self, shape: tuple[int, ...], rate: float, lasso: float, ridge: float):
        self.pull, self.squares = np.zeros(shape), np.zeros(shape)
        self.rate, self.lasso, self.ridge = rate, lasso, ridge

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[at]
        size = np.maximum(np.abs(pull) - self.lasso, 0)
        return -np.sign(pull) * size / ((1 + np.sqrt(self.squares[at])) / self.rate + self.ridge)

    def learn(self, at: np.ndarray, gradient: np.ndarray) -> None:
        """``at`` holds each place once."""
        squares = self.squares[at]
        grown = squares + gradient ** 2
        self.pull[at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * self.weights(at)
        self.squares[at] = grown


#: Parts of a label's rows that are limited on their own first.
PARTS = 256


def sample_by_label(rows: DataFrame, label: str, key: str, each: int) -> DataFrame:
    """At most ``each`` rows of every value of ``label``, chosen by a hash of ``key``.

    The first rows of each part of a label are found before those of the label as a whole, so no
    task sorts all rows of a common label.
    """
    part = F.pmod(F.xxhash64(F.lit(1), key), F.lit(PARTS))
    for group in ([label, part], [label]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64(key), key)
        rows = rows.withColumn("sample_number", F.row_number().over(order)).where(F.col("sample_number") <= each).drop("sample_number")
    return rows
