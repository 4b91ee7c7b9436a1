"""Shared training utilities for the classifiers: bounded sampling and an optimiser."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_RANGE = 1 << 40


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*keys), lit(_HASH_RANGE)) / _HASH_RANGE


def sample_by_draw(df: DataFrame, draw: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows whose ``draw`` is below 1, ordered by ``draw``.

    The caller scales ``draw`` so that about ``max_rows`` rows pass the filter, which limits each
    task's output to its share of the sample.
    """
    sampled_df = df.withColumn("_draw", draw).filter(col("_draw") < 1)
    return sampled_df.orderBy("_draw", *df.columns).limit(max_rows).drop("_draw")


def collect_sample(df: DataFrame, draw: Column, max_rows: int) -> pa.Table:
    """Collect the result of :func:`sample_by_draw` to the driver as an Arrow table."""
    return sample_by_draw(df, draw, max_rows).toArrow()


class Adam:
    """Adam optimiser. Updates arrays in place, scaling steps by running gradient moments."""

    def __init__(self, parameters: list[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        """Apply one optimisation step to each parameter."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
