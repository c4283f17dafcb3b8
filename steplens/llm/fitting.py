"""Shared model training utilities: bounded, deterministic sampling and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53
_ADAM_BETA1 = 0.7
_ADAM_BETA2 = 0.8


def sample_distinct(df: DataFrame, size: int, by: str | None = None) -> DataFrame:
    """Sample about ``size`` distinct rows by content hash, either overall or for each value of ``by``.

    The sample is independent of partitioning, and duplicates count as one row. The caller must ensure that the
    ``by`` column has no nulls and low cardinality.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (size / F.greatest(F.approx_count_distinct(row_hash), F.lit(1))).alias(
        "_share"
    )
    uniform_hash = (
        F.pmod(F.xxhash64(row_hash, F.lit(size)), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    if by is None:
        return df.filter(uniform_hash < df.agg(fraction).first()[0]).distinct()
    fractions = F.broadcast(df.groupBy(by).agg(fraction))
    return (
        df.join(fractions, by)
        .filter(uniform_hash < F.col("_share"))
        .select(*df.columns)
        .distinct()
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample like :func:`sample_distinct`, but return at most ``limit`` rows in a deterministic order."""
    return sample_distinct(df, 2 * limit).orderBy(F.xxhash64(*df.columns)).limit(limit)


def minimise_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Optimise ``parameters`` in place with Adam. The learning rate decays linearly from ``rate`` to zero.

    Full-batch gradients have no noise to average out and shrink quickly, so both moments use low beta values.
    """
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * (1 - _ADAM_BETA2**step) ** 0.5
            / (1 - _ADAM_BETA1**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments, strict=True
        ):
            m += (1 - _ADAM_BETA1) * (gradient - m)
            v += (1 - _ADAM_BETA2) * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
