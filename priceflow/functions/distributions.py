"""Gamma and normal distribution functions for the drought index. Spark has no built-in equivalents."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

SCORE_LIMIT = 3.0

# The series expansion needs about sqrt(shape) terms. Above _LARGE_SHAPE, the Wilson-Hilferty approximation
# is accurate to 8 digits. Above _TAIL_CUTOFF standard deviations, the CDF equals 1 to 12 digits.
_LARGE_SHAPE = 1e6
_TAIL_CUTOFF = 12.0


def gamma_cdf(x: np.ndarray, shape: np.ndarray) -> np.ndarray:
    """Compute P(X <= x) for a gamma distribution with scale 1. `x` and `shape` must be positive."""
    z_scores = (np.cbrt(x / shape) - 1 + 1 / (9 * shape)) * 3 * np.sqrt(shape)
    probability = np.array([NormalDist().cdf(value) for value in z_scores])
    use_series = (shape < _LARGE_SHAPE) & (z_scores < _TAIL_CUTOFF)
    x, shape = x[use_series], shape[use_series]
    term = np.exp(
        shape * np.log(x) - x - np.array([math.lgamma(value + 1) for value in shape])
    )
    total, step = term.copy(), 0
    while (term > total * 1e-17).any():
        step += 1
        term *= x / (shape + step)
        total += term
    probability[use_series] = total
    return probability


@F.pandas_udf(DoubleType())
def gamma_normal_score(
    x: pd.Series, shape: pd.Series, zero_share: pd.Series
) -> pd.Series:
    """Return the standard normal score of `x` under a zero-inflated gamma with scale 1, clipped to [-3, 3]."""
    is_non_null = x.notna() & shape.notna()
    is_positive = is_non_null & (x > 0)
    cdf = pd.Series(0.0, index=x.index)
    cdf[is_positive] = gamma_cdf(
        x[is_positive].to_numpy(), shape[is_positive].to_numpy()
    )
    probability = (
        (zero_share + (1 - zero_share) * cdf).where(is_non_null).clip(1e-9, 1 - 1e-9)
    )
    return probability.map(NormalDist().inv_cdf, na_action="ignore").clip(
        -SCORE_LIMIT, SCORE_LIMIT
    )
