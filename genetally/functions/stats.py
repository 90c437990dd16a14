"""Statistical column expressions: normal tail probabilities."""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

# Coefficients of the complementary error function approximation of
# Press et al., Numerical Recipes (Chebyshev fit, relative error < 1.2e-7 everywhere),
# lowest order first.
_ERFC_COEFFS = (-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277)


def erfc(x: Column) -> Column:
    """Complementary error function with small relative error, also far in the tail."""
    z = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * z)
    poly = F.lit(_ERFC_COEFFS[-1])
    for c in reversed(_ERFC_COEFFS[:-1]):
        poly = F.lit(c) + t * poly
    value = t * F.exp(-z * z + poly)
    return F.when(x >= 0, value).otherwise(F.lit(2.0) - value)


def two_sided_normal_p(stat: Column) -> Column:
    """Two-sided p-value of a standard-normal statistic: erfc(|z| / sqrt 2)."""
    return erfc(F.abs(stat) / F.lit(math.sqrt(2.0)))


def erfc_py(x: float) -> float:
    """Python twin of :func:`erfc`, used by Python-side model code."""
    z = abs(x)
    t = 1.0 / (1.0 + 0.5 * z)
    poly = _ERFC_COEFFS[-1]
    for c in reversed(_ERFC_COEFFS[:-1]):
        poly = c + t * poly
    value = t * math.exp(-z * z + poly)
    return value if x >= 0 else 2.0 - value
