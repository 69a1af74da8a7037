"""Special functions as Column expressions (Spark has no erf/erfc).

``erfc`` uses the Chebyshev-fitted form published in Numerical Recipes
(fractional error below 1.2e-7 everywhere); the tail probabilities built on
it inherit that relative accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the Numerical Recipes complementary error function fit, in order.
ERFC_COEFFICIENTS = [-1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
                     0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277]


def erfc(z: Column) -> Column:
    t = 1.0 / (1.0 + 0.5 * F.abs(z))
    poly = F.lit(ERFC_COEFFICIENTS[-1])
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = c + t * poly
    ans = t * F.exp(-z * z + poly)
    return F.when(z >= 0, ans).otherwise(2.0 - ans)


def normal_cdf(z: Column) -> Column:
    return 0.5 * erfc(-z / math.sqrt(2.0))


def chi2_sf_1df(x: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(F.greatest(x, F.lit(0.0)) / 2.0))


def kolmogorov_sf(x: Column, terms: int = 100) -> Column:
    """P(K > x) of the asymptotic Kolmogorov distribution: 2 sum (-1)^(k-1) exp(-2 k^2 x^2)."""
    total = F.lit(0.0)
    for k in range(1, terms + 1):
        total = total + ((-1) ** (k - 1)) * F.exp(-2.0 * k * k * x * x)
    return F.when(x <= 0, F.lit(1.0)).otherwise(F.least(F.greatest(2.0 * total, F.lit(0.0)), F.lit(1.0)))
