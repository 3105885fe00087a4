"""Shapiro-Wilk W test after Royston (1995), Algorithm AS R94.

Coefficients come from normal scores with Royston's polynomial corrections for
the two extreme weights; the p-value uses his normalising transformations for
n ≤ 11 and n ≥ 12. Valid for 3 ≤ n ≤ 5000.
"""

from __future__ import annotations

import math

import numpy as np

from ingot.functions.distributions import norm_ppf, norm_sf

# Royston's polynomials in u = 1/sqrt(n) for the largest and second largest weight.
_C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Mean and log standard deviation of the transformed W, for 4 ≤ n ≤ 11 (in n) and n ≥ 12 (in ln n).
_GAMMA_SMALL = (-2.273, 0.459)
_MEAN_SMALL = (0.5440, -0.39978, 0.025054, -0.0006714)
_LOGSD_SMALL = (1.3822, -0.77857, 0.062767, -0.0020322)
_MEAN_LARGE = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LOGSD_LARGE = (-0.4803, -0.082676, 0.0030302)


def _poly(coef: tuple[float, ...], x: float) -> float:
    return sum(c * x ** k for k, c in enumerate(coef))


def shapiro_weights(n: int) -> np.ndarray:
    """The n antisymmetric Shapiro-Wilk coefficients for sorted data."""
    if n < 3:
        raise ValueError("the test needs at least 3 values")
    if n == 3:
        return np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    m = np.array([norm_ppf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
    mm = float(np.sum(m * m))
    u = 1.0 / math.sqrt(n)
    a = np.empty(n)
    an = m[-1] / math.sqrt(mm) + _poly(_C1, u)
    if n > 5:
        an1 = m[-2] / math.sqrt(mm) + _poly(_C2, u)
        phi = (mm - 2 * m[-1] ** 2 - 2 * m[-2] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[-2], a[0], a[1] = an, an1, -an, -an1
    else:
        phi = (mm - 2 * m[-1] ** 2) / (1 - 2 * an ** 2)
        a[:] = m / math.sqrt(phi)
        a[-1], a[0] = an, -an
    return a


def shapiro_wilk(values: np.ndarray) -> tuple[float, float]:
    """(W, p) of the Shapiro-Wilk test for normality of ``values``."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    a = shapiro_weights(n)
    ss = float(np.sum((x - x.mean()) ** 2))
    if ss == 0.0:
        return float("nan"), float("nan")
    w = min(float(np.dot(a, x)) ** 2 / ss, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(p, 0.0)
    if n <= 11:
        gamma = _poly(_GAMMA_SMALL, n)
        if math.log1p(-w) >= gamma:
            return w, 0.0
        w1 = -math.log(gamma - math.log1p(-w))
        mean, sd = _poly(_MEAN_SMALL, n), math.exp(_poly(_LOGSD_SMALL, n))
    else:
        ln_n = math.log(n)
        w1 = math.log1p(-w) if w < 1.0 else -math.inf
        mean, sd = _poly(_MEAN_LARGE, ln_n), math.exp(_poly(_LOGSD_LARGE, ln_n))
    if w1 == -math.inf:
        return w, 1.0
    return w, norm_sf((w1 - mean) / sd)
